"""Column expressions: the parsing and labelling rules shared by every job."""

from saaslens.functions.dates import parse_timestamp, utc_wallclock, epoch_micros
from saaslens.functions.numbers import parse_amount, amount_text_class
from saaslens.functions.text import strip_blank, normalize_label, fill_missing_value
from saaslens.functions.ratios import ratio

__all__ = [
    "parse_timestamp",
    "utc_wallclock",
    "epoch_micros",
    "parse_amount",
    "amount_text_class",
    "strip_blank",
    "normalize_label",
    "fill_missing_value",
    "ratio",
]
