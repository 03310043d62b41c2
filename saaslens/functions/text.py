"""Text rules: surrounding white space and label normalisation.

Spark's ``trim`` removes only the space character, while operational exports
pad values with tabs, newlines and other Unicode blanks.  The character class
below is Unicode white space (the ``White_Space`` property) plus the ASCII
information separators U+001C to U+001F, which Python's ``str.strip`` also
removes.  It is written once and used on both the Spark side and in the SQL
used by tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the information separators U+001C..U+001F.
BLANK_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
SURROUNDING_BLANKS = rf"^{BLANK_CLASS}+|{BLANK_CLASS}+$"
# The same characters, listed for a character-set trim (no regular expression).
BLANK_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_blank(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner blanks stay.

    A character-set trim: it costs a scan of the ends of the value, not a
    regular-expression match.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c.cast("string"), F.lit(BLANK_CHARS))


def fill_missing_value(col: Column | str, value: str = "unknown") -> Column:
    """Replace NULL by ``value``; empty strings and other values stay as they are."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(value))


def normalize_label(col: Column | str, missing: str = "unknown") -> Column:
    """The label rule: NULL becomes ``missing``, then upper case and stripped.

    Upper-casing uses full Unicode case mapping (``ß`` becomes ``SS``), so
    labels that differ only in case or surrounding white space compare equal.
    A blank value ends as the empty string, not as the missing marker.
    The rule is idempotent.
    """
    return F.upper(strip_blank(fill_missing_value(col, missing)))
