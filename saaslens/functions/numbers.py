"""The amount rule: raw money text to ``DECIMAL(18,2)``.

A value parses if, after the surrounding white space is removed, it is an
optional sign, digits with an optional decimal point and fraction (or a point
and a fraction alone), then an optional exponent.  It is rounded half away
from zero to cents (``1.005`` gives ``1.01``).  Currency signs, decimal
commas, ``n/a``, ``NaN``, ``inf``, empty strings, NULL and numbers too large
for ``DECIMAL(18,2)`` give NULL.  Negative amounts (refunds) stay negative.

Parsing goes through a decimal, never a double, so ``10d`` and ``NaN`` are not
accepted and no binary rounding creeps into money.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saaslens.functions.text import strip_blank

MONEY = "decimal(18,2)"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_amount(col: Column | str) -> Column:
    """Parse raw amount text by the amount rule; unparseable text gives NULL."""
    t = strip_blank(col)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast(MONEY))


def amount_text_class(col: Column | str) -> Column:
    """Classify raw amount text: 'null', 'integer', 'decimal' or 'text'.

    'integer' is a sign and digits only; 'decimal' is any other text the
    amount rule parses; 'text' is everything else, the empty string included.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = strip_blank(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(t.rlike(INTEGER_TEXT), F.lit("integer"))
        .when(parse_amount(c).isNotNull(), F.lit("decimal"))
        .otherwise(F.lit("text"))
    )
