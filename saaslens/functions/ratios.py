"""Safe ratios: NULL instead of an error or infinity when the divisor is zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, NULL when the divisor is 0 or NULL."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), F.nullif(d.cast("double"), F.lit(0.0)))
