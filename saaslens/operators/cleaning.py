"""Cleaning operators: coerce types, fill, normalise labels, deduplicate, apply rules.

Each operator rewrites columns in place with one projection (``withColumns``)
and passes every other column through, so the order and the set of columns of
the input are kept.  None of them drops a row except :func:`dedup_by_key`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saaslens.functions import dates, numbers, text


def coerce_timestamp(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse raw date text columns by the date rule; bad values become NULL."""
    return df.withColumns({c: dates.parse_timestamp(c) for c in cols})


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse raw amount text columns by the amount rule; negatives stay."""
    return df.withColumns({c: numbers.parse_amount(c) for c in cols})


def fill_missing(df: DataFrame, cols: Iterable[str], value: str = "unknown") -> DataFrame:
    """Replace NULL only; empty strings and all other values are unchanged."""
    return df.withColumns({c: text.fill_missing_value(c, value) for c in cols})


def normalize_labels(df: DataFrame, cols: Iterable[str], missing: str = "unknown") -> DataFrame:
    """Apply the label rule (fill, upper-case, strip) to each column."""
    return df.withColumns({c: text.normalize_label(c, missing) for c in cols})


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``; NULL keys form one group.

    Written as ``row_number() == 1`` so Catalyst plans a partial
    per-partition group limit before the shuffle: a hot key sends at most one
    row per map task across the network, whatever its size.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__first_row"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """Keep the first row per key by ``order_by``; all NULL keys form one group.

    Remaining ties are broken on the other columns, so the result never depends
    on how the input is split or stored.
    """
    ties = [c for c in df.columns if c not in set(keys) | set(order_by)]
    order = [F.col(c).asc_nulls_last() for c in (*order_by, *ties)]
    return first_by(df, keys, order)


Rule = Callable[[Column], Column]


class MissingColumns(ValueError):
    """A required column of a rule set is absent."""


def apply_rules(
    df: DataFrame,
    required: Mapping[str, Rule],
    optional: Mapping[str, Rule] | None = None,
) -> DataFrame:
    """Rewrite columns by rule in one projection, skipping absent optional ones.

    ``required`` rules must find their column; ``optional`` rules apply only
    when the column exists.  Columns without a rule pass through unchanged.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumns(f"missing columns: {', '.join(missing)}")
    rules = dict(required)
    rules.update({c: r for c, r in (optional or {}).items() if c in df.columns})
    return df.withColumns({c: rule(F.col(c)) for c, rule in rules.items()})
