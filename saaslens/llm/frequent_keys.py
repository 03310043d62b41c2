"""Joins that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_FREQUENT = 1000


def join_by_key(rows: DataFrame, values: DataFrame, key: str, n: str = "n") -> DataFrame:
    """Left join of rows with one line of values for each key, which says in `n` how many rows hold it.

    Keys that hold a thousandth of all rows or more are a thousand at most.
    Their lines are broadcast, so their rows stay where they are; all other
    rows are joined by a shuffle.  A null key finds no values.
    """
    total = values.agg(F.sum(n)).first()[0] or 0
    often = values.filter(F.col(n) * MOST_FREQUENT >= total).drop(n)
    others = values.filter(F.col(n) * MOST_FREQUENT < total).drop(n)
    in_place = rows.join(F.broadcast(often), key)
    moved = rows.join(F.broadcast(often.select(key)), key, "left_anti").join(others, key, "left")
    return in_place.unionByName(moved)
