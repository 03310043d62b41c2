"""Partitions of a bounded number of rows.

Spark sizes partitions by their stored bytes.  Ids and repeated labels compress
so well that a few megabytes can hold millions of rows, all of which a task then
keeps in memory to count or sort them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 1_000_000


def partitions_for(rows: DataFrame, most: int = ROWS_PER_TASK) -> int:
    """How many partitions hold ``rows`` with about ``most`` in each, at least one for every core.

    Counting a stored table reads only the row counts that its files name.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // most))


def deal_out(rows: DataFrame, keys: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """``rows`` dealt by ``keys``, so that grouping by them (and more) needs no other shuffle."""
    return rows.repartition(partitions or partitions_for(rows), *keys)
