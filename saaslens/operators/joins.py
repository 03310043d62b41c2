"""Joins on grouping keys where NULL is a group of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the key columns appear once.

    Group keys of aggregates (a NULL plan, a NULL region) form real groups, so
    a plain equi-join would drop them.  Spark plans ``<=>`` on every key as a
    regular hash-partitioned equi-join.
    """
    l, r = left.alias("__l"), right.alias("__r")
    cond = [F.col(f"__l.`{k}`").eqNullSafe(F.col(f"__r.`{k}`")) for k in keys]
    joined = l.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    key_cols = [
        (F.coalesce(F.col(f"__l.`{k}`"), F.col(f"__r.`{k}`")) if how in ("full", "full_outer", "outer", "right", "right_outer") else F.col(f"__l.`{k}`")).alias(k)
        for k in keys
    ]
    rest_l = [F.col(f"__l.`{c}`") for c in left.columns if c not in keys]
    rest_r = [F.col(f"__r.`{c}`") for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest_l, *rest_r)
