"""Exploratory statistics: summaries, outlier fences, category shares, correlations.

Values are counted once and the counts are stored; all statistics of a column
come from that much smaller table.  Exact quartiles interpolate linearly at
position ``(n - 1) * q``, as the usual definition does.  Distinct values are
dealt into ranges, and only the few ranges that hold a wanted position are
sorted, so no task sees all of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil, floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.session import scratch_path

RANGES = 256


def count_values(columns: Mapping[str, DataFrame]) -> DataFrame:
    """(column_name, value, n): how often each value of the named columns occurs, NULLs left out, as a stored table.

    ``columns`` maps a name to a DataFrame whose ``value`` column holds the observations.
    """
    values = None
    for name, df in columns.items():
        v = df.select(F.lit(name).alias("column_name"), F.col("value").cast("double").alias("value")).where("value IS NOT NULL")
        values = v if values is None else values.unionByName(v)
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    path = scratch_path(values.sparkSession, "value-counts")
    counted.write.parquet(path)
    return values.sparkSession.read.schema(counted.schema).parquet(path)


def column_quantiles(counted: DataFrame, probabilities: Sequence[float], ranges: int = RANGES) -> dict[str, list[float]]:
    """The exact quantiles of every column with values.

    The limits of the ranges are approximate, which changes only how evenly
    the distinct values are spread, never the result.
    """
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    limits = counted.groupBy("column_name").agg(F.percentile_approx("value", shares, 100 * ranges).alias("limits"))
    at_or_below = F.size(F.filter("limits", lambda limit: limit <= F.col("value")))
    ranged = counted.join(limits, "column_name").select("column_name", at_or_below.alias("range"), "value", "n")
    sizes = ranged.groupBy("column_name", "range").agg(F.sum("n").alias("n")).orderBy("column_name", "range").collect()

    places, wanted = {}, []
    for name in {r["column_name"] for r in sizes}:
        own = [r for r in sizes if r["column_name"] == name]
        places[name] = [(sum(r["n"] for r in own) - 1) * q for q in probabilities]
        ranks, before = {side(p) for p in places[name] for side in (floor, ceil)}, 0
        for r in own:
            held = [rank for rank in ranks if before <= rank < before + r["n"]]
            if held:
                wanted.append((name, r["range"], before, held))
            before += r["n"]
    if not wanted:
        return {}
    chosen = counted.sparkSession.createDataFrame(wanted, "column_name string, range int, before long, ranks array<long>")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("column_name", "range").orderBy("value"))
    placed = ranged.join(chosen, ["column_name", "range"]).withColumn("upto", upto)
    here = F.filter("ranks", lambda rank: (F.col("upto") - F.col("n") <= rank) & (rank < F.col("upto")))
    at = {(r["column_name"], r["rank"]): r["value"] for r in placed.select("column_name", F.explode(here).alias("rank"), "value").collect()}

    def value(name: str, place: float) -> float:
        low, high, part = at[name, floor(place)], at[name, ceil(place)], place - floor(place)
        return low if low == high else low * (1 - part) + high * part

    return {name: [value(name, place) for place in own] for name, own in places.items()}


def exact_quantiles(df: DataFrame, probabilities: Sequence[float], ranges: int = RANGES) -> DataFrame:
    """One row with the array ``q``: the exact quantiles of ``value``, NULLs ignored."""
    found = column_quantiles(count_values({"value": df}), probabilities, ranges)
    return df.sparkSession.createDataFrame([(found.get("value", [None] * len(probabilities)),)], "q array<double>")


def _per_column(columns: Mapping[str, DataFrame], counted: DataFrame, quantiles: dict[str, list[float]], names: Sequence[str]) -> DataFrame:
    """One row per column, those without values included, with its quantiles under the given names."""
    rows = [(name, *quantiles.get(name, [None] * len(names))) for name in columns]
    return counted.sparkSession.createDataFrame(rows, "column_name string" + "".join(f", {n} double" for n in names))


def numeric_summary(columns: Mapping[str, DataFrame]) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max per named value column."""
    counted = count_values(columns)
    quartiles = _per_column(columns, counted, column_quantiles(counted, (0.25, 0.5, 0.75)), ("q1", "median", "q3"))
    v, n = F.col("value"), F.col("n")
    moments = counted.groupBy("column_name").agg(
        F.sum("n").alias("value_count"), (F.sum(v * n) / F.sum("n")).alias("mean"), F.min(v).alias("min_value"), F.max(v).alias("max_value")
    )
    spread = (
        counted.join(moments.select("column_name", "mean"), "column_name")
        .groupBy("column_name")
        .agg((F.sum(n * (v - F.col("mean")) ** 2)).alias("squares"))
    )
    return quartiles.join(moments, "column_name", "left").join(spread, "column_name", "left").select(
        "column_name",
        F.coalesce("value_count", F.lit(0)).cast("bigint").alias("value_count"),
        "mean",
        F.when(F.col("value_count") >= 2, F.sqrt(F.col("squares") / (F.col("value_count") - 1))).alias("stddev"),
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    )


def outlier_profile(columns: Mapping[str, DataFrame], k: float = 1.5) -> DataFrame:
    """Tukey fences ``Q1 - k IQR`` and ``Q3 + k IQR`` and the counts outside them."""
    counted = count_values(columns)
    iqr = F.col("q3") - F.col("q1")
    fences = _per_column(columns, counted, column_quantiles(counted, (0.25, 0.75)), ("q1", "q3")).select(
        "column_name", "q1", "q3", iqr.alias("iqr"), (F.col("q1") - k * iqr).alias("lower_fence"), (F.col("q3") + k * iqr).alias("upper_fence")
    )
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
    outside = fences.join(counted, "column_name", "left").groupBy("column_name").agg(
        rows(F.lit(True)).alias("non_null_count"),
        rows(F.col("value") < F.col("lower_fence")).alias("below_count"),
        rows(F.col("value") > F.col("upper_fence")).alias("above_count"),
    )
    return fences.join(outside, "column_name").select(
        "column_name", "non_null_count", "q1", "q3", "iqr", "lower_fence", "upper_fence", "below_count", "above_count"
    )


def distribution(
    df: DataFrame, col: str, bins: int | None = None, value_range=None, count_name: str = "count"
) -> DataFrame:
    """Count and share per category, or per equal-width bin when ``bins`` is given."""
    if bins is None:
        key = F.col(col)
    else:
        lo, hi = value_range
        key = F.width_bucket(F.col(col), F.lit(lo), F.lit(hi), F.lit(bins))
    counts = df.groupBy(key.alias(col)).agg(F.count(F.lit(1)).alias(count_name))
    total = df.agg(F.count(F.lit(1))).scalar()  # categories may be many; none of them moves for it
    return counts.withColumn("share", F.col(count_name) / total)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair; NULL when either column is constant."""
    aggs = []
    for c in cols:
        aggs.append(F.var_pop(F.col(c).cast("double")).alias(f"var_{c}"))
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    for a, b in pairs:
        aggs.append(F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"corr_{a}_{b}"))
    stats = df.agg(*aggs)
    rows = []
    for a in cols:
        for b in cols:
            if a == b:
                value = F.when(F.col(f"var_{a}") > 0, F.lit(1.0))
            else:
                x, y = (a, b) if (a, b) in pairs else (b, a)
                value = F.when(
                    (F.col(f"var_{a}") > 0) & (F.col(f"var_{b}") > 0), F.col(f"corr_{x}_{y}")
                )
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), value.cast("double").alias("correlation")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
