"""Fit a decay-to-plateau curve to pooled retention.

Model: ``rate(N) = plateau + amplitude * exp(-N / decay_days)``, fitted by
weighted least squares (weights: eligible users) with ``plateau`` in [0, 1],
``amplitude`` in [-1, 1] and ``decay_days`` in [0.1, 365].

For a fixed ``decay_days`` the model is linear in (plateau, amplitude), so the
best pair comes in closed form from six weighted sums; on the box the optimum
is either the unconstrained solution or lies on an edge, where it is again a
clipped one-dimensional solution.  The search over ``decay_days`` is a
log-spaced grid refined once around its best point.  Each grid is one Spark
aggregation over (curve point x candidate decay) rows generated with
``explode``; only the best candidate comes back to the driver.  The curve
points are checkpointed first so the grids do not recompute them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saaslens.session import checkpoint_root

DECAY_MIN, DECAY_MAX = 0.1, 365.0
COARSE_GRID = 20000
FINE_GRID = 2000


def _clip(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def _sse(sw, sx, sy, sxx, sxy, syy, p: Column, a: Column) -> Column:
    return (
        syy - 2 * p * sy - 2 * a * sxy + p * p * sw + 2 * p * a * sx + a * a * sxx
    )


def _best_for_decay(sums: DataFrame) -> DataFrame:
    """Per candidate decay: the constrained best (plateau, amplitude) and its SSE."""
    sw, sx, sy, sxx, sxy, syy = (F.col(c) for c in ("sw", "sx", "sy", "sxx", "sxy", "syy"))
    det = sw * sxx - sx * sx
    p_free = F.when(det > 0, (sy * sxx - sx * sxy) / det)
    a_free = F.when(det > 0, (sw * sxy - sx * sy) / det)
    cands = [
        (p_free, a_free, F.when(det > 0, F.lit(True))),
    ]
    for p_fixed in (0.0, 1.0):
        p = F.lit(p_fixed)
        a = _clip(F.when(sxx > 0, (sxy - p * sx) / sxx).otherwise(F.lit(0.0)), -1.0, 1.0)
        cands.append((p, a, F.lit(True)))
    for a_fixed in (-1.0, 1.0):
        a = F.lit(a_fixed)
        p = _clip((sy - a * sx) / sw, 0.0, 1.0)
        cands.append((p, a, F.lit(True)))
    structs = []
    for p, a, ok in cands:
        inside = ok & p.between(0.0, 1.0) & a.between(-1.0, 1.0)
        structs.append(
            F.when(
                inside.isNotNull() & inside,
                F.struct(_sse(sw, sx, sy, sxx, sxy, syy, p, a).alias("sse"), p.alias("plateau"), a.alias("amplitude")),
            )
        )
    best = F.array_min(F.filter(F.array(*structs), lambda s: s.isNotNull()))
    return sums.select("decay_days", "sw", best.alias("b")).select(
        "decay_days", "sw", "b.sse", "b.plateau", "b.amplitude"
    )


def fit_decay_plateau(points: DataFrame) -> DataFrame:
    """Weighted fit over (``x``, ``y``, ``w``) points; one row of parameters and RMSE."""
    spark = points.sparkSession
    checkpoint_root(spark)
    points = points.checkpoint(eager=True)
    lo, hi = math.log(DECAY_MIN), math.log(DECAY_MAX)
    best = None
    for size in (COARSE_GRID, FINE_GRID):
        step = (hi - lo) / size
        grid = F.transform(
            F.sequence(F.lit(0), F.lit(size)), lambda i: F.exp(F.lit(lo) + i * F.lit(step))
        )
        sums = (
            points.select("x", "y", "w", F.explode(grid).alias("decay_days"))
            .withColumn("e", F.exp(-F.col("x") / F.col("decay_days")))
            .groupBy("decay_days")
            .agg(
                F.sum("w").alias("sw"),
                F.sum(F.col("w") * F.col("e")).alias("sx"),
                F.sum(F.col("w") * F.col("y")).alias("sy"),
                F.sum(F.col("w") * F.col("e") * F.col("e")).alias("sxx"),
                F.sum(F.col("w") * F.col("e") * F.col("y")).alias("sxy"),
                F.sum(F.col("w") * F.col("y") * F.col("y")).alias("syy"),
            )
        )
        row = _best_for_decay(sums).orderBy("sse", "decay_days").first()
        if row is None or row["sse"] is None:
            break
        best = row
        center = math.log(row["decay_days"])
        lo = max(math.log(DECAY_MIN), center - step)
        hi = min(math.log(DECAY_MAX), center + step)
    if best is None:
        return spark.createDataFrame(
            [], "plateau double, amplitude double, decay_days double, weighted_rmse double"
        )
    rmse = math.sqrt(max(best["sse"], 0.0) / best["sw"]) if best["sw"] else None
    return spark.createDataFrame(
        [(float(best["plateau"]), float(best["amplitude"]), float(best["decay_days"]), rmse)],
        "plateau double, amplitude double, decay_days double, weighted_rmse double",
    )


def retention_plateau_fit(curve: DataFrame) -> DataFrame:
    """Fit the plateau model to retention days 1..60 weighted by eligible users."""
    points = curve.where(
        F.col("day_n").between(1, 60) & F.col("retention_rate").isNotNull()
    ).select(
        F.col("day_n").cast("double").alias("x"),
        F.col("retention_rate").alias("y"),
        F.col("eligible_users").cast("double").alias("w"),
    )
    return fit_decay_plateau(points)
