"""Whether users who were offered something new became more active, or paid more, than a control group.

Users differ far more from each other than an offer changes them.  Each metric
is therefore adjusted for the same user's value before the experiment, by a
regression over all participants, which narrows the interval and leaves the
expected effect as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saaslens.operators.calendar import Period

NORMAL_95 = 1.96  # standard errors on either side of a 95 % interval


def _readout(metric: str) -> Column:
    """One metric's result from sums over all participants; NULL where a group is too small for it."""
    x, y = F.col(f"{metric}_before").cast("double"), F.col(f"{metric}_during").cast("double")
    slope = F.when(F.max(x) > F.min(x), F.covar_pop(x, y) / F.var_pop(x)).otherwise(0.0)
    mean, error = {}, {}
    for test in (False, True):
        own = F.col("is_test") == test
        gx, gy = F.when(own, x), F.when(own, y)
        mean[test] = F.avg(gy) - slope * (F.avg(gx) - F.avg(x))
        variance = F.var_samp(gy) - 2 * slope * F.covar_samp(gx, gy) + slope * slope * F.var_samp(gx)
        error[test] = F.when(F.count(gx) > 1, F.greatest(variance, F.lit(0.0)) / F.count(gx))
    effect, margin = mean[True] - mean[False], NORMAL_95 * F.sqrt(error[True] + error[False])
    return F.struct(
        F.lit(metric).alias("metric"),
        F.count_if(~F.col("is_test")).alias("control_users"),
        F.count_if("is_test").alias("test_users"),
        mean[False].alias("control_mean"),
        mean[True].alias("test_mean"),
        effect.alias("effect"),
        (effect - margin).alias("effect_low"),
        (effect + margin).alias("effect_high"),
    )


def experiment_readout(
    participants: DataFrame, user_days: DataFrame, invoice_fact: DataFrame, before: Period, during: Period
) -> DataFrame:
    """One row each for active days and revenue: group means, their difference and its 95 % interval.

    `participants` has a row per user: user_id and is_test.  Users without
    activity or revenue count with 0.
    """
    day, billed = F.col("activity_date"), F.col("invoice_date")
    days = user_days.groupBy("user_id").agg(
        F.count_if(before.contains(day)).alias("active_days_before"), F.count_if(during.contains(day)).alias("active_days_during")
    )
    revenue = invoice_fact.groupBy("user_id").agg(
        F.sum(F.when(before.contains(billed), F.col("revenue"))).alias("revenue_before"),
        F.sum(F.when(during.contains(billed), F.col("revenue"))).alias("revenue_during"),
    )
    measured = participants.select("user_id", "is_test").join(days, "user_id", "left").join(revenue, "user_id", "left").drop("user_id").na.fill(0)
    return measured.agg(F.array(_readout("active_days"), _readout("revenue")).alias("metrics")).select(F.inline("metrics"))
