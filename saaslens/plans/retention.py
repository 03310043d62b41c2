"""Retention: day-N cohorts, the pooled curve, plans, monthly matrix, feature lift.

A user is active on a day with any activity row.  Day-N retention counts
users active exactly N days after signing up, among users whose day N lies
inside the observed period (incomplete cohorts leave the denominator).

Denominators never expand users by offsets: signups are first counted per
signup day (one row per calendar day), and the expansion by N runs over
those counts.  Numerators join distinct user-days to users on ``user_id``
and derive N from the dates, so the work grows with the activity, not with
activity times offsets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaslens.functions import ratio
from saaslens.operators.calendar import Period
from saaslens.operators.cleaning import first_by
from saaslens.operators.joins import join_groups
from saaslens.plans.marts import with_marts
from saaslens.plans.sql_rules import ratio_sql

RETENTION_DAYS = (1, 7, 30)
FEATURES = ("FEATURE_A", "FEATURE_B")


def _signed_up(user_dim: DataFrame) -> DataFrame:
    return user_dim.where(F.col("signup_date").isNotNull())


def _offsets(days: Sequence[int]):
    return F.explode(F.array(*[F.lit(int(d)) for d in days])).alias("day_n")


def _retention(
    users: DataFrame, user_days: DataFrame, period: Period, days: Sequence[int], groups: Sequence[str]
) -> DataFrame:
    """Eligible and retained users per group and N (groups are columns of ``users``)."""
    eligible = (
        users.groupBy(*groups, "signup_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(*groups, "signup_date", "n", _offsets(days))
        .groupBy(*groups, "day_n")
        .agg(
            F.sum(
                F.when(period.contains(F.date_add("signup_date", F.col("day_n"))), F.col("n")).otherwise(0)
            ).alias("eligible_users")
        )
    )
    retained = (
        user_days.join(users.select("user_id", "signup_date", *groups), "user_id")
        .where(period.contains(F.col("activity_date")))
        .select(*groups, F.datediff("activity_date", "signup_date").alias("day_n"))
        .where(F.col("day_n").isin(*[int(d) for d in days]))
        .groupBy(*groups, "day_n")
        .agg(F.count(F.lit(1)).alias("retained_users"))
    )
    return (
        join_groups(eligible, retained, [*groups, "day_n"], "left")
        .select(
            *groups,
            F.col("day_n").cast("int"),
            F.col("eligible_users").cast("bigint"),
            F.coalesce("retained_users", F.lit(0)).cast("bigint").alias("retained_users"),
        )
        .withColumn("retention_rate", ratio("retained_users", "eligible_users"))
    )


def cohort_retention(
    user_dim: DataFrame, user_days: DataFrame, period: Period, days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Day-N retention per weekly signup cohort."""
    users = _signed_up(user_dim).select("user_id", "signup_date", "cohort_week")
    return _retention(users, user_days, period, days, ["cohort_week"])


def retention_curve(
    user_dim: DataFrame, user_days: DataFrame, period: Period, max_day: int = 60
) -> DataFrame:
    """Pooled retention for N = 0..max_day with a trailing seven-point mean."""
    users = _signed_up(user_dim).select("user_id", "signup_date")
    curve = _retention(users, user_days, period, range(max_day + 1), [])
    w = Window.orderBy("day_n").rowsBetween(-6, 0)  # over max_day + 1 rows only
    return curve.withColumn("rate_7pt_mean", F.avg("retention_rate").over(w))


def first_subscriptions(subscription_fact: DataFrame) -> DataFrame:
    """Each user's first subscription: earliest start_date (NULL last), then smallest id."""
    return first_by(
        subscription_fact.where(F.col("user_id").isNotNull()),
        ["user_id"],
        [F.col("start_date").asc_nulls_last(), F.col("subscription_id").asc()],
    )


def retention_by_plan(
    user_dim: DataFrame,
    subscription_fact: DataFrame,
    user_days: DataFrame,
    period: Period,
    days: Sequence[int] = RETENTION_DAYS,
) -> DataFrame:
    """Day-N retention of subscribers grouped by the plan of their first subscription."""
    first = first_subscriptions(subscription_fact).select("user_id", "plan_id", "plan_name")
    users = _signed_up(user_dim).select("user_id", "signup_date").join(first, "user_id")
    return _retention(users, user_days, period, days, ["plan_id", "plan_name"])


def cohort_retention_matrix(user_dim: DataFrame, user_days: DataFrame, period: Period) -> DataFrame:
    """Share of each signup month's users active in each following calendar month."""
    last = F.lit(period.last_month)
    users = (
        _signed_up(user_dim)
        .select("user_id", F.trunc("signup_date", "month").alias("cohort_month"))
        .where(F.col("cohort_month") <= last)
    )
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    grid = sizes.select(
        "cohort_month",
        "cohort_users",
        F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int"))).alias(
            "month_offset"
        ),
    )
    user_months = user_days.select("user_id", F.trunc("activity_date", "month").alias("m")).distinct()
    active = (
        user_months.join(users, "user_id")
        .where((F.col("m") >= F.col("cohort_month")) & (F.col("m") <= last))
        .groupBy("cohort_month", F.months_between("m", "cohort_month").cast("int").alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return grid.join(active, ["cohort_month", "month_offset"], "left").select(
        "cohort_month",
        F.col("month_offset").cast("int"),
        F.col("cohort_users").cast("bigint"),
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        ratio(F.coalesce("active_users", F.lit(0)), "cohort_users").alias("retention_rate"),
    )


def feature_retention_lift(
    user_dim: DataFrame, activity_fact: DataFrame, period: Period, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Second-week retention of first-week feature users against the rest.

    Activity is reduced to one row per user (flags over their first two
    weeks) before the final count, so a heavy account weighs as one user.
    """
    users = _signed_up(user_dim).where(
        period.contains(F.col("signup_date")) & period.contains(F.date_add("signup_date", 13))
    ).select("user_id", "signup_date")
    offset = F.datediff("activity_date", "signup_date")
    flags = (
        activity_fact.join(users, "user_id")
        .where(offset.between(0, 13))
        .groupBy("user_id")
        .agg(
            *[
                F.max(F.when((F.col("event_name") == f) & offset.between(0, 6), 1).otherwise(0)).alias(f"u{i}")
                for i, f in enumerate(features)
            ],
            F.max(F.when(offset.between(7, 13), 1).otherwise(0)).alias("retained"),
        )
    )
    per_user = users.join(flags, "user_id", "left").fillna(0, [*(f"u{i}" for i in range(len(features))), "retained"])
    aggs = []
    for i in range(len(features)):
        for used in (1, 0):
            aggs.append(F.count_if(F.col(f"u{i}") == used).alias(f"n{i}_{used}"))
            aggs.append(F.count_if((F.col(f"u{i}") == used) & (F.col("retained") == 1)).alias(f"r{i}_{used}"))
    counts = per_user.agg(*aggs)
    rows = ", ".join(
        f"'{f}', {str(bool(used)).lower()}, n{i}_{used}, r{i}_{used}"
        for i, f in enumerate(features)
        for used in (1, 0)
    )
    long = counts.selectExpr(f"stack({2 * len(features)}, {rows}) AS (feature, used_feature, users, retained)")
    long = long.select(
        "feature",
        "used_feature",
        F.col("users").cast("bigint"),
        F.col("retained").cast("bigint"),
        ratio("retained", "users").alias("retention_rate"),
    )
    w = Window.partitionBy("feature")
    lift = F.max(F.when(F.col("used_feature"), F.col("retention_rate"))).over(w) - F.max(
        F.when(~F.col("used_feature"), F.col("retention_rate"))
    ).over(w)
    return long.withColumn("lift", lift)


def two_sided_p_value(z):
    """Two-sided p-value of a standard normal score: 2 (1 - Phi(|z|)) = erfc(|z| / sqrt 2).

    A vectorised pandas UDF over the (few) test rows; built per call so it
    travels to Python workers by value.
    """

    def p_values(scores):
        return scores.map(
            lambda v: None if v is None or math.isnan(v) else math.erfc(abs(v) / math.sqrt(2.0))
        ).astype("float64")

    return F.pandas_udf(p_values, T.DoubleType())(z)


def feature_lift_significance(lift: DataFrame) -> DataFrame:
    """Two-proportion z-test of second-week retention, per feature."""
    g = lift.groupBy("feature").agg(
        F.max(F.when(F.col("used_feature"), F.col("users"))).alias("n1"),
        F.max(F.when(F.col("used_feature"), F.col("retained"))).alias("r1"),
        F.max(F.when(~F.col("used_feature"), F.col("users"))).alias("n0"),
        F.max(F.when(~F.col("used_feature"), F.col("retained"))).alias("r0"),
    )
    n1, r1, n0, r0 = (F.col(c).cast("double") for c in ("n1", "r1", "n0", "r0"))
    p1 = ratio(r1, n1)
    p0 = ratio(r0, n0)
    pooled = ratio(r1 + r0, n1 + n0)
    ok = (n1 > 0) & (n0 > 0) & (pooled > 0) & (pooled < 1)
    se = F.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n0))
    z = F.when(ok, (p1 - p0) / se)
    return g.select("feature", p1.alias("p1"), p0.alias("p0"), z.alias("z_score")).withColumn(
        "p_value", F.when(F.col("z_score").isNotNull(), two_sided_p_value("z_score"))
    )


def _retention_sql(users: str, groups: list[str], days: str, period: Period) -> str:
    """Eligible and retained users per group and N, as SQL over ``users`` and ``user_days``."""
    e_groups = "".join(f"e.{g}, " for g in groups)
    u_groups = "".join(f"u.{g}, " for g in groups)
    match = "".join(f" AND r.{g} IS NOT DISTINCT FROM e.{g}" for g in groups)
    first, last = period.first_day, period.last_day
    return f"""
SELECT {e_groups}e.day_n, e.eligible_users, coalesce(r.retained_users, 0) AS retained_users,
       {ratio_sql('coalesce(r.retained_users, 0)', 'e.eligible_users')} AS retention_rate
FROM (
  SELECT {u_groups}d.day_n,
         sum(CASE WHEN u.signup_date + d.day_n BETWEEN DATE '{first}' AND DATE '{last}' THEN 1 ELSE 0 END) AS eligible_users
  FROM ({users}) u, (SELECT CAST(unnest({days}) AS INTEGER) AS day_n) d GROUP BY ALL) e
LEFT JOIN (
  SELECT {u_groups}(a.activity_date - u.signup_date) AS day_n, count(*) AS retained_users
  FROM ({users}) u JOIN user_days a USING (user_id)
  WHERE a.activity_date BETWEEN DATE '{first}' AND DATE '{last}'
    AND (a.activity_date - u.signup_date) IN (SELECT CAST(unnest({days}) AS INTEGER))
  GROUP BY ALL) r
ON r.day_n = e.day_n{match}
"""


def cohort_retention_sql(period: Period) -> str:
    users = "SELECT user_id, signup_date, cohort_week FROM dim_user WHERE signup_date IS NOT NULL"
    return with_marts(_retention_sql(users, ["cohort_week"], "[1, 7, 30]", period))


def retention_curve_sql(period: Period) -> str:
    users = "SELECT user_id, signup_date FROM dim_user WHERE signup_date IS NOT NULL"
    body = _retention_sql(users, [], "range(0, 61)", period)
    return with_marts(f"""
SELECT *, avg(retention_rate) OVER (ORDER BY day_n ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rate_7pt_mean
FROM ({body})
""")
