"""Subscription lifecycle: churn, live subscriptions, plan moves and audits.

A subscription is live on the days from its start_date up to, not including,
its churn_date.  Counts of live subscriptions over a calendar are computed
from interval end points: +1 where an interval opens and -1 where it closes,
summed per calendar unit and accumulated with a running sum over the (tiny)
calendar.  The work is one pass over the subscriptions, with no expansion by
the number of days or months an interval spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.functions import ratio
from saaslens.operators.calendar import Period, day_spine
from saaslens.operators.joins import join_groups
from saaslens.plans.marts import with_marts
from saaslens.plans.sql_rules import ratio_sql

def _endpoints(df: DataFrame, groups, opens, closes) -> DataFrame:
    """(groups, at, delta) rows: +1 at ``opens``, -1 at ``closes`` when not NULL."""
    return df.select(
        *groups,
        F.explode(
            F.array(
                F.struct(opens.alias("at"), F.lit(1).alias("delta")),
                F.struct(closes.alias("at"), F.lit(-1).alias("delta")),
            )
        ).alias("p"),
    ).where(F.col("p.at").isNotNull()).select(*groups, "p.at", "p.delta")


def _running(points: DataFrame, grid: DataFrame, groups, key: str, name: str) -> DataFrame:
    """Running sum of deltas over ``grid`` (which has ``groups`` + ``key``)."""
    sums = points.groupBy(*groups, F.col("at").alias(key)).agg(F.sum("delta").alias("delta"))
    all_keys = grid.select(*groups, key).withColumn("delta", F.lit(0)).unionByName(sums)
    w = Window.partitionBy(*groups).orderBy(key)  # calendar units per group only
    running = (
        all_keys.groupBy(*groups, key)
        .agg(F.sum("delta").alias("delta"))
        .withColumn(name, F.sum("delta").over(w))
    )
    return join_groups(running, grid.select(*groups, key), [*groups, key], "left_semi").select(*groups, key, name)


def _churn(subscription_fact: DataFrame, period: Period, groups) -> DataFrame:
    subs = subscription_fact.where(F.col("start_date").isNotNull())
    first_open = F.add_months(F.trunc("start_date", "month"), 1)
    # opening in month m: start < m <= churn; so from the month after the start
    # through the churn's own month.
    last_open_next = F.add_months(F.trunc("churn_date", "month"), 1)
    valid = subs.where(F.col("churn_date").isNull() | (last_open_next > first_open))
    points = _endpoints(valid, groups, first_open, last_open_next)
    months = F.explode(
        F.sequence(F.lit(period.first_month), F.lit(period.last_month), F.expr("INTERVAL 1 MONTH"))
    ).alias("month_start")
    if groups:
        grid = subs.select(*groups).distinct().select(*groups, months)
    else:
        grid = subs.sparkSession.range(1).select(months)
    opening = _running(points, grid, groups, "month_start", "opening")
    churned = (
        subs.where(
            F.col("churn_date").isNotNull()
            & (F.col("start_date") < F.trunc("churn_date", "month"))
        )
        .groupBy(*groups, F.trunc("churn_date", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("churned"))
    )
    return (
        join_groups(join_groups(grid, opening, [*groups, "month_start"], "left"), churned, [*groups, "month_start"], "left")
        .select(
            "month_start",
            *groups,
            F.coalesce("opening", F.lit(0)).cast("bigint").alias("opening"),
            F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned"),
        )
        .withColumn("churn_rate", ratio("churned", "opening"))
    )


def monthly_churn(subscription_fact: DataFrame, period: Period) -> DataFrame:
    """Subscriptions churning in a month over those live when it opens."""
    return _churn(subscription_fact, period, [])


def monthly_churn_by_plan(subscription_fact: DataFrame, period: Period) -> DataFrame:
    """Monthly churn within each plan_id (NULL and unknown ids are groups too)."""
    return _churn(subscription_fact, period, ["plan_id"])


def active_subscriptions_daily(subscription_fact: DataFrame, period: Period) -> DataFrame:
    """Live subscriptions and distinct subscribed users on each day of the period.

    Users holding overlapping subscriptions count once: their own open/close
    points are first summed per (user, day), a per-user running sum marks the
    days a user turns live or not, and those transitions are accumulated over
    the calendar.  Per-user rows are bounded by calendar days.
    """
    spark = subscription_fact.sparkSession
    subs = subscription_fact.where(
        F.col("start_date").isNotNull()
        & (F.col("churn_date").isNull() | (F.col("churn_date") > F.col("start_date")))
    )
    spine = day_spine(spark, period, "day")
    sub_points = _endpoints(subs, [], F.col("start_date"), F.col("churn_date")).where(
        F.col("at") <= period.last
    )
    live_subs = _running(sub_points, spine, [], "day", "live_subscriptions")

    user_points = (
        _endpoints(subs.where(F.col("user_id").isNotNull()), ["user_id"], F.col("start_date"), F.col("churn_date"))
        .groupBy("user_id", "at")
        .agg(F.sum("delta").alias("delta"))
    )
    w = Window.partitionBy("user_id").orderBy("at")
    live_after = F.sum("delta").over(w)
    transitions = (
        user_points.withColumn("live", live_after > 0)
        .withColumn("was", F.coalesce(F.lag("live").over(w), F.lit(False)))
        .where(F.col("live") != F.col("was"))
        .select("at", F.when(F.col("live"), 1).otherwise(-1).alias("delta"))
        .where(F.col("at") <= period.last)
    )
    live_users = _running(transitions, spine, [], "day", "live_users")
    return (
        spine.join(live_subs, "day", "left")
        .join(live_users, "day", "left")
        .select(
            F.col("day").alias("activity_date"),
            F.coalesce("live_subscriptions", F.lit(0)).cast("bigint").alias("live_subscriptions"),
            F.coalesce("live_users", F.lit(0)).cast("bigint").alias("live_users"),
        )
    )


def plan_changes(subscription_fact: DataFrame, plan_dim: DataFrame) -> DataFrame:
    """Each user's consecutive subscriptions, marked UPGRADE, DOWNGRADE, SAME or UNKNOWN by price."""
    prices = plan_dim.select("plan_id", "price")
    subs = (
        subscription_fact.where(F.col("user_id").isNotNull() & F.col("start_date").isNotNull())
        .select("user_id", "subscription_id", "plan_id", "start_date")
        .join(prices, "plan_id", "left")
    )
    w = Window.partitionBy("user_id").orderBy("start_date", "subscription_id")
    nxt = subs.select(
        "user_id",
        F.col("subscription_id").alias("from_subscription"),
        F.col("plan_id").alias("from_plan_id"),
        F.col("price").alias("from_price"),
        F.lead("subscription_id").over(w).alias("to_subscription"),
        F.lead("plan_id").over(w).alias("to_plan_id"),
        F.lead("price").over(w).alias("to_price"),
        F.lead("start_date").over(w).alias("change_date"),
    ).where(F.col("to_subscription").isNotNull())
    fp, tp = F.col("from_price"), F.col("to_price")
    direction = (
        F.when(fp.isNull() | tp.isNull(), "UNKNOWN")
        .when(tp > fp, "UPGRADE")
        .when(tp < fp, "DOWNGRADE")
        .otherwise("SAME")
    )
    return nxt.select(
        "user_id", "from_subscription", "to_subscription", "from_plan_id", "to_plan_id", "change_date",
        direction.alias("direction"),
    )


def subscription_overlap_audit(subscription_fact: DataFrame, period: Period) -> DataFrame:
    """Pairs of a user's subscriptions whose live intervals share at least one day.

    Two live intervals overlap if the earlier one is still live where the later
    one starts.  The later one is therefore looked up in its first month only,
    so each pair is compared once.
    """
    open_end = F.lit(period.last_day) + F.expr("INTERVAL 1 DAY")
    live = subscription_fact.where(F.col("user_id").isNotNull() & F.col("start_date").isNotNull()).select(
        "user_id",
        "subscription_id",
        F.col("start_date").alias("s"),
        F.coalesce(F.col("churn_date"), F.to_date(open_end)).alias("e"),
    ).where(F.col("e") > F.col("s"))
    buckets = live.withColumn(
        "bucket",
        F.explode(
            F.sequence(F.trunc("s", "month"), F.trunc(F.date_sub("e", 1), "month"), F.expr("INTERVAL 1 MONTH"))
        ),
    )
    first, second = F.col("earlier.subscription_id"), F.col("later.subscription_id")
    pairs = buckets.alias("earlier").join(
        live.withColumn("bucket", F.trunc("s", "month")).alias("later"),
        (F.col("earlier.user_id") == F.col("later.user_id"))
        & (F.col("earlier.bucket") == F.col("later.bucket"))
        & (F.col("earlier.e") > F.col("later.s"))
        & ((F.col("earlier.s") < F.col("later.s")) & (first != second) | (F.col("earlier.s") == F.col("later.s")) & (first < second)),
    )
    return pairs.select(
        F.col("earlier.user_id").alias("user_id"),
        F.least(first, second).alias("subscription_a"),
        F.greatest(first, second).alias("subscription_b"),
        F.datediff(F.least("earlier.e", "later.e"), F.col("later.s")).cast("int").alias("overlap_days"),
    )


def invoice_period_audit(invoice_fact: DataFrame) -> DataFrame:
    """Subscriptions whose billing periods are reversed, leave gaps or overlap."""
    rows = invoice_fact.where(
        (F.col("amount").isNull() | (F.col("amount") > 0))
        & F.col("period_start").isNotNull()
        & F.col("period_end").isNotNull()
    )
    reversed_ = F.col("period_end") < F.col("period_start")
    in_order = Window.partitionBy("subscription_id", "is_reversed").orderBy("period_start", "invoice_id")
    prev_end = F.when(~F.col("is_reversed"), F.lag("period_end").over(in_order))
    counts = (
        rows.withColumn("is_reversed", reversed_)
        .withColumn("prev_end", prev_end)
        .groupBy("subscription_id")  # one aggregate, so that rows without an id stay together
        .agg(
            F.count(F.lit(1)).alias("invoice_rows"),
            F.count_if("is_reversed").alias("reversed_periods"),
            F.count_if(F.col("period_start") > F.date_add("prev_end", 1)).alias("gaps"),
            F.count_if(F.col("period_start") <= F.col("prev_end")).alias("overlaps"),
        )
    )
    return counts.where((F.col("reversed_periods") + F.col("gaps") + F.col("overlaps")) > 0)


def _month_spine_sql(period: Period) -> str:
    return (
        f"(SELECT CAST(m AS DATE) AS month_start FROM range(DATE '{period.first_month}', "
        f"DATE '{period.last_month}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m))"
    )


def monthly_churn_sql(period: Period) -> str:
    return with_marts(f"""
SELECT m.month_start,
  count(CASE WHEN s.start_date < m.month_start AND (s.churn_date IS NULL OR s.churn_date >= m.month_start) THEN 1 END) AS opening,
  count(CASE WHEN s.start_date < m.month_start AND s.churn_date >= m.month_start
              AND s.churn_date < m.month_start + INTERVAL 1 MONTH THEN 1 END) AS churned,
  {ratio_sql("count(CASE WHEN s.start_date < m.month_start AND s.churn_date >= m.month_start AND s.churn_date < m.month_start + INTERVAL 1 MONTH THEN 1 END)", "count(CASE WHEN s.start_date < m.month_start AND (s.churn_date IS NULL OR s.churn_date >= m.month_start) THEN 1 END)")} AS churn_rate
FROM {_month_spine_sql(period)} m
LEFT JOIN (SELECT * FROM fact_subscription WHERE start_date IS NOT NULL) s ON TRUE
GROUP BY m.month_start
""")


def active_subscriptions_daily_sql(period: Period) -> str:
    return with_marts(f"""
SELECT d.activity_date, count(s.subscription_id) AS live_subscriptions, count(DISTINCT s.user_id) AS live_users
FROM (SELECT CAST(x AS DATE) AS activity_date FROM range(DATE '{period.first_day}', DATE '{period.last_day}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)) d
LEFT JOIN fact_subscription s
  ON s.start_date IS NOT NULL AND s.start_date <= d.activity_date AND (s.churn_date IS NULL OR s.churn_date > d.activity_date)
GROUP BY d.activity_date
""")


def subscription_overlap_audit_sql(period: Period) -> str:
    return with_marts(f"""
WITH live AS (
  SELECT user_id, subscription_id, start_date AS s, coalesce(churn_date, DATE '{period.last_day}' + 1) AS e
  FROM fact_subscription WHERE user_id IS NOT NULL AND start_date IS NOT NULL)
SELECT a.user_id, a.subscription_id AS subscription_a, b.subscription_id AS subscription_b,
       CAST(least(a.e, b.e) - greatest(a.s, b.s) AS INTEGER) AS overlap_days
FROM live a JOIN live b ON a.user_id = b.user_id AND a.subscription_id < b.subscription_id
WHERE least(a.e, b.e) > greatest(a.s, b.s)
""")


def plan_changes_sql() -> str:
    return with_marts("""
SELECT * FROM (
  SELECT s.user_id, s.subscription_id AS from_subscription,
    lead(s.subscription_id) OVER w AS to_subscription, s.plan_id AS from_plan_id,
    lead(s.plan_id) OVER w AS to_plan_id, lead(s.start_date) OVER w AS change_date,
    CASE WHEN p.price IS NULL OR lead(p.price) OVER w IS NULL THEN 'UNKNOWN'
         WHEN lead(p.price) OVER w > p.price THEN 'UPGRADE'
         WHEN lead(p.price) OVER w < p.price THEN 'DOWNGRADE' ELSE 'SAME' END AS direction
  FROM fact_subscription s LEFT JOIN dim_plan p USING (plan_id)
  WHERE s.user_id IS NOT NULL AND s.start_date IS NOT NULL
  WINDOW w AS (PARTITION BY s.user_id ORDER BY s.start_date, s.subscription_id))
WHERE to_subscription IS NOT NULL
""")


def invoice_period_audit_sql() -> str:
    return with_marts("""
WITH r AS (SELECT * FROM fact_invoice WHERE (amount IS NULL OR amount > 0)
           AND period_start IS NOT NULL AND period_end IS NOT NULL),
o AS (SELECT subscription_id, period_start, lag(period_end) OVER (PARTITION BY subscription_id ORDER BY period_start, invoice_id) AS prev_end
      FROM r WHERE period_end >= period_start),
c AS (SELECT subscription_id, count(*) AS invoice_rows, count(CASE WHEN period_end < period_start THEN 1 END) AS reversed_periods
      FROM r GROUP BY subscription_id),
g AS (SELECT subscription_id, count(CASE WHEN period_start > prev_end + 1 THEN 1 END) AS gaps,
             count(CASE WHEN period_start <= prev_end THEN 1 END) AS overlaps FROM o GROUP BY subscription_id)
SELECT c.subscription_id, c.invoice_rows, c.reversed_periods, coalesce(g.gaps, 0) AS gaps, coalesce(g.overlaps, 0) AS overlaps
FROM c LEFT JOIN g ON c.subscription_id IS NOT DISTINCT FROM g.subscription_id
WHERE c.reversed_periods + coalesce(g.gaps, 0) + coalesce(g.overlaps, 0) > 0
""")
