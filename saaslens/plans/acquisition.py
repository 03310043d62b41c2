"""Acquisition metrics: channels, regions, funnels, conversion and return on spend.

A user's channel is the normalised ``utm_source`` of their first session
(``dim_user.channel``).  A payer has at least one paid invoice with a
positive amount.  Facts are reduced to one row per user before they meet the
user dimension, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.functions import normalize_label, ratio
from saaslens.plans.marts import with_marts
from saaslens.plans.sql_rules import label_sql, ratio_sql

MONEY = "decimal(18,2)"


def _flag_payers(users: DataFrame, payer_ids: DataFrame) -> DataFrame:
    return users.join(payer_ids.withColumn("is_payer", F.lit(True)), "user_id", "left")


def conversion_by_channel(user_dim: DataFrame, payer_ids: DataFrame) -> DataFrame:
    """Users, payers and payers / users per first-touch channel."""
    return (
        _flag_payers(user_dim, payer_ids)
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(F.col("is_payer")).alias("payers"),
        )
        .withColumn("conversion_rate", ratio("payers", "users"))
    )


CONVERSION_BY_CHANNEL_SQL = with_marts(f"""
SELECT channel, count(*) AS users, count(p.user_id) AS payers,
       {ratio_sql('count(p.user_id)', 'count(*)')} AS conversion_rate
FROM dim_user u LEFT JOIN payers p USING (user_id)
GROUP BY channel
""")


def _revenue_per_user(invoice_fact: DataFrame) -> DataFrame:
    """Revenue and payer flag per user (one row per user before any join)."""
    return (
        invoice_fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.max(F.col("is_paid") & (F.col("amount") > 0)).alias("is_payer"),
        )
    )


def conversion_funnel(
    user_dim: DataFrame, user_days: DataFrame, subscription_fact: DataFrame, payer_ids: DataFrame
) -> DataFrame:
    """Per channel: users, users active in their first week, subscribers, payers."""
    first_week = (
        user_days.join(user_dim.select("user_id", "signup_date"), "user_id")
        .where(F.datediff("activity_date", "signup_date").between(0, 6))
        .select("user_id")
        .distinct()
        .withColumn("activated", F.lit(True))
    )
    subscribers = (
        subscription_fact.where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .withColumn("subscribed", F.lit(True))
    )
    return (
        _flag_payers(user_dim, payer_ids)
        .join(first_week, "user_id", "left")
        .join(subscribers, "user_id", "left")
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(F.col("activated")).alias("activated"),
            F.count_if(F.col("subscribed")).alias("subscribed"),
            F.count_if(F.col("is_payer")).alias("payers"),
        )
    )


def region_summary(user_dim: DataFrame, payer_ids: DataFrame) -> DataFrame:
    """Signups and payers per region as staged, ranked by signups (1, 1, 3 on ties)."""
    per_region = (
        _flag_payers(user_dim, payer_ids)
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("signups"), F.count_if(F.col("is_payer")).alias("payers"))
    )
    # rank = 1 + number of regions with more signups, taken from the histogram
    # of signup counts (few distinct values), not a global sort of all regions
    hist = per_region.groupBy("signups").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.col("signups").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("signups", (1 + F.coalesce(F.sum("n").over(above), F.lit(0))).cast("int").alias("signup_rank"))
    return per_region.join(ranks, "signups").select("region", "signups", "payers", "signup_rank")


def _channel_revenue(user_dim: DataFrame, invoice_fact: DataFrame) -> DataFrame:
    return (
        user_dim.select("user_id", "channel")
        .join(_revenue_per_user(invoice_fact), "user_id", "left")
        .groupBy("channel")
        .agg(
            F.coalesce(F.sum("revenue"), F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
            F.count_if(F.col("is_payer")).alias("payers"),
        )
    )


def channel_roi(user_dim: DataFrame, invoice_fact: DataFrame, channel_spend: DataFrame) -> DataFrame:
    """(revenue - spend) / spend per channel; spend labels follow the label rule."""
    spend = (
        channel_spend.distinct()
        .groupBy(normalize_label("channel").alias("channel"))
        .agg(F.sum("spend").cast(MONEY).alias("spend"))
    )
    rev = _channel_revenue(user_dim, invoice_fact).select("channel", "revenue")
    both = rev.join(spend, "channel", "full_outer").select(
        "channel", F.coalesce("revenue", F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"), "spend"
    )
    return both.withColumn("roi", ratio(F.col("revenue") - F.col("spend"), F.col("spend")))


def ltv_by_channel(user_dim: DataFrame, invoice_fact: DataFrame) -> DataFrame:
    """Channel revenue over the channel's paying users."""
    return (
        _channel_revenue(user_dim, invoice_fact)
        .select("channel", "revenue", F.col("payers").cast("bigint"))
        .withColumn("ltv", ratio("revenue", "payers"))
    )


def signups_by_week_channel(user_dim: DataFrame) -> DataFrame:
    """Weekly signups per first-touch channel."""
    return (
        user_dim.where(F.col("signup_date").isNotNull())
        .groupBy("cohort_week", "channel")
        .agg(F.count(F.lit(1)).alias("signups"))
    )


def revenue_by_channel_month(user_dim: DataFrame, invoice_fact: DataFrame) -> DataFrame:
    """Revenue and paid invoices per channel and invoice month.

    Invoices are first summed per (user, month), so the join to users meets
    at most one row per user and month.
    """
    per_user_month = (
        invoice_fact.where(F.col("user_id").isNotNull() & F.col("invoice_month").isNotNull())
        .groupBy("user_id", "invoice_month")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count_if(F.col("is_paid") & (F.col("amount") > 0)).alias("paid_invoices"),
        )
    )
    return (
        per_user_month.join(user_dim.select("user_id", "channel"), "user_id")
        .groupBy("channel", "invoice_month")
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("paid_invoices").cast("bigint").alias("paid_invoices"))
    )


def time_to_first_payment(user_dim: DataFrame, invoice_fact: DataFrame) -> DataFrame:
    """Days from signup to first payment per channel: count, mean, exact median, range."""
    first_paid = (
        invoice_fact.where(
            F.col("is_paid") & (F.col("amount") > 0) & F.col("invoice_date").isNotNull() & F.col("user_id").isNotNull()
        )
        .groupBy("user_id")
        .agg(F.min("invoice_date").alias("first_paid"))
    )
    days = (
        user_dim.where(F.col("signup_date").isNotNull())
        .join(first_paid, "user_id")
        .select("channel", F.datediff("first_paid", "signup_date").alias("days"))
    )
    return days.groupBy("channel").agg(
        F.count(F.lit(1)).alias("payers"),
        F.avg("days").alias("avg_days"),
        F.percentile(F.col("days"), 0.5).alias("median_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
    )


REGION_SUMMARY_SQL = with_marts("""
SELECT region, count(*) AS signups, count(p.user_id) AS payers,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS signup_rank
FROM dim_user u LEFT JOIN payers p USING (user_id) GROUP BY region
""")

SIGNUPS_BY_WEEK_CHANNEL_SQL = with_marts("""
SELECT cohort_week, channel, count(*) AS signups FROM dim_user WHERE signup_date IS NOT NULL GROUP BY ALL
""")

LTV_BY_CHANNEL_SQL = with_marts(f"""
SELECT u.channel, CAST(coalesce(sum(r.revenue), 0) AS DECIMAL(18,2)) AS revenue,
       count(CASE WHEN r.is_payer THEN 1 END) AS payers,
       {ratio_sql('coalesce(sum(r.revenue), 0)', 'count(CASE WHEN r.is_payer THEN 1 END)')} AS ltv
FROM dim_user u LEFT JOIN (
  SELECT user_id, sum(revenue) AS revenue, bool_or(is_paid AND amount > 0) AS is_payer
  FROM fact_invoice WHERE user_id IS NOT NULL GROUP BY user_id) r USING (user_id)
GROUP BY u.channel
""")

CHANNEL_ROI_SQL = with_marts(f"""
WITH rev AS (
  SELECT u.channel, CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(18,2)) AS revenue
  FROM dim_user u LEFT JOIN fact_invoice f USING (user_id) GROUP BY u.channel),
sp AS (SELECT {label_sql('channel')} AS channel, CAST(sum(spend) AS DECIMAL(18,2)) AS spend
       FROM (SELECT DISTINCT * FROM channel_spend) GROUP BY 1)
SELECT coalesce(rev.channel, sp.channel) AS channel, CAST(coalesce(rev.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       sp.spend, {ratio_sql('coalesce(rev.revenue, 0) - sp.spend', 'sp.spend')} AS roi
FROM rev FULL OUTER JOIN sp ON rev.channel = sp.channel
""")

REVENUE_BY_CHANNEL_MONTH_SQL = with_marts("""
SELECT u.channel, f.invoice_month, CAST(sum(f.revenue) AS DECIMAL(18,2)) AS revenue,
       count(CASE WHEN f.is_paid AND f.amount > 0 THEN 1 END) AS paid_invoices
FROM fact_invoice f JOIN dim_user u USING (user_id)
WHERE f.invoice_month IS NOT NULL GROUP BY ALL
""")

TIME_TO_FIRST_PAYMENT_SQL = with_marts("""
SELECT u.channel, count(*) AS payers, avg(f.first_paid - u.signup_date) AS avg_days,
       median(f.first_paid - u.signup_date) AS median_days,
       CAST(min(f.first_paid - u.signup_date) AS INTEGER) AS min_days,
       CAST(max(f.first_paid - u.signup_date) AS INTEGER) AS max_days
FROM dim_user u JOIN (
  SELECT user_id, min(invoice_date) AS first_paid FROM fact_invoice
  WHERE is_paid AND amount > 0 AND invoice_date IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id) f USING (user_id)
WHERE u.signup_date IS NOT NULL GROUP BY u.channel
""")

CONVERSION_FUNNEL_SQL = with_marts("""
SELECT u.channel, count(*) AS users,
  count(CASE WHEN EXISTS (SELECT 1 FROM user_days d WHERE d.user_id = u.user_id
        AND d.activity_date BETWEEN u.signup_date AND u.signup_date + 6) THEN 1 END) AS activated,
  count(CASE WHEN u.user_id IN (SELECT user_id FROM fact_subscription WHERE user_id IS NOT NULL) THEN 1 END) AS subscribed,
  count(CASE WHEN u.user_id IN (SELECT user_id FROM payers) THEN 1 END) AS payers
FROM dim_user u GROUP BY u.channel
""")
