"""How long subscriptions last, and who leaves.

Live subscriptions are counted fairly: one that has lasted 40 days so far says
nothing about day 41, so it is at risk up to its present age only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.functions import ratio
from saaslens.operators.calendar import Period
from saaslens.operators.joins import join_groups

DAYS_A_MONTH = 30.4375
TENURE_BANDS = ((180, "180+"), (90, "90-179"), (30, "30-89"), (1, "1-29"))  # from so many days on


def subscription_survival(subscription_fact: DataFrame, period: Period) -> DataFrame:
    """Per plan and age at which some churned: how many were at risk, churned, and the share that lasts longer.

    A NULL plan is a group of its own.  Subscriptions are first counted by plan
    and age, so the windows hold one row for each age in days.
    """
    churned = F.coalesce(F.col("churn_date") <= period.last, F.lit(False))
    ages = (
        subscription_fact.where(
            (F.col("start_date") <= period.last) & (F.col("churn_date").isNull() | (F.col("churn_date") >= F.col("start_date")))
        )
        .select(
            "plan_id",
            F.datediff(F.when(churned, F.col("churn_date")).otherwise(period.last), "start_date").alias("day_n"),
            churned.cast("bigint").alias("churned"),
        )
        .groupBy("plan_id", "day_n")
        .agg(F.count(F.lit(1)).alias("subscriptions"), F.sum("churned").alias("churned"))
    )
    older = Window.partitionBy("plan_id").orderBy(F.col("day_n").desc())
    younger = Window.partitionBy("plan_id").orderBy("day_n")
    return (
        ages.withColumn("at_risk", F.sum("subscriptions").over(older))
        .where("churned > 0")
        .withColumn("survival_rate", F.product(1 - F.col("churned") / F.col("at_risk")).over(younger))
        .select("plan_id", "day_n", "at_risk", "churned", "survival_rate")
    )


def _billing_months(invoice_fact: DataFrame) -> DataFrame:
    """The longest billing period of each subscription, in months."""
    days = F.datediff("period_end", "period_start") + 1
    return (
        invoice_fact.where("period_start <= period_end AND subscription_id IS NOT NULL")
        .groupBy("subscription_id")
        .agg(F.greatest(F.round(F.max(days) / DAYS_A_MONTH), F.lit(1)).cast("bigint").alias("billing_months"))
    )


def opening_subscriptions(subscription_fact: DataFrame, period: Period) -> DataFrame:
    """A row for each subscription and month of the period that it is live in when the month opens.

    Columns: those of the fact, month_start and `churned`, whether it ends in that month.
    """
    last = F.least(F.coalesce(F.trunc("churn_date", "month"), F.lit(period.last_month)), F.lit(period.last_month))
    first = F.greatest(F.add_months(F.trunc("start_date", "month"), 1), F.lit(period.first_month))
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    return subscription_fact.where("start_date IS NOT NULL").withColumn("month_start", F.explode(months)).withColumn(
        "churned", F.coalesce(F.trunc("churn_date", "month") == F.col("month_start"), F.lit(False))
    )


def churn_reasons(subscription_fact: DataFrame, invoice_fact: DataFrame, period: Period) -> DataFrame:
    """Monthly churn by plan, tenure when the month opens and billing cycle; missing plans and cycles are groups."""
    tenure = F.datediff("month_start", "start_date")
    band = F.lit(None)
    for days, name in reversed(TENURE_BANDS):
        band = F.when(tenure >= days, name).otherwise(band)
    opening = opening_subscriptions(subscription_fact, period).join(_billing_months(invoice_fact), "subscription_id", "left")
    return (
        opening.groupBy("month_start", "plan_id", band.alias("tenure_band"), "billing_months")
        .agg(F.count(F.lit(1)).alias("opening"), F.count_if("churned").alias("churned"))
        .withColumn("churn_rate", ratio("churned", "opening"))
    )
