"""The revenue that each user will bring in the coming quarter, learnt from the quarter before.

A user with live subscriptions has payments due.  Part of them will fail or be
cancelled, and others will upgrade; how much of what was due came in a quarter
earlier tells the share to expect now.  Users with nothing due may still
subscribe; their mean revenue a quarter earlier is expected.  Both are learnt
apart for kinds of users that behave differently.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.operators.calendar import Period
from saaslens.operators.cleaning import first_by
from saaslens.plans import marts
from saaslens.plans.survival import DAYS_A_MONTH

QUARTER = 3  # months
SILENT_DAYS = 62  # monthly billing has stopped if no invoice came for so long
KIND = ("pays", "tenure")


def months_after(day: date, months: int) -> date:
    """The first day of the month that lies so many months after `day`."""
    at = day.year * 12 + day.month - 1 + months
    return date(at // 12, at % 12 + 1, 1)


def _subscriptions(stg_subscriptions: DataFrame, day: date) -> DataFrame:
    """Subscriptions as known before `day`: owner, plan, and whether they had ended."""
    ended = F.coalesce((F.col("status") == "CHURNED") & (F.to_date("end_date") < F.lit(day)), F.lit(False))
    rows = stg_subscriptions.where(F.to_date("start_date") < F.lit(day)).select(
        "subscription_id", "user_id", "plan_id", "start_date", ended.alias("ended")
    )
    order = [F.col("ended").desc(), F.col("start_date").asc(), F.col("user_id").asc_nulls_last(), F.col("plan_id").asc_nulls_last()]
    return first_by(rows, ["subscription_id"], order)


def _due(stg_subscriptions: DataFrame, stg_invoices: DataFrame, day: date) -> DataFrame:
    """Per user, what live subscriptions will bill in the quarter from `day`, judged by what is dated before it."""
    live = _subscriptions(stg_subscriptions, day).where("NOT ended AND user_id IS NOT NULL")
    days = F.datediff("period_end", "period_start") + 1
    bills = stg_invoices.where((F.to_date("invoice_date") < F.lit(day)) & (F.col("amount") > 0) & (days > 0)).select(
        "subscription_id",
        F.struct(
            F.to_date("period_end").alias("until"), F.to_date("invoice_date").alias("billed"), F.col("amount").cast(marts.MONEY).alias("amount"),
            F.greatest(F.round(days / DAYS_A_MONTH), F.lit(1)).cast("int").alias("months"),
        ).alias("bill"),
    )
    last = bills.groupBy("subscription_id").agg(F.max("bill").alias("bill")).select("subscription_id", "bill.*")
    times = (
        F.when(F.col("months") > QUARTER, F.date_add("until", 1).between(F.lit(day), F.date_sub(F.lit(months_after(day, QUARTER)), 1)).cast("int"))
        .when(F.col("billed") >= F.date_sub(F.lit(day), SILENT_DAYS), F.floor(QUARTER / F.col("months")))
        .otherwise(0)
    )
    return live.join(last, "subscription_id").groupBy("user_id").agg(F.sum(F.col("amount") * times).cast("double").alias("due"))


def _described(user_dim: DataFrame, stg_subscriptions: DataFrame, stg_invoices: DataFrame, day: date) -> DataFrame:
    """Users who signed up before `day`: their kind, and `base`, of which a share is expected."""
    due = F.coalesce("due", F.lit(0.0))
    age = F.datediff(F.lit(day), "signup_date")
    return (
        user_dim.where(F.col("signup_date") < F.lit(day))
        .join(_due(stg_subscriptions, stg_invoices, day), "user_id", "left")
        .select(
            "user_id",
            (due > 0).alias("pays"),
            F.when(age <= 30, 0).when(age <= 90, 1).otherwise(2).alias("tenure"),
            F.when(due > 0, due).otherwise(1.0).alias("base"),
        )
    )


def _revenue(invoice_fact: DataFrame, period: Period) -> DataFrame:
    return invoice_fact.where(period.contains(F.col("invoice_date"))).groupBy("user_id").agg(F.sum("revenue").cast(marts.MONEY).alias("revenue"))


def user_value_forecast(
    user_dim: DataFrame, stg_subscriptions: DataFrame, stg_invoices: DataFrame, invoice_fact: DataFrame, day: date
) -> DataFrame:
    """(user_id, revenue, expected_revenue) for the quarter from `day`, the first of a month.

    `revenue` is what came, 0.00 if nothing did; the forecast does not use it.
    Without a past, all that is due is expected, and nothing from others.
    """
    start, end = months_after(day, -QUARTER), months_after(day, QUARTER)
    before = Period(start, date.fromordinal(day.toordinal() - 1))
    coming = Period(day, date.fromordinal(end.toordinal() - 1))
    invoices = stg_invoices.where(F.to_date("invoice_date") < F.lit(day))
    known = marts.fact_invoice(invoices, _subscriptions(stg_subscriptions, day))
    shares = (
        _described(user_dim, stg_subscriptions, stg_invoices, start)
        .join(_revenue(known, before), "user_id", "left")
        .groupBy(*KIND)
        .agg((F.coalesce(F.sum("revenue"), F.lit(0)).cast("double") / F.sum("base")).alias("share"))
    )
    return (
        _described(user_dim, stg_subscriptions, stg_invoices, day)
        .join(shares, list(KIND), "left")
        .join(_revenue(invoice_fact, coming), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("revenue", F.lit(0).cast(marts.MONEY)).alias("revenue"),
            (F.col("base") * F.coalesce("share", F.col("pays").cast("double"))).alias("expected_revenue"),
        )
    )
