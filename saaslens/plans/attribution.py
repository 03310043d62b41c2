"""Revenue credited to acquisition channels by first touch, last touch and equal shares.

A user's touches are the sessions up to the day of the first payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.functions import normalize_label

MONEY = "decimal(18,2)"


def channel_attribution(user_dim: DataFrame, stg_sessions: DataFrame, invoice_fact: DataFrame) -> DataFrame:
    """One row per channel with a touch: the revenue it gets under each of the three rules.

    Users without a session before their first payment have one touch, their
    acquisition channel.  Sessions are reduced to one row per user and channel
    before they meet anything else.
    """
    paid = F.col("is_paid") & (F.col("amount") > 0)
    revenue = (
        invoice_fact.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.sum("revenue").alias("revenue"), F.min(F.when(paid, F.col("invoice_date"))).alias("first_payment"))
    )
    place = F.struct("session_date", F.col("session_id").isNull().alias("unnamed"), "session_id")
    touches = (
        stg_sessions.join(revenue.where("first_payment IS NOT NULL").select("user_id", "first_payment"), "user_id")
        .where(F.to_date("session_date") <= F.col("first_payment"))
        .groupBy("user_id", normalize_label("utm_source").alias("touched"))
        .agg(F.count(F.lit(1)).alias("touches"), F.min(place).alias("first"), F.max(place).alias("last"))
    )
    of_user = Window.partitionBy("user_id")  # one row a channel
    shares = touches.select(
        "user_id",
        "touched",
        (F.col("touches") / F.sum("touches").over(of_user)).alias("share"),
        (F.col("first") == F.min("first").over(of_user)).alias("is_first"),
        (F.col("last") == F.max("last").over(of_user)).alias("is_last"),
    )
    credited = (
        user_dim.select("user_id", "channel")
        .join(revenue.select("user_id", "revenue"), "user_id", "left")
        .join(shares, "user_id", "left")
        .select(
            F.coalesce("touched", "channel").alias("channel"),
            F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
            F.coalesce("share", F.lit(1.0)).alias("share"),
            F.coalesce("is_first", F.lit(True)).alias("is_first"),
            F.coalesce("is_last", F.lit(True)).alias("is_last"),
        )
    )
    of = lambda flag: F.sum(F.when(F.col(flag), F.col("revenue")).otherwise(0)).cast(MONEY)
    return credited.groupBy("channel").agg(
        of("is_first").alias("first_touch_revenue"),
        of("is_last").alias("last_touch_revenue"),
        F.sum(F.col("revenue").cast("double") * F.col("share")).alias("linear_revenue"),
    )
