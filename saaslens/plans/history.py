"""What users looked like over time, and when they used the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.functions import normalize_label, parse_timestamp
from saaslens.operators.cleaning import first_by
from saaslens.operators.partitions import deal_out, partitions_for

VISIT_GAP = "INTERVAL 30 MINUTES"


def user_history(users: DataFrame) -> DataFrame:
    """Each user's versions of signup day and region, in order of arrival.

    Neighbouring rows that differ only in case, white space or the way a date
    is written are one version.  A value that returns starts a new one.  Rows
    without a user are left out.
    """
    arrival = Window.partitionBy("user_id").orderBy("_seq")
    day = F.to_date(parse_timestamp("signup_date"))
    rows = users.where("user_id IS NOT NULL").select(
        "user_id", "_seq", day.alias("signup_date"), "region", normalize_label("region").alias("label")
    )
    before = F.lag(F.struct("signup_date", "label")).over(arrival)  # NULL only before a user's first row
    return (
        rows.withColumn("before", before)
        .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.struct("signup_date", "label")))
        .withColumn("next_seq", F.lead("_seq").over(arrival))
        .select("user_id", F.col("_seq").alias("first_seq"), "next_seq", "signup_date", "region", F.col("next_seq").isNull().alias("is_current"))
    )


def _has_time(text: str) -> F.Column:
    """Whether a date text that can be parsed gives a time of day."""
    return F.col(text).contains(":")


def app_visits(events: DataFrame) -> DataFrame:
    """Runs of a user's events that follow each other within half an hour.

    Only the first delivery of an event counts.  Events without a user or a
    time of day are left out.  Events are counted by minute before they are put
    in order, so a heavy account brings a bounded number of rows to its task.
    """
    partitions = partitions_for(events)
    first = first_by(
        deal_out(events.select("event_id", "user_id", "event_date", "received_at"), ["event_id"], partitions),
        ["event_id"],
        [F.col("received_at").asc(), F.col("user_id").asc_nulls_last(), F.col("event_date").asc_nulls_last()],
    )
    timed = first.where(F.col("user_id").isNotNull() & _has_time("event_date")).select(
        "user_id", parse_timestamp("event_date").alias("at")
    ).where("at IS NOT NULL")
    timed = deal_out(timed.withColumn("minute", F.date_trunc("minute", "at")), ["user_id", "minute"], partitions)
    minutes = timed.groupBy("user_id", "minute").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.count(F.lit(1)).alias("events")
    )
    minutes = deal_out(minutes, ["user_id"], partitions)
    by_time = Window.partitionBy("user_id").orderBy("start")
    begins = F.coalesce(F.col("start") > F.lag("end").over(by_time) + F.expr(VISIT_GAP), F.lit(True))
    return (
        minutes.withColumn("begins", begins)
        .withColumn("visit", F.count_if("begins").over(by_time))
        .groupBy("user_id", "visit")
        .agg(F.min("start").alias("visit_start"), F.max("end").alias("visit_end"), F.sum("events").alias("event_count"))
        .drop("visit")
    )
