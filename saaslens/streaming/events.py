"""Streaming jobs over the app event log.

The event log arrives as Parquet files in a folder (or a single file); rows
inside a file are in arrival (``received_at``) order and files are picked up
in arrival order.  Every job writes an append-only Parquet sink with a
checkpoint, so a stopped or failed job resumes where it left off without
losing or repeating input.

* :func:`stage_events_stream`: the staging rules applied row by row.
* :func:`dedup_events_stream`: each event once, its earliest copy.  The
  delivered output itself is the record of seen ids.  It lies in a folder for
  each day of arrival, and a batch opens only those of the last three days
  (the longest a re-send can trail).
* :func:`daily_active_users_stream` / :func:`event_counts_stream`: the
  lateness rule is applied exactly, row by row, against ``received_at``.
  Each batch stores the distinct keys of its on-time rows.  A window closes
  when the collector's clock, the largest ``received_at`` seen, passes its
  deadline, and is then counted and emitted once.  Keys lie in a folder for each
  day on which windows close; a batch opens only the folders of windows that
  close with it, so it takes as long after a year as on the first day.  Keys of
  closed windows are kept for the final counts, because files may overlap in time:
  an on-time row that is read after its window closed is kept with the keys
  and reported as late, so the final counts never depend on how the log was
  cut into files.

The clock is ``received_at``, never the device clock that stamps
``event_date``: devices with clocks running ahead would close windows early.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saaslens.functions import utc_wallclock
from saaslens.operators.cleaning import first_by
from saaslens.plans.staging import stg_events
from saaslens.sources.contracts import RAW_TABLES, ContractViolation
from saaslens.sources.tables import read_existing

EVENT_COLUMNS = ("event_id", "user_id", "event_date", "event_name", "received_at")


@dataclass(frozen=True)
class StreamLocations:
    """Where a streaming job writes its rows and its progress."""

    sink: str
    checkpoint: str


@dataclass(frozen=True)
class EventLog:
    """A folder the collector drops event files into; ``files`` selects them by name."""

    folder: str
    files: str = "*"


def checked_event_stream(
    spark: SparkSession, log: EventLog, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The raw event log as a stream, its schema checked before the stream starts.

    The columns found in the log must include the contract's required
    columns; the stream is then declared with the contract schema, so no
    schema inference happens while it runs.
    """
    contract = RAW_TABLES["app_events"]
    found = spark.read.option("pathGlobFilter", log.files).parquet(log.folder)
    missing = contract.missing_columns(found)
    if missing:
        raise ContractViolation(f"app_events stream lacks columns: {', '.join(missing)}")
    reader = spark.readStream.schema(contract.schema).option("pathGlobFilter", log.files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(log.folder)


def _sink(df: DataFrame, where: StreamLocations, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", where.checkpoint)
        .option("path", where.sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stage_events_stream(
    spark: SparkSession,
    source: EventLog,
    where: StreamLocations,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every raw event, cleaned by the staging rules, to the staged table."""
    staged = stg_events(checked_event_stream(spark, source, max_files_per_trigger))
    return _sink(staged.select(*EVENT_COLUMNS), where, available_now)


def _write_batch(rows: DataFrame, path: str, day: str, batch_id: int) -> None:
    """Write a batch's rows by day, replacing what an earlier try of the same batch has written."""
    numbered = rows.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", day)
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day, "batch_id").parquet(path)


def _read_days(spark: SparkSession, path: str, day: str, first: date, last: date) -> DataFrame | None:
    """What earlier batches have written for the days from first to last; other folders are not even listed."""
    days = ",".join(str(first + timedelta(days=i)) for i in range((last - first).days + 1))
    return read_existing(spark, f"{path}/{day}={{{days}}}", base=path)


def _deliver_new_events(sink: str, horizon_hours: int):
    """The per-batch step of :func:`dedup_events_stream` (runs on the driver, work on executors)."""
    day = "received_day"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        first = first_by(batch, ["event_id"], [F.col("received_at").asc(), *[F.col(c).asc_nulls_last() for c in EVENT_COLUMNS]])
        first = first.withColumn(day, F.to_date(utc_wallclock("received_at"))).persist()
        try:
            earliest, from_day, to_day = first.agg(F.min("received_at"), F.min(day), F.max(day)).first()
            if earliest is None:
                return
            since = from_day - timedelta(days=horizon_hours // 24 + 1)
            delivered, new = _read_days(batch.sparkSession, sink, day, since, to_day), first
            if delivered is not None:
                recent = delivered.where(
                    (F.col("batch_id") < batch_id)
                    & (F.col("received_at") >= F.lit(earliest) - F.expr(f"INTERVAL {horizon_hours} HOURS"))
                ).select("event_id")
                new = first.join(recent, "event_id", "left_anti")
            _write_batch(new.select(*EVENT_COLUMNS, day), sink, day, batch_id)
        finally:
            first.unpersist()

    return deliver


def dedup_events_stream(
    spark: SparkSession,
    source: EventLog,
    where: StreamLocations,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    resend_horizon_hours: int = 72,
) -> StreamingQuery:
    """Deliver every event once: the copy of each event_id with the earliest received_at.

    Each micro-batch keeps the earliest copy of every event it holds, then
    drops events already delivered by an earlier batch within the re-send
    horizon (a pruned read of the recent part of the output).  A batch writes
    its own folder named by its batch id and overwrites it when retried, so
    the output is exactly once across failures and restarts.
    """
    raw = checked_event_stream(spark, source, max_files_per_trigger).select(*EVENT_COLUMNS)
    writer = (
        raw.writeStream.foreachBatch(_deliver_new_events(where.sink, resend_horizon_hours))
        .option("checkpointLocation", where.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _counted_events(spark, source, max_files_per_trigger):
    staged = stg_events(checked_event_stream(spark, source, max_files_per_trigger))
    return staged.where(F.col("event_date").isNotNull()).withColumn(
        "received_utc", utc_wallclock("received_at")
    )


def _count_windows(sink: str, window: list[str], member: str):
    """The per-batch step of the counting streams.

    Rows carry the window's columns, the member to count once, the window's
    ``deadline`` and ``received_utc``.  Each batch writes folders named by its
    number and replaces them when it is retried.
    """

    day, keys_at = "deadline_day", f"{sink}/keys"

    def clock_before(spark: SparkSession, batch_id: int):
        """The collector's clock after the last batch; only if that left none are all earlier ones read."""
        last = read_existing(spark, f"{sink}/clock/batch_id={batch_id - 1}")
        if last is None:
            every = read_existing(spark, f"{sink}/clock")
            last = every.where(F.col("batch_id") < batch_id) if every is not None else None
        return last.agg(F.max("clock")).first()[0] if last is not None else None

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is read and parsed once: arrivals of each member give the clock and what came in time.
        arrivals = batch.groupBy(*window, member, "deadline").agg(F.min("received_utc").alias("first"), F.max("received_utc").alias("last"))
        arrivals = arrivals.withColumn(day, F.to_date("deadline")).persist()
        try:
            in_time = F.col("first") < F.col("deadline")
            latest, first_day = arrivals.agg(F.max("last"), F.min(F.when(in_time, F.col(day)))).first()
            if latest is None:
                return
            earlier = clock_before(spark, batch_id)
            clock = max(latest, earlier or latest)
            keys = arrivals.where(in_time).select(*window, member, "deadline", day)
            first_day = earlier.date() if earlier else first_day
            _write_batch(keys, keys_at, day, batch_id)
            per_window = lambda df: df.groupBy(*window).agg(F.count_distinct(member).alias("members"))
            open_before = F.lit(True) if earlier is None else F.col("deadline") > F.lit(earlier)
            known = _read_days(spark, keys_at, day, first_day, clock.date()) if first_day and first_day <= clock.date() else None
            closing = (keys if known is None else known.where(F.col("batch_id") <= batch_id)).where(
                open_before & (F.col("deadline") <= F.lit(clock))
            )
            per_window(closing).write.mode("overwrite").parquet(f"{sink}/closed/batch_id={batch_id}")
            per_window(keys.where(~open_before)).write.mode("overwrite").parquet(f"{sink}/late/batch_id={batch_id}")
        finally:
            arrivals.unpersist()
        now = spark.range(1).select(F.lit(clock).alias("clock"))
        now.write.mode("overwrite").parquet(f"{sink}/clock/batch_id={batch_id}")

    return count


def _start_counting(rows: DataFrame, where: StreamLocations, window: list[str], member: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(_count_windows(where.sink, window, member)).option("checkpointLocation", where.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def closed_windows(spark: SparkSession, sink: str) -> DataFrame:
    """The windows that a counting stream has emitted, each once, with their ``members``."""
    return spark.read.parquet(f"{sink}/closed").drop("batch_id")


def late_members(spark: SparkSession, sink: str) -> DataFrame:
    """On-time members read after their window was emitted, counted per window and batch."""
    return spark.read.parquet(f"{sink}/late")


def daily_active_users_stream(
    spark: SparkSession,
    source: EventLog,
    where: StreamLocations,
    lateness_hours: int = 72,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count each UTC day's distinct users.

    An event counts if it has a user and a parsed time and reaches the
    collector before its UTC day ends plus ``lateness_hours``.
    """
    day = F.to_date("event_date")
    rows = _counted_events(spark, source, max_files_per_trigger).where(F.col("user_id").isNotNull()).select(
        day.alias("activity_date"),
        "user_id",
        F.timestamp_add("HOUR", F.lit(24 + lateness_hours), F.to_timestamp_ntz(day)).alias("deadline"),
        "received_utc",
    )
    return _start_counting(rows, where, ["activity_date"], "user_id", available_now)


def daily_active_users_result(spark: SparkSession, sink: str) -> DataFrame:
    """Active users per day from all stored keys, open days included."""
    return (
        spark.read.parquet(f"{sink}/keys")
        .groupBy("activity_date")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def event_counts_stream(
    spark: SparkSession,
    source: EventLog,
    where: StreamLocations,
    lateness_hours: int = 2,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count each UTC hour's distinct events by event name.

    A row counts for its hour if it reaches the collector before the hour
    ends plus ``lateness_hours``.
    """
    start = F.date_trunc("hour", F.col("event_date")).cast("timestamp_ntz")
    rows = _counted_events(spark, source, max_files_per_trigger).select(
        start.alias("window_start"),
        F.timestamp_add("HOUR", F.lit(1), start).alias("window_end"),
        "event_name",
        "event_id",
        F.timestamp_add("HOUR", F.lit(1 + lateness_hours), start).alias("deadline"),
        "received_utc",
    )
    return _start_counting(rows, where, ["window_start", "window_end", "event_name"], "event_id", available_now)


def event_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    """Distinct events per hour and event name from all stored keys, open hours included."""
    return (
        spark.read.parquet(f"{sink}/keys")
        .groupBy("window_start", "window_end", "event_name")
        .agg(F.count_distinct("event_id").alias("event_count"))
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an available-now query has processed all current input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
