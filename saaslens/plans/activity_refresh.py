"""Refresh of the activity mart from deliveries of new events.

Beside the mart (events per user, day and name, in one folder a month), the
store keeps the keys of all events counted so far.  A delivery is reduced to
the event keys that are new; only the months that gain some are counted again,
by adding the new counts to the old ones.  All other months stay in the files
they are in.

Each merge writes new folders and publishes one list that says which folder
holds which month.  A merge that fails publishes nothing, so it can be run
again, and a delivery that is merged twice brings no new keys.  Merges into
one store must follow each other; one that was overtaken raises an error and
can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.operators.calendar import month_start
from saaslens.plans import staging
from saaslens.sources.versions import VersionStore

KEY = ("user_id", "activity_date", "event_name", "event_id")
MART = "user_id bigint, activity_date date, event_name string, event_count bigint"
KEYS = "user_id bigint, activity_date date, event_name string, event_id bigint"
LAYOUT = "month date, counts string, keys array<string>"
MOST_KEY_FOLDERS = 24  # of a month, before they are written together


def event_keys(events: DataFrame) -> DataFrame:
    """The distinct events that count, by user, day and name; rows without a user or time are left out."""
    staged = staging.stg_events(events).where("user_id IS NOT NULL AND event_date IS NOT NULL")
    return staged.withColumn("activity_date", F.to_date("event_date")).select(*KEY).distinct()


class ActivityMart:
    """The activity mart kept under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.versions = spark, VersionStore(spark, root)

    def _layout(self) -> dict:
        """For each month, its folder of counts and its folders of event keys."""
        version = self.versions.current()
        if version is None:
            return {}
        rows = self.spark.read.schema(LAYOUT).parquet(f"{version.folder}/layout").collect()
        return {r["month"]: (r["counts"], r["keys"]) for r in rows}

    def _read(self, schema: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def table(self) -> DataFrame:
        """The mart: user_id, activity_date, event_name and event_count."""
        return self._read(MART, [counts for counts, _ in self._layout().values()])

    def merge(self, events: DataFrame) -> list:
        """Count the raw events of a delivery that no earlier one brought; returns the months that changed."""
        layout, new = self._layout(), self.versions.draft()
        delivered = event_keys(events).withColumn("month", month_start(F.col("activity_date"))).persist()
        try:
            months = [r["month"] for r in delivered.select("month").distinct().collect()]
            days = delivered.select("activity_date").distinct()
            known = self._read(KEYS, [f for m in months if m in layout for f in layout[m][1]])
            # Days are few, so of all that is known only theirs goes into the comparison.
            known = known.join(days, "activity_date", "left_semi")
            unseen = delivered.join(known, list(KEY), "left_anti")
            self._write_months(unseen, f"{new.folder}/keys")
        finally:
            delivered.unpersist()
        fresh = self.spark.read.schema(f"{KEYS}, month date").parquet(f"{new.folder}/keys")
        changed = sorted(r["month"] for r in fresh.select("month").distinct().collect())
        if not changed:
            return []
        added = fresh.groupBy("user_id", "activity_date", "event_name").agg(F.count(F.lit(1)).alias("event_count"))
        counted = self._read(MART, [layout[m][0] for m in changed if m in layout])
        counts = counted.unionByName(added).groupBy("user_id", "activity_date", "event_name").agg(
            F.sum("event_count").alias("event_count")
        )
        self._write_months(counts.withColumn("month", month_start(F.col("activity_date"))), f"{new.folder}/counts")
        for month in changed:
            keys = [*(layout[month][1] if month in layout else []), f"{new.folder}/keys/month={month}"]
            layout[month] = (f"{new.folder}/counts/month={month}", keys)
        self._join_key_folders(layout, new.folder)
        rows = [(month, counts, keys) for month, (counts, keys) in layout.items()]
        self.spark.createDataFrame(rows, LAYOUT).coalesce(1).write.parquet(f"{new.folder}/layout")
        self.versions.publish(new)
        return changed

    def _write_months(self, rows: DataFrame, path: str) -> None:
        rows.hint("rebalance", "month").write.partitionBy("month").parquet(path)

    def _join_key_folders(self, layout: dict, folder: str) -> None:
        """Write the keys of months that lie in many folders into one."""
        for month, (counts, keys) in layout.items():
            if len(keys) > MOST_KEY_FOLDERS:
                joined = f"{folder}/joined-keys/month={month}"
                self._read(KEYS, keys).write.parquet(joined)
                layout[month] = (counts, [joined])
