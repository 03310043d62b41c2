"""Incremental staging of users: merge newly arrived raw rows into the staged table.

The staged user table is kept as numbered snapshots, each in a folder of its
own, and a small table lists the published ones.  A merge reads the latest
published snapshot and the new batch, keeps the first-arrived row per
``user_id`` (NULL ids are one key) and writes the next snapshot.  It is
published only once it is complete, so a merge that dies halfway leaves the
previous snapshot current, and merging the same batch twice yields the same
rows.  Only the staged table (one row per user), never the raw history, is
reread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.functions import parse_timestamp
from saaslens.operators.cleaning import dedup_by_key
from saaslens.sources.tables import read_existing

STATE_COLUMNS = ("user_id", "signup_date", "region", "_seq")


def _latest(spark: SparkSession, store: str) -> tuple[DataFrame | None, int]:
    published = read_existing(spark, f"{store}/published")
    version = published.agg(F.max("version")).first()[0] if published else None
    if version is None:
        return None, 0
    return spark.read.parquet(f"{store}/snapshots/{version}"), int(version)


def merge_user_batch(spark: SparkSession, store: str, batch: DataFrame) -> int:
    """Upsert a batch of raw user rows into the staged store; returns the new version."""
    parsed = batch.select(
        "user_id", parse_timestamp("signup_date").alias("signup_date"), "region", "_seq"
    )
    current, version = _latest(spark, store)
    merged = parsed if current is None else current.select(*STATE_COLUMNS).unionByName(parsed)
    result = dedup_by_key(merged, ["user_id"], ["_seq"])
    result.write.mode("overwrite").parquet(f"{store}/snapshots/{version + 1}")
    spark.range(version + 1, version + 2, 1, 1).toDF("version").write.mode("append").parquet(f"{store}/published")
    return version + 1


def staged_users(spark: SparkSession, store: str) -> DataFrame:
    """The current staged users: one row per user_id, first-arrived row."""
    current, _ = _latest(spark, store)
    if current is None:
        return spark.createDataFrame([], "user_id bigint, signup_date timestamp_ntz, region string")
    return current.select("user_id", "signup_date", "region")
