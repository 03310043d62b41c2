"""Intermediate tables in the session's shared checkpoint folder.

A written table survives lost executors, and later steps read it instead of
computing it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saaslens.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows under a fresh name and read them back."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Replaced:
    """A table that is written anew in every step of a job; the version before goes once the next is complete."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose, self.path = spark, purpose, None

    def write(self, df: DataFrame) -> DataFrame:
        """Write the rows, which may come from the version before, and read them back."""
        before, self.path = self.path, scratch_path(self.spark, self.purpose)
        df.write.parquet(self.path)
        self._remove(before)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        """Remove the last version; nothing may read it any more."""
        self._remove(self.path)
        self.path = None

    def _remove(self, path: str | None) -> None:
        if path:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
