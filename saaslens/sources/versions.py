"""Versions of stored tables that readers see only once they are complete.

Each version lies in a folder of its own and never changes.  A small table
lists the published ones, and its last row names what is current.  That row is
one file, so it is there or not: a reader finds the old version or the new one,
and a version whose job failed is never found.  Old versions stay readable for
readers that have opened them; removing them is left to the storage's own
retention rules.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from saaslens.sources.tables import read_existing


class ChangedMeanwhile(RuntimeError):
    """Another job published a version after this one had read the tables it builds on."""


@dataclass(frozen=True)
class Version:
    number: int
    folder: str


@dataclass(frozen=True)
class VersionStore:
    """The versions kept under one folder."""

    spark: SparkSession
    root: str

    def current(self) -> Version | None:
        """The version published last, or None before the first."""
        published = read_existing(self.spark, f"{self.root}/published")
        if published is None:
            return None
        last = published.agg(F.max(F.struct("number", "folder")).alias("v")).first()["v"]
        return Version(last["number"], f"{self.root}/versions/{last['folder']}") if last else None

    def draft(self) -> Version:
        """The next version, in a folder that nothing has used before."""
        current = self.current()
        number = current.number + 1 if current else 1
        return Version(number, f"{self.root}/versions/{number}-{uuid.uuid4().hex[:12]}")

    def publish(self, version: Version) -> None:
        """Make a complete version the current one."""
        current = self.current()
        if current and current.number >= version.number:
            raise ChangedMeanwhile(f"version {current.number} of {self.root} is newer than what this job has read")
        row = [(version.number, version.folder.rsplit("/", 1)[-1])]
        self.spark.createDataFrame(row, "number bigint, folder string").coalesce(1).write.mode("append").parquet(
            f"{self.root}/published"
        )
