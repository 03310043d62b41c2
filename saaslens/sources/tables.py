"""Table access by name: scan, bulk load with one combined error, replace-writes.

A :class:`Namespace` is where a set of named tables lives: either a folder
holding one Parquet dataset per table (``<root>/<name>.parquet``) or a
catalog database.  Names are handed to the reader API, never pasted into SQL
text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Namespace:
    """A folder of Parquet tables (``root``) or a catalog database (``database``)."""

    root: str | None = None
    database: str | None = None

    def __post_init__(self):
        if (self.root is None) == (self.database is None):
            raise ValueError("give exactly one of root or database")

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"


def as_namespace(source: Namespace | str) -> Namespace:
    return source if isinstance(source, Namespace) else Namespace(root=str(source))


class TablesUnavailable(RuntimeError):
    """Raised once, naming every table that could not be read."""

    def __init__(self, failures: Mapping[str, str]):
        self.failures = dict(failures)
        names = ", ".join(sorted(self.failures))
        super().__init__(f"cannot read tables: {names}")


class WritesFailed(RuntimeError):
    """Raised after all writes were tried, naming every write that failed."""

    def __init__(self, failures: Mapping[str, str]):
        self.failures = dict(failures)
        names = ", ".join(sorted(self.failures))
        super().__init__(f"failed to write tables: {names}")


def scan_table(spark: SparkSession, source: Namespace | str, name: str) -> DataFrame:
    """Full scan of one named table: every row and column as stored."""
    ns = as_namespace(source)
    if ns.database is not None:
        return spark.read.table(ns.qualified(name))
    return spark.read.parquet(ns.path(name))


def read_existing(spark: SparkSession, path: str, base: str | None = None) -> DataFrame | None:
    """The Parquet data under ``path``, or None if the path does not exist.

    ``base`` names the folder of the whole table if the path leads to some of
    its partitions, whose columns are then kept.  Every other failure is
    raised: data that cannot be read is not missing.
    """
    reader = spark.read.option("basePath", base) if base else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def load_tables(
    spark: SparkSession, source: Namespace | str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Open every named table; if any cannot be read, raise one error naming all.

    Each table is resolved (its schema is read) so a missing or unreadable
    table fails here rather than halfway through a job.  No rows are read.
    """
    tables, failures = open_tables(spark, source, names)
    if failures:
        raise TablesUnavailable(failures)
    return tables


def open_tables(
    spark: SparkSession, source: Namespace | str, names: Iterable[str]
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """The tables that can be read, and an error message for each that cannot."""
    tables: dict[str, DataFrame] = {}
    failures: dict[str, str] = {}
    for name in names:
        try:
            df = scan_table(spark, source, name)
            df.schema  # resolve files and schema now
            tables[name] = df
        except Exception as exc:  # any reader error counts as unreadable
            failures[name] = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
    return tables, failures


def write_table(
    df: DataFrame,
    target: Namespace | str,
    name: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Replace table ``name`` in ``target`` with ``df``, contents and schema.

    Never appends: whatever was stored under the name before is gone after a
    successful write.  A missing namespace (folder or database) is created.
    """
    ns = as_namespace(target)
    # "static": a replace drops old partitions too, whatever the session's overwrite mode is.
    if partition_by:
        df = df.hint("rebalance", *partition_by)  # few files a partition, large ones still split
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if ns.database is not None:
        df.sparkSession.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": ns.database}
        )
        writer.format("parquet").saveAsTable(ns.qualified(name))
    else:
        writer.parquet(ns.path(name))


def write_tables(
    tables: Mapping[str, DataFrame],
    target: Namespace | str,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> None:
    """Write every table, then raise one error naming each write that failed."""
    failures: dict[str, str] = {}
    for name, df in tables.items():
        try:
            write_table(df, target, name, (partition_by or {}).get(name, ()))
        except Exception as exc:  # keep going; report every failure together
            failures[name] = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
    if failures:
        raise WritesFailed(failures)
