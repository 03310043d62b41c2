"""Raw CSV exports: write and load with a declared schema, losslessly.

Convention (that of PostgreSQL's CSV export): an unquoted empty field is
NULL and a quoted empty field ``""`` is the empty string.  Values keep their
leading and trailing white space, tabs and embedded line breaks; quotes are
doubled.  Loading never infers types: ids are ``bigint``, flags ``boolean``,
prices ``decimal(18,2)``, arrival times ``timestamp`` and every other column
text, so malformed dates and amounts reach staging unchanged.

Spark's CSV reader compares a parsed value with ``nullValue`` after removing
quotes, which would turn ``""`` into NULL as well.  Quoted empty fields are
therefore read as a lone NUL character and mapped back to ``''``; exported
database text cannot contain NUL, so the marker cannot collide with data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaslens.sources.contracts import RAW_TABLES
from saaslens.sources.tables import Namespace, TablesUnavailable, scan_table, write_table

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_QUOTED_EMPTY = "\u0000"

_COMMON = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def csv_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.csv"


def write_csv(df: DataFrame, root: str, name: str) -> None:
    """Export a table as headered, gzipped CSV files under ``<root>/<name>.csv``.

    A CSV file is read by one task in any case, so compression costs no parallelism.
    """
    (
        df.write.mode("overwrite")
        .options(**_COMMON, lineSep="\n", emptyValue='""', nullValue="", compression="gzip")
        .csv(csv_path(root, name))
    )


def read_csv(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``<root>/<name>.csv`` with the declared ``schema`` (no inference).

    The header must name the schema's columns in their order; a reordered
    export fails instead of filling the wrong columns.  Quoted values may hold
    line breaks, so a file is read by one task: split large exports into files.
    """
    df = (
        spark.read.schema(schema)
        .options(**_COMMON, multiLine="true", mode="FAILFAST", enforceSchema="false", emptyValue=_QUOTED_EMPTY)
        .csv(csv_path(root, name))
    )
    return df.select(
        *[
            F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def ingest_csv_tables(
    spark: SparkSession,
    csv_root: str,
    target: Namespace | str,
    names,
    contracts: Mapping = RAW_TABLES,
) -> dict[str, DataFrame]:
    """Load each CSV export with its declared schema and write it as a raw table.

    Every table is attempted; unreadable ones are reported together.  Each
    landed table replaces the previous one.  Returns the landed tables as
    read back from ``target``.
    """
    failures: dict[str, str] = {}
    landed: dict[str, DataFrame] = {}
    for name in names:
        try:
            df = read_csv(spark, csv_root, name, contracts[name].schema)
            write_table(df, target, name)
            landed[name] = scan_table(spark, target, name)
        except Exception as exc:  # report all unreadable exports together
            failures[name] = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
    if failures:
        raise TablesUnavailable(failures)
    return landed


def multiset_mismatch(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: rows of ``left`` missing from ``right`` plus the reverse, as multisets."""
    cols = right.columns
    both = left.select(*cols, F.lit(1).alias("__side")).unionByName(right.select(*cols, F.lit(-1).alias("__side")))
    surplus = both.groupBy(*cols).agg(F.sum("__side").alias("rows"))
    return surplus.agg(F.coalesce(F.sum(F.abs("rows")), F.lit(0)).alias("mismatched_rows"))
