"""Write jobs: staging and marts, each replacing its tables in a target namespace.

``run_staging`` checks the raw tables' contracts before any work, stages
all five tables, tries every write and only then fails naming each write
that failed, and returns the cleaning audit computed from the tables as
written.  ``build_marts`` reads the staged tables back, builds the star
schema, writes it (facts partitioned by month), verifies every grain and
returns the written row counts.  Reading written tables back cuts the
lineage between the two jobs, and a rerun replaces rather than appends, so
both jobs are idempotent and survive lost executors by recomputing tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.operators.calendar import Period, month_start
from saaslens.operators.partitions import deal_out
from saaslens.plans import marts, staging
from saaslens.plans.model import BUSINESS_PERIOD, Warehouse
from saaslens.sources.contracts import RAW_TABLES, STAGING_INPUTS, check_contracts
from saaslens.sources.tables import Namespace, TablesUnavailable, load_tables, open_tables, scan_table, write_tables

MART_PARTITIONS = {"fact_invoice": ["invoice_month"], "fact_activity": ["activity_month"]}


class GrainViolation(RuntimeError):
    """A mart table holds two rows with the same key."""


def run_staging(raw: Mapping[str, DataFrame], target: Namespace | str) -> DataFrame:
    """Validate, stage and write the five staged tables; return the audit."""
    check_contracts(raw, STAGING_INPUTS)
    staged = staging.staged_tables(dict(raw))
    write_tables(staged, target)
    spark = next(iter(raw.values())).sparkSession
    written = {name: scan_table(spark, target, name) for name in staged}
    return staging.staging_audit(dict(raw), written)


def staging_run(spark: SparkSession, source: Namespace | str, target: Namespace | str) -> DataFrame:
    """Load the six raw tables and run staging.

    One error names every table that cannot be read and every missing column.
    """
    raw, failures = open_tables(spark, source, STAGING_INPUTS)
    for name, df in raw.items():
        failures |= {f"{name}.{c}": "missing column" for c in RAW_TABLES[name].missing_columns(df)}
    if failures:
        raise TablesUnavailable(failures)
    return run_staging(raw, target)


def repeated_keys(df: DataFrame, keys) -> DataFrame:
    """One row: the number of key values held by more than one row."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("repeated"))
    )


def stored_keys(table: DataFrame, keys) -> DataFrame:
    """The keys of a stored table, dealt out so that a task counts a bounded number of them."""
    return deal_out(table.select(*keys), keys)


def write_marts(
    spark: SparkSession,
    staged: Namespace | str,
    plans: DataFrame,
    target: Namespace | str,
    period: Period = BUSINESS_PERIOD,
) -> dict[str, DataFrame]:
    """Build the six mart tables from written staged tables, write them and open them as written."""
    wh = Warehouse(spark, tables={"plans": plans}, period=period)
    for name in staging.STAGING_OUTPUTS:
        wh.__dict__[name] = scan_table(spark, staged, name)
    tables = wh.marts()
    tables["fact_activity"] = tables["fact_activity"].withColumn(
        "activity_month", month_start(F.col("activity_date"))
    )
    write_tables(tables, target, MART_PARTITIONS)
    return {name: scan_table(spark, target, name) for name in tables}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The number of rows of each table."""
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def build_marts(
    spark: SparkSession,
    staged: Namespace | str,
    plans: DataFrame,
    target: Namespace | str,
    period: Period = BUSINESS_PERIOD,
) -> DataFrame:
    """Build, write and verify the six mart tables from written staged tables."""
    written = write_marts(spark, staged, plans, target, period)
    checks = None
    for name, keys in marts.MART_KEYS.items():
        r = repeated_keys(stored_keys(written[name], keys), keys).select(F.lit(name).alias("table_name"), "repeated")
        checks = r if checks is None else checks.unionByName(r)
    bad = [r["table_name"] for r in checks.where(F.col("repeated") > 0).collect()]
    if bad:
        raise GrainViolation(f"repeated keys in: {', '.join(sorted(bad))}")
    return row_counts(written)


def marts_build(
    spark: SparkSession,
    source: Namespace | str,
    staged: Namespace | str,
    target: Namespace | str,
    period: Period = BUSINESS_PERIOD,
) -> DataFrame:
    """Stage the raw tables into ``staged``, then build the marts into ``target``."""
    staging_run(spark, source, staged)  # writes the tables; its audit is computed only when asked for
    plans = load_tables(spark, source, ["plans"])["plans"]
    return build_marts(spark, staged, plans, target, period)
