"""Erase all that is stored about users who asked for deletion.

The folder `target` holds raw tables (`raw`) and what the staging and mart jobs
made of them (`staged`, `marts`).  Rows of the requested users leave the raw
tables, and staged tables and marts are built anew from the rest.  Invoices name
no user; they go with the subscriptions that they bill.

A table cannot be replaced by its own rows in one step, so the rows to keep are
first copied to `target/erasure`.  Only when all copies are complete are tables
replaced.  A run that stopped before that has changed nothing.  After a later
stop the next run first replaces all tables from the copies, so no invoice stays
because its subscription is already gone.  In the end the copies are emptied.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.operators.calendar import Period
from saaslens.plans import jobs, staging
from saaslens.plans.model import BUSINESS_PERIOD
from saaslens.sources.tables import load_tables, read_existing, scan_table, write_table, write_tables

BY_USER = ("users", "sessions", "subscriptions", "app_events")
ERASED_RAW = (*BY_USER, "invoices")
ERASED_MARTS = ("dim_user", "fact_subscription", "fact_invoice", "fact_activity")


class UsersRemain(RuntimeError):
    """Tables still hold rows of users who should be gone."""

    def __init__(self, rows: Mapping[str, int]):
        self.rows = dict(rows)
        super().__init__("rows of erased users remain in " + ", ".join(f"{name} ({n})" for name, n in sorted(self.rows.items())))


def _copies_wait(spark: SparkSession, copies: str) -> bool:
    """Whether an earlier run stopped after it had copied all rows to keep."""
    steps = read_existing(spark, f"{copies}/steps")
    last = steps.agg(F.max(F.struct("number", "copied")).alias("last")).first()["last"] if steps else None
    return bool(last and last["copied"])


def _log_step(spark: SparkSession, copies: str, copied: bool) -> None:
    steps = read_existing(spark, f"{copies}/steps")
    row = [(steps.count() + 1 if steps else 1, copied)]
    spark.createDataFrame(row, "number bigint, copied boolean").coalesce(1).write.mode("append").parquet(f"{copies}/steps")


def _replace_raw(spark: SparkSession, target: str) -> None:
    """Replace the raw tables by their copies, then note that the copies are of no more use."""
    write_tables(load_tables(spark, f"{target}/erasure", ERASED_RAW), f"{target}/raw")
    _log_step(spark, f"{target}/erasure", copied=False)


def _stored(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """All tables that hold data about users."""
    return (
        load_tables(spark, f"{target}/raw", ERASED_RAW)
        | load_tables(spark, f"{target}/staged", staging.STAGING_OUTPUTS)
        | load_tables(spark, f"{target}/marts", ERASED_MARTS)
    )


def _count(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    return {r["table_name"]: r["row_count"] for r in jobs.row_counts(tables).collect()}


def _held(tables: Mapping[str, DataFrame], users: DataFrame, subscriptions: DataFrame) -> dict[str, DataFrame]:
    """The rows of each table that belong to the given users or bill the given subscriptions."""
    held = {}
    for name, df in tables.items():
        keys = [k for k in (users, subscriptions) if k.columns[0] in df.columns]
        held[name] = reduce(DataFrame.unionAll, (df.join(k, k.columns, "left_semi").select(F.lit(1)) for k in keys))
    return held


def erase_users(spark: SparkSession, requested: DataFrame, target: str, period: Period = BUSINESS_PERIOD) -> DataFrame:
    """Erase the users in `requested` (user_id); (table_name, rows_removed, rows_left) of each table.

    Rows without a user stay.  Users of whom nothing is stored are no error, so
    a request can be repeated.  Raises `UsersRemain` if a table still holds one.
    """
    copies = f"{target}/erasure"
    if _copies_wait(spark, copies):
        _replace_raw(spark, target)
    before = _count(_stored(spark, target))

    raw = load_tables(spark, f"{target}/raw", ERASED_RAW)
    write_table(requested.select("user_id").where("user_id IS NOT NULL").distinct(), copies, "requested")
    users = scan_table(spark, copies, "requested")  # as it was, also if it came from the tables below
    billed = raw["subscriptions"].join(users, "user_id", "left_semi").select("subscription_id").distinct()
    write_table(billed, copies, "erased_subscriptions")
    subscriptions = scan_table(spark, copies, "erased_subscriptions")

    kept = {name: raw[name].join(users, "user_id", "left_anti").select(raw[name].columns) for name in BY_USER}
    kept["invoices"] = raw["invoices"].join(subscriptions, "subscription_id", "left_anti").select(raw["invoices"].columns)
    write_tables(kept, copies)
    _log_step(spark, copies, copied=True)
    _replace_raw(spark, target)
    jobs.marts_build(spark, f"{target}/raw", f"{target}/staged", f"{target}/marts", period)

    tables = _stored(spark, target)
    remaining = {name: n for name, n in _count(_held(tables, users, subscriptions)).items() if n}
    if remaining:
        raise UsersRemain(remaining)
    for name, df in load_tables(spark, copies, (*ERASED_RAW, "requested", "erased_subscriptions")).items():
        write_table(spark.createDataFrame([], df.schema), copies, name)
    after = _count(tables)
    rows = [(name, before[name] - after[name], after[name]) for name in tables]
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_left bigint")
