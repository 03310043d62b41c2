"""Data-quality reports over the raw tables, run before staging.

* ``check_relationships``: every foreign key's child rows, NULL keys,
  dangling references and repeated parent keys.
* ``raw_validation_report``: every kind of bad raw value per column.
* ``raw_profile_report``: the post-load profile as one long table.
* ``date_column_audit``: stored type and first values of each date column.

References are checked by counting the child and parent rows of each key
together.  Rows are dealt by key and by the part of the input they come from, in
partitions of a bounded number of rows, and then the counts by key alone.  So no
task keeps the keys of a whole file, and a hot key (an integration account
producing a tenth of all events) is spread over as many tasks as its input.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.functions import parse_amount, parse_timestamp
from saaslens.operators import profiling
from saaslens.operators.partitions import deal_out, partitions_for


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# The references between the raw tables (not enforced by the source database).
FOREIGN_KEYS = (
    ForeignKey("sessions", "user_id", "users", "user_id"),
    ForeignKey("subscriptions", "user_id", "users", "user_id"),
    ForeignKey("app_events", "user_id", "users", "user_id"),
    ForeignKey("subscriptions", "plan_id", "plans", "plan_id"),
    ForeignKey("invoices", "subscription_id", "subscriptions", "subscription_id"),
)

# Raw text date columns by table.
DATE_COLUMNS = {
    "users": ("signup_date",),
    "sessions": ("session_date",),
    "subscriptions": ("start_date", "end_date"),
    "invoices": ("period_start", "period_end", "invoice_date"),
    "app_events": ("event_date",),
}

# The key each table is deduplicated or identified by.
TABLE_KEYS = {
    "users": "user_id",
    "sessions": "session_id",
    "subscriptions": "subscription_id",
    "invoices": "invoice_id",
    "app_events": "event_id",
}

# What names a raw row in reports.
ROW_IDS = {**TABLE_KEYS, "users": "_seq", "sessions": "_seq"}

# Arrival order used to show "the first rows" of each raw table.
ARRIVAL_ORDER = {
    "users": ("_seq",),
    "sessions": ("_seq",),
    "subscriptions": ("subscription_id", "start_date", "end_date", "status", "user_id", "plan_id"),
    "invoices": ("invoice_id",),
    "app_events": ("received_at", "event_id"),
}


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _key_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-NULL key value (partial aggregation before the shuffle)."""
    return df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("k")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _dealt(df: DataFrame, col: str) -> DataFrame:
    """The rows with a key, dealt by it; keys that hardly repeat are not worth counting before that."""
    return deal_out(df.where(F.col(col).isNotNull()), [col], partitions_for(df))


def reference_counts(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row: child rows, those without a key, those whose key no parent has, and keys of several parents."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    rows = child.select(F.col(child_col).alias("k"), one.alias("children"), none.alias("parents")).unionAll(
        parent.select(F.col(parent_col).alias("k"), none.alias("children"), one.alias("parents"))
    )
    partitions = partitions_for(rows)
    sums = [F.sum("children").alias("children"), F.sum("parents").alias("parents")]
    parts = deal_out(rows.withColumn("part", F.spark_partition_id()), ["k", "part"], partitions).groupBy("k", "part").agg(*sums)
    keys = deal_out(parts, ["k"], partitions).groupBy("k").agg(*sums)
    has_key = F.col("k").isNotNull()
    children = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("children"))), F.lit(0)).cast("bigint")
    return keys.agg(
        children(F.lit(True)).alias("child_rows"),
        children(~has_key).alias("null_keys"),
        children(has_key & (F.col("parents") == 0)).alias("orphan_rows"),
        F.count_if(has_key & (F.col("parents") > 1)).alias("duplicate_parent_keys"),
    )


def _edge_report(tables: Mapping[str, DataFrame], fk: ForeignKey) -> DataFrame:
    return reference_counts(tables[fk.child_table], fk.child_column, tables[fk.parent_table], fk.parent_column).select(
        F.lit(fk.child_table).alias("child_table"),
        F.lit(fk.child_column).alias("child_column"),
        F.lit(fk.parent_table).alias("parent_table"),
        F.lit(fk.parent_column).alias("parent_column"),
        "child_rows",
        "null_keys",
        "orphan_rows",
        "duplicate_parent_keys",
    )


def check_relationships(tables: Mapping[str, DataFrame], keys=FOREIGN_KEYS) -> DataFrame:
    """Per foreign key: child rows, NULL keys, orphan rows, repeated parent keys."""
    return _union([_edge_report(tables, fk) for fk in keys])


def _check_row(table: str, column: str, check: str, violations) -> DataFrame:
    return violations.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check"),
        F.col("violations").cast("bigint"),
    )


def _plain_counts(table: str, df: DataFrame, checks) -> DataFrame:
    """The rows that fail each (column, check, condition), from one pass over the table."""
    present = [c for c in checks if c[0] in df.columns]
    counts = df.agg(*[F.count_if(fails).alias(f"n{i}") for i, (_, _, fails) in enumerate(present)])
    rows = [
        F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check"), F.col(f"n{i}").alias("violations"))
        for i, (column, check, _) in enumerate(present)
    ]
    return counts.select(F.inline(F.array(*rows)))


def _value_checks() -> dict[str, list[tuple]]:
    """Per table, the (column, check, condition) that a row can fail on its own."""
    checks = {
        table: [(c, "bad_date", F.col(c).isNotNull() & parse_timestamp(c).isNull()) for c in cols]
        for table, cols in DATE_COLUMNS.items()
    }
    checks["invoices"].append(("amount", "bad_amount", F.col("amount").isNotNull() & parse_amount("amount").isNull()))
    for table, col in (("users", "user_id"), ("sessions", "session_id"), ("app_events", "user_id")):
        checks[table].append((col, "null_key", F.col(col).isNull()))
    return checks


def raw_validation_report(tables: Mapping[str, DataFrame], keys=FOREIGN_KEYS) -> DataFrame:
    """Counts of every kind of bad raw value, zero counts included.

    bad_date: non-NULL text the date rule turns into NULL; bad_amount: the
    same for the amount rule; null_key: missing identifiers; repeated_key:
    rows with a key minus distinct keys; orphan: dangling references.
    """
    frames = [_plain_counts(table, tables[table], checks) for table, checks in _value_checks().items()]
    for table, col in TABLE_KEYS.items():
        copies = _key_counts(_dealt(tables[table], col), col).agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations"))
        frames.append(_check_row(table, col, "repeated_key", copies))
    for fk in keys:
        o = reference_counts(tables[fk.child_table], fk.child_column, tables[fk.parent_table], fk.parent_column)
        frames.append(
            _check_row(fk.child_table, fk.child_column, "orphan", o.select(F.col("orphan_rows").alias("violations")))
        )
    return _union(frames)


def _failing(table: str, df: DataFrame, checks) -> DataFrame:
    """A row for each (column, check, condition) that a raw row fails, from one pass over the table."""
    failed = [
        F.when(fails, F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check"), F.col(column).cast("string").alias("raw_value")))
        for column, check, fails in checks
        if column in df.columns
    ]
    return df.select(
        F.lit(table).alias("table_name"), F.col(ROW_IDS[table]).alias("row_id"), F.explode(F.array_compact(F.array(*failed))).alias("f")
    ).select("table_name", "f.column_name", "f.check", "row_id", "f.raw_value")


def raw_failing_rows(tables: Mapping[str, DataFrame], keys=FOREIGN_KEYS) -> DataFrame:
    """The raw rows behind the validation report, once for each column and check that they fail.

    Of repeated keys every row is listed, the first included.  For dangling keys,
    a task holds the distinct keys of the referenced table and passes the rows by
    them, so that no task sorts rows or keeps those of a busy key.
    """
    frames = [_failing(table, tables[table], checks) for table, checks in _value_checks().items()]
    for table, col in TABLE_KEYS.items():
        rows = _dealt(tables[table], col).withColumn("__copies", F.count(F.lit(1)).over(Window.partitionBy(col)))
        frames.append(_failing(table, rows.where("__copies > 1"), [(col, "repeated_key", F.lit(True))]))
    for fk in keys:
        child, parent = tables[fk.child_table], tables[fk.parent_table]
        known = parent.select(F.col(fk.parent_column).alias(fk.child_column)).distinct().hint("shuffle_hash")
        dangling = child.where(F.col(fk.child_column).isNotNull()).join(known, fk.child_column, "left_anti")
        frames.append(_failing(fk.child_table, dangling, [(fk.child_column, "orphan", F.lit(True))]))
    return _union(frames)


def raw_profile_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Shapes, NULL counts, amount classes, distinct statuses and negative amounts.

    One long table of (table_name, column_name, metric, value_count).
    """
    shape = profiling.table_shape(tables)
    shapes = shape.selectExpr(
        "table_name",
        "CAST(NULL AS STRING) AS column_name",
        "stack(2, 'rows', row_count, 'columns', CAST(column_count AS BIGINT)) AS (metric, value_count)",
    )
    nulls = profiling.null_profile(tables).select(
        "table_name", "column_name", F.lit("nulls").alias("metric"), F.col("null_count").alias("value_count")
    )
    types = profiling.value_type_profile(tables["invoices"], "amount").select(
        F.lit("invoices").alias("table_name"),
        F.lit("amount").alias("column_name"),
        F.concat(F.lit("type_"), "value_class").alias("metric"),
        F.col("value_count").cast("bigint"),
    )
    statuses = profiling.distinct_values(tables["subscriptions"], "status").select(
        F.lit("subscriptions").alias("table_name"),
        F.coalesce(F.col("status"), F.lit("NULL")).alias("column_name"),
        F.lit("status_value").alias("metric"),
        F.lit(1).cast("bigint").alias("value_count"),
    )
    negative = profiling.negative_count(tables["invoices"], "amount").select(
        F.lit("invoices").alias("table_name"),
        F.lit("amount").alias("column_name"),
        F.lit("negative").alias("metric"),
        F.col("negative_count").cast("bigint").alias("value_count"),
    )
    return _union([shapes, nulls, types, statuses, negative])


def date_column_audit(tables: Mapping[str, DataFrame], n: int = 3) -> DataFrame:
    """Stored type and the first ``n`` raw values of every raw date column."""
    frames = []
    for table, cols in DATE_COLUMNS.items():
        df = tables[table]
        present = [c for c in cols if c in df.columns]
        if present:
            frames.append(profiling.first_values(df, table, present, list(ARRIVAL_ORDER[table]), n))
    return _union(frames)
