"""Profiling operators: shapes, missing values, schemas, value classes, samples.

Every profile is an aggregation that runs on the executors and returns a
small table; only schema metadata (column names and types) is read on the
driver.  Each table is scanned once per profile: all columns of a table are
counted in a single ``agg``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaslens.functions import amount_text_class, parse_amount


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _spark(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count (repeats included) and stored column count of every table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            )
            for name, df in tables.items()
        ]
    )


def _half_up_tenths(count: Column, total: Column) -> Column:
    """100 * count / total rounded half away from zero to one decimal, exactly; NULL if total is 0."""
    tenths = F.floor(F.try_divide(F.lit(2000) * count + total, F.lit(2) * total))
    return (tenths / 10.0).cast("double")


def null_profile(tables: Mapping[str, DataFrame], only_missing: bool = True) -> DataFrame:
    """NULL count and percentage (one decimal) per column, over all rows.

    With ``only_missing`` columns without NULLs give no row.  Empty strings
    and junk text are values, not NULLs.
    """
    frames = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
        )
        stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
        long = counts.selectExpr(
            "__rows", f"stack({len(df.columns)}, {stack}) AS (column_name, null_count)"
        ).select(
            F.lit(name).alias("table_name"),
            "column_name",
            F.col("null_count").cast("bigint").alias("null_count"),
            _half_up_tenths(F.col("null_count"), F.col("__rows")).alias("null_pct"),
        )
        frames.append(long.where(F.col("null_count") > 0) if only_missing else long)
    return _union(frames)


def schema_rows(name: str, stage: str, schema: T.StructType) -> list[tuple]:
    return [
        (name, stage, i + 1, f.name, f.dataType.simpleString())
        for i, f in enumerate(schema.fields)
    ]


SCHEMA_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ]
)


def schema_profile(stages: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Column names and lower-case type names per table and stage.

    ``stages`` maps a stage name (such as 'raw' or 'staged') to its tables.
    Only schemas are read; no data is scanned.
    """
    rows = [
        r
        for stage, tables in stages.items()
        for name, df in tables.items()
        for r in schema_rows(name, stage, df.schema)
    ]
    spark = _spark(next(iter(stages.values())))
    return spark.createDataFrame(rows, SCHEMA_PROFILE_SCHEMA)


VALUE_CLASSES = ("null", "integer", "decimal", "text")


def value_type_profile(df: DataFrame, col: str) -> DataFrame:
    """Count raw amount texts per class: 'null', 'integer', 'decimal', 'text'.

    Always four rows (zero counts included), from one aggregation pass.
    """
    cls = amount_text_class(col)
    counts = df.agg(*[F.count_if(cls == c).alias(c) for c in VALUE_CLASSES])
    stack = ", ".join(f"'{c}', `{c}`" for c in VALUE_CLASSES)
    return counts.selectExpr(f"stack({len(VALUE_CLASSES)}, {stack}) AS (value_class, value_count)")


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct raw values of a column, NULL included, compared exactly."""
    return df.select(col).distinct()


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def negative_count(df: DataFrame, col: str) -> DataFrame:
    """Number of values below zero after parsing by the amount rule."""
    return df.agg(F.count_if(parse_amount(col) < 0).alias("negative_count"))


def _sort_keys(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def first_values(
    df: DataFrame, table: str, columns: Sequence[str], order: Sequence[Column | str], n: int = 3
) -> DataFrame:
    """The stored type and the first ``n`` raw values of each column.

    Rows are taken in ``order`` (ascending, NULLs first); the columns in
    ``order`` must identify a row up to exact copies for the result to be
    deterministic.
    """
    # A top-n keeps n rows per task before a single merge; the row number
    # then runs over at most n rows.
    keys = [F.col(f"__o{i}").asc_nulls_first() for i in range(len(order))]
    top = df.select(*columns, *[o.alias(f"__o{i}") for i, o in enumerate(_sort_keys(order))])
    top = top.orderBy(*keys).limit(n)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*keys)))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return _union(
        [
            numbered.select(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("position").cast("int").alias("position"),
                F.lit(types[c]).alias("data_type"),
                F.col(c).cast("string").alias("raw_value"),
            )
            for c in columns
        ]
    )


def duplicate_count(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Rows that deduplication on each table's key would remove (NULL is one value)."""
    frames = []
    for name, key in keys.items():
        k = F.col(key)
        frames.append(
            tables[name]
            .agg(
                (
                    F.count(F.lit(1))
                    - F.count_distinct(k)
                    - F.coalesce(F.max(F.when(k.isNull(), 1).otherwise(0)), F.lit(0))  # an empty table has no maximum
                ).alias("duplicate_rows")
            )
            .select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.col("duplicate_rows").cast("bigint"),
            )
        )
    return _union(frames)
