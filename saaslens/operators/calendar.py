"""Calendars: the observed period and day, week and month spines.

Metrics report every day, week or month of a period, including empty ones,
so results are joined onto a spine.  Spines are generated from two literals
with ``sequence`` and are tiny (one row per day of the period), so Spark's
size-based join selection broadcasts them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A closed range of calendar days ``[first_day, last_day]``."""

    first_day: date
    last_day: date

    def __post_init__(self):
        if self.last_day < self.first_day:
            raise ValueError("period ends before it starts")

    @property
    def first(self) -> Column:
        return F.lit(self.first_day)

    @property
    def last(self) -> Column:
        return F.lit(self.last_day)

    def contains(self, day: Column) -> Column:
        return day.between(self.first, self.last)

    @property
    def first_month(self) -> date:
        return self.first_day.replace(day=1)

    @property
    def last_month(self) -> date:
        return self.last_day.replace(day=1)


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def _one_row(spark: SparkSession) -> DataFrame:
    return spark.range(1)


def day_spine(spark: SparkSession, period: Period, name: str = "activity_date") -> DataFrame:
    """One row per day of the period."""
    return _one_row(spark).select(
        F.explode(F.sequence(period.first, period.last, F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def week_spine(spark: SparkSession, period: Period, name: str = "week_start") -> DataFrame:
    """One row per Monday-starting week that contains a day of the period."""
    return _one_row(spark).select(
        F.explode(
            F.sequence(week_start(period.first), week_start(period.last), F.expr("INTERVAL 7 DAY"))
        ).alias(name)
    )


def month_spine(spark: SparkSession, period: Period, name: str = "month_start") -> DataFrame:
    """One row per calendar month that contains a day of the period."""
    return _one_row(spark).select(
        F.explode(
            F.sequence(F.lit(period.first_month), F.lit(period.last_month), F.expr("INTERVAL 1 MONTH"))
        ).alias(name)
    )


def dim_date(spark: SparkSession, period: Period) -> DataFrame:
    """Date dimension: one row per day with its week, month, year and weekday."""
    d = F.col("date_day")
    return day_spine(spark, period, "date_day").select(
        d,
        week_start(d).alias("week_start"),
        month_start(d).alias("month_start"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        ((F.dayofweek(d) + 5) % 7 + 1).alias("iso_weekday"),
        (F.dayofweek(d).isin(1, 7)).alias("is_weekend"),
    )
