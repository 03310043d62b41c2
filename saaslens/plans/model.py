"""The warehouse model: raw tables and everything derived from them, built lazily.

A :class:`Warehouse` wraps the raw tables of one namespace.  Staged tables,
dimensions and facts are derived on first use and memoised as DataFrames
(not cached data), so a job that needs ``dim_user`` twice gets one logical
subtree and Spark reuses the exchange instead of recomputing it.  Tables are
opened only when a job asks for them; a job reading only events never touches
invoices.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from saaslens.operators.calendar import Period, dim_date
from saaslens.operators.partitions import deal_out
from saaslens.plans import marts, staging
from saaslens.sources.tables import Namespace, as_namespace, scan_table

# The span the business has been operating: October 2024 to September 2025.
BUSINESS_PERIOD = Period(date(2024, 10, 1), date(2025, 9, 30))


class Warehouse:
    """Raw tables plus lazily derived staging and mart tables."""

    def __init__(
        self,
        spark: SparkSession,
        source: Namespace | str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
        period: Period = BUSINESS_PERIOD,
    ):
        self.spark = spark
        self.source = as_namespace(source) if source is not None else None
        self._tables = dict(tables or {})
        self.period = period
        self._activity_by_month: DataFrame | None = None  # the activity fact as written

    @classmethod
    def from_written(
        cls,
        spark: SparkSession,
        source: Namespace | str,
        staged: Namespace | str,
        marts_at: Namespace | str | None = None,
        period: Period = BUSINESS_PERIOD,
    ) -> "Warehouse":
        """A warehouse over tables already written by the staging and mart jobs.

        Metrics then read typed, deduplicated tables instead of parsing raw text again.
        Raw tables not staged (plans, channel spend) still come from ``source``.
        """
        wh = cls(spark, source, period=period)
        for name in staging.STAGING_OUTPUTS:
            wh.__dict__[name] = scan_table(spark, staged, name)
        if marts_at is not None:
            for name in ("dim_user", "dim_plan", "fact_subscription", "fact_invoice", "fact_activity"):
                wh.__dict__[name] = scan_table(spark, marts_at, name)
            wh._activity_by_month = wh.__dict__["fact_activity"]
            wh.__dict__["fact_activity"] = wh._activity_by_month.drop("activity_month")
        return wh

    def raw(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.source is None:
                raise KeyError(f"no table {name}")
            self._tables[name] = scan_table(self.spark, self.source, name)
        return self._tables[name]

    def raw_tables(self, names) -> dict[str, DataFrame]:
        return {n: self.raw(n) for n in names}

    # staging ---------------------------------------------------------------
    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.raw("users"))

    @cached_property
    def stg_sessions(self) -> DataFrame:
        return staging.stg_sessions(self.raw("sessions"))

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return staging.stg_subscriptions(self.raw("subscriptions"))

    @cached_property
    def stg_invoices(self) -> DataFrame:
        return staging.stg_invoices(self.raw("invoices"))

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.raw("app_events"))

    # marts -----------------------------------------------------------------
    @cached_property
    def dim_user(self) -> DataFrame:
        return marts.dim_user(self.stg_users, self.stg_sessions)

    @cached_property
    def dim_plan(self) -> DataFrame:
        return marts.dim_plan(self.raw("plans"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark, self.period)

    @cached_property
    def fact_subscription(self) -> DataFrame:
        return marts.fact_subscription(self.stg_subscriptions, self.stg_invoices, self.dim_plan)

    @cached_property
    def fact_invoice(self) -> DataFrame:
        return marts.fact_invoice(self.stg_invoices, self.fact_subscription)

    @cached_property
    def fact_activity(self) -> DataFrame:
        return marts.fact_activity(self.stg_events)

    @cached_property
    def user_days(self) -> DataFrame:
        if self._activity_by_month is None:
            return marts.user_days(self.stg_events)
        days = self._activity_by_month.select("user_id", "activity_date", "activity_month")
        return deal_out(days, ["user_id", "activity_date"]).distinct()

    @cached_property
    def payers(self) -> DataFrame:
        return marts.payers(self.fact_invoice)

    def marts(self) -> dict[str, DataFrame]:
        return {
            "dim_user": self.dim_user,
            "dim_plan": self.dim_plan,
            "dim_date": self.dim_date,
            "fact_subscription": self.fact_subscription,
            "fact_invoice": self.fact_invoice,
            "fact_activity": self.fact_activity,
        }
