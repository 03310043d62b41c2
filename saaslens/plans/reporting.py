"""Reporting: the KPI feed for dashboards and the pre-release consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.operators.partitions import partitions_for
from saaslens.plans import acquisition, activity, lifecycle, revenue
from saaslens.plans.jobs import repeated_keys
from saaslens.plans.marts import MART_KEYS
from saaslens.plans.model import Warehouse


def _feed(df: DataFrame, metric: str, dimension, period, value) -> DataFrame:
    return df.select(
        F.lit(metric).alias("metric"),
        (dimension if dimension is not None else F.lit(None)).cast("string").alias("dimension"),
        (period if period is not None else F.lit(None)).cast("date").alias("period"),
        value.cast("double").alias("metric_value"),
    )


def kpi_dashboard_feed(wh: Warehouse) -> DataFrame:
    """Headline metrics as (metric, dimension, period, metric_value) rows."""
    p = wh.period
    parts = [
        _feed(
            acquisition.conversion_by_channel(wh.dim_user, wh.payers),
            "conversion_rate", F.col("channel"), None, F.col("conversion_rate"),
        ),
        _feed(revenue.ltv_by_plan(wh.fact_invoice, wh.dim_plan), "ltv", F.col("plan_name"), None, F.col("ltv")),
        _feed(revenue.mrr_monthly(wh.fact_invoice, p), "mrr", None, F.col("month_start"), F.col("mrr")),
        _feed(
            activity.monthly_active_users(wh.user_days, p), "mau", None, F.col("month_start"), F.col("active_users")
        ),
        _feed(lifecycle.monthly_churn(wh.fact_subscription, p), "churn_rate", None, F.col("month_start"), F.col("churn_rate")),
    ]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def _check(name: str, violations: DataFrame) -> DataFrame:
    return violations.select(
        F.lit(name).alias("check_name"),
        F.col("violations").cast("bigint"),
        (F.col("violations") == 0).alias("passed"),
    )


def kpi_consistency_checks(wh: Warehouse, mart_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Cross-checks between published metrics; every check passes on correct inputs."""
    p = wh.period
    rolling = activity.rolling_active_users(wh.user_days, p, partitions_for(wh.stg_events))
    dau = activity.daily_active_users(wh.user_days, p)
    conv = acquisition.conversion_by_channel(wh.dim_user, wh.payers)
    ltv = revenue.ltv_by_plan(wh.fact_invoice, wh.dim_plan)
    churn = lifecycle.monthly_churn(wh.fact_subscription, p)
    inv = wh.fact_invoice
    known = wh.dim_plan.select("plan_id")
    unknown_plan_revenue = inv.join(known, "plan_id", "left_anti").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("r")
    )
    total = inv.agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("r"))
    plan_sum = ltv.agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("r"))
    mismatch = F.when(
        plan_sum.select("r").scalar() + unknown_plan_revenue.select("r").scalar() != total.select("r").scalar(), 1
    ).otherwise(0)
    marts = mart_tables or wh.marts()
    grains = None
    for name, keys in MART_KEYS.items():
        r = repeated_keys(marts[name], keys)
        grains = r if grains is None else grains.unionByName(r)
    checks = [
        _check(
            "rolling_order",
            rolling.agg(
                F.count_if(~((F.col("dau") <= F.col("wau_7d")) & (F.col("wau_7d") <= F.col("mau_30d")))).alias("violations")
            ),
        ),
        _check(
            "dau_match",
            rolling.join(dau, "activity_date", "full_outer").agg(
                F.count_if(~F.col("dau").eqNullSafe(F.col("active_users"))).alias("violations")
            ),
        ),
        _check("payers_le_users", conv.agg(F.count_if(F.col("payers") > F.col("users")).alias("violations"))),
        _check("plan_revenue_total", total.select(mismatch.alias("violations"))),
        _check("churned_le_opening", churn.agg(F.count_if(F.col("churned") > F.col("opening")).alias("violations"))),
        _check("mart_grain", grains.agg(F.count_if(F.col("repeated") > 0).alias("violations"))),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
