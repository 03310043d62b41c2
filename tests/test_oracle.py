"""Each job against an independent SQL statement of its result, run by DuckDB.

The tables are the small copy with NULLs, repeated rows and repeated keys.
"""

import os

import pytest

from saaslens import queries as q
from saaslens.plans import acquisition, activity, lifecycle, marts, retention, revenue, staging
from saaslens.plans.model import BUSINESS_PERIOD as P
from oracle import assert_same

CASES = {
    "stg_users": (q.stg_users, marts.with_marts("SELECT * FROM stg_users")),
    "stg_sessions": (q.stg_sessions, marts.with_marts("SELECT * FROM stg_sessions")),
    "stg_subscriptions": (q.stg_subscriptions, marts.with_marts("SELECT * FROM stg_subscriptions")),
    "stg_invoices": (q.stg_invoices, marts.with_marts("SELECT * FROM stg_invoices")),
    "stg_events": (q.stg_events, marts.with_marts("SELECT * FROM stg_events")),
    "staging_run": (q.staging_run, staging.STAGING_RUN_SQL),
    "dim_user": (q.dim_user, marts.DIM_USER_SQL),
    "dim_plan": (q.dim_plan, marts.DIM_PLAN_SQL),
    "fact_subscription": (q.fact_subscription, marts.FACT_SUBSCRIPTION_SQL),
    "fact_invoice": (q.fact_invoice, marts.FACT_INVOICE_SQL),
    "fact_activity": (q.fact_activity, marts.FACT_ACTIVITY_SQL),
    "conversion_by_channel": (q.conversion_by_channel, acquisition.CONVERSION_BY_CHANNEL_SQL),
    "conversion_funnel": (q.conversion_funnel, acquisition.CONVERSION_FUNNEL_SQL),
    "region_summary": (q.region_summary, acquisition.REGION_SUMMARY_SQL),
    "signups_by_week_channel": (q.signups_by_week_channel, acquisition.SIGNUPS_BY_WEEK_CHANNEL_SQL),
    "ltv_by_channel": (q.ltv_by_channel, acquisition.LTV_BY_CHANNEL_SQL),
    "channel_roi": (q.channel_roi, acquisition.CHANNEL_ROI_SQL),
    "revenue_by_channel_month": (q.revenue_by_channel_month, acquisition.REVENUE_BY_CHANNEL_MONTH_SQL),
    "time_to_first_payment": (q.time_to_first_payment, acquisition.TIME_TO_FIRST_PAYMENT_SQL),
    "cohort_retention": (q.cohort_retention, retention.cohort_retention_sql(P)),
    "retention_curve": (q.retention_curve, retention.retention_curve_sql(P)),
    "mrr_monthly": (q.mrr_monthly, revenue.mrr_monthly_sql(P)),
    "ltv_by_plan": (q.ltv_by_plan, revenue.ltv_by_plan_sql()),
    "refunds_by_month": (q.refunds_by_month, revenue.refunds_by_month_sql(P)),
    "payment_failure_rate": (q.payment_failure_rate, revenue.payment_failure_rate_sql(P)),
    "arppu_monthly": (q.arppu_monthly, revenue.arppu_monthly_sql(P)),
    "monthly_churn": (q.monthly_churn, lifecycle.monthly_churn_sql(P)),
    "active_subscriptions_daily": (q.active_subscriptions_daily, lifecycle.active_subscriptions_daily_sql(P)),
    "subscription_overlap_audit": (q.subscription_overlap_audit, lifecycle.subscription_overlap_audit_sql(P)),
    "plan_changes": (q.plan_changes, lifecycle.plan_changes_sql()),
    "invoice_period_audit": (q.invoice_period_audit, lifecycle.invoice_period_audit_sql()),
    "daily_active_users": (q.daily_active_users, activity.daily_active_users_sql(P)),
    "weekly_active_users": (q.weekly_active_users, activity.weekly_active_users_sql(P)),
    "monthly_active_users": (q.monthly_active_users, activity.monthly_active_users_sql(P)),
    "rolling_active_users": (q.rolling_active_users, activity.rolling_active_users_sql(P)),
    "activity_streaks": (q.activity_streaks, activity.activity_streaks_sql()),
    "late_arrival_profile": (q.late_arrival_profile, activity.late_arrival_profile_sql()),
    "scan_table": (q.scan_app_events, q.SCAN_APP_EVENTS_SQL),
    "coerce_timestamp": (q.coerce_event_timestamps, q.COERCE_EVENT_TIMESTAMPS_SQL),
    "coerce_numeric": (q.coerce_invoice_amounts, q.COERCE_INVOICE_AMOUNTS_SQL),
    "fill_missing": (q.fill_missing_statuses, q.FILL_MISSING_STATUSES_SQL),
    "normalize_label": (q.normalize_event_names, q.NORMALIZE_EVENT_NAMES_SQL),
    "dedup_by_key": (q.dedup_sessions, q.DEDUP_SESSIONS_SQL),
    "table_shape": (q.table_shape, q.TABLE_SHAPE_SQL),
    "negative_count": (q.negative_amounts, q.NEGATIVE_AMOUNTS_SQL),
    "distinct_values": (q.distinct_statuses, q.DISTINCT_STATUSES_SQL),
    "preview": (q.preview_events, q.PREVIEW_EVENTS_SQL),
}


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
