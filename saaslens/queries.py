"""Runnable jobs: each takes a SparkSession and the location of the raw tables.

These are the entry points a scheduler or a notebook calls.  Each builds a
:class:`~saaslens.plans.model.Warehouse` over the raw tables found at
``source`` (a folder of Parquet tables or a catalog database) and returns the
job's result as a DataFrame.  Jobs that write tables (staging, marts, the KPI
feed) write under a fresh folder of the session's shared checkpoint location
unless a target is given.  The business period is October 2024 to September
2025.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.operators import cleaning, eda, profiling
from saaslens.operators.partitions import partitions_for
from saaslens.plans import (
    acquisition, activity, attribution, curve_fit, history, jobs, lifecycle, quality, recognition, release, reporting, retention, revenue,
    survival, value_forecast,
)
from saaslens.plans import churn_forecast as churn
from saaslens.plans import sql_rules as _sql
from saaslens.plans.model import BUSINESS_PERIOD, Warehouse
from saaslens.session import scratch_path
from saaslens.sources.contracts import STAGING_INPUTS
from saaslens.sources.tables import Namespace, as_namespace, load_tables, scan_table, write_table
from saaslens.streaming import events

RAW = STAGING_INPUTS


def warehouse(spark: SparkSession, source: Namespace | str) -> Warehouse:
    return Warehouse(spark, source, period=BUSINESS_PERIOD)


# -- sources -----------------------------------------------------------------

def scan_app_events(spark: SparkSession, source) -> DataFrame:
    """Every row and column of the raw event table as stored."""
    return scan_table(spark, source, "app_events")


def load_raw_tables(spark: SparkSession, source) -> DataFrame:
    """Open all six raw tables (one error naming every unreadable one); their shapes."""
    return profiling.table_shape(load_tables(spark, source, RAW))


# -- cleaning rules ------------------------------------------------------------

def coerce_event_timestamps(spark: SparkSession, source) -> DataFrame:
    """Raw event time text next to its parsed UTC timestamp."""
    ev = scan_table(spark, source, "app_events")
    return cleaning.coerce_timestamp(
        ev.select("event_id", "received_at", "event_date", F.col("event_date").alias("event_ts")), ["event_ts"]
    )


def coerce_invoice_amounts(spark: SparkSession, source) -> DataFrame:
    """Raw amount text next to its parsed money value."""
    inv = scan_table(spark, source, "invoices")
    return cleaning.coerce_numeric(
        inv.select("invoice_id", "amount", F.col("amount").alias("amount_value")), ["amount_value"]
    )


def fill_missing_statuses(spark: SparkSession, source) -> DataFrame:
    """Subscriptions with NULL statuses replaced by 'unknown'."""
    return cleaning.fill_missing(scan_table(spark, source, "subscriptions"), ["status"], "unknown")


def normalize_event_names(spark: SparkSession, source) -> DataFrame:
    """Events with their names under the label rule."""
    return cleaning.normalize_labels(scan_table(spark, source, "app_events"), ["event_name"], "unknown")


def dedup_sessions(spark: SparkSession, source) -> DataFrame:
    """The first-arrived raw row of every session key."""
    return cleaning.dedup_by_key(scan_table(spark, source, "sessions"), ["session_id"], ["_seq"])


# -- staging ---------------------------------------------------------------------

def stg_users(spark, source) -> DataFrame:
    """Staged users."""
    return warehouse(spark, source).stg_users


def stg_sessions(spark, source) -> DataFrame:
    """Staged sessions."""
    return warehouse(spark, source).stg_sessions


def stg_subscriptions(spark, source) -> DataFrame:
    """Staged subscriptions."""
    return warehouse(spark, source).stg_subscriptions


def stg_invoices(spark, source) -> DataFrame:
    """Staged invoices."""
    return warehouse(spark, source).stg_invoices


def stg_events(spark, source) -> DataFrame:
    """Staged app events."""
    return warehouse(spark, source).stg_events


def staging_run(spark, source, target=None) -> DataFrame:
    """Validate, stage and write the five staged tables; return the cleaning audit."""
    return jobs.staging_run(spark, source, target or scratch_path(spark, "staging"))


def marts_build(spark, source, staged=None, target=None) -> DataFrame:
    """Stage, then build, write and verify the star schema; return row counts."""
    return jobs.marts_build(
        spark,
        source,
        staged or scratch_path(spark, "staging"),
        target or scratch_path(spark, "marts"),
    )


# -- profiling -------------------------------------------------------------------

def table_shape(spark, source) -> DataFrame:
    """Row and column counts of the six raw tables."""
    return profiling.table_shape(load_tables(spark, source, RAW))


def null_profile(spark, source) -> DataFrame:
    """NULL count and share of every raw column that has NULLs."""
    return profiling.null_profile(load_tables(spark, source, RAW))


def schema_profile(spark, source) -> DataFrame:
    """Column names and types before and after staging."""
    wh = warehouse(spark, source)
    raw = wh.raw_tables(RAW)
    staged = {
        "users": wh.stg_users,
        "sessions": wh.stg_sessions,
        "subscriptions": wh.stg_subscriptions,
        "invoices": wh.stg_invoices,
        "app_events": wh.stg_events,
    }
    return profiling.schema_profile({"raw": raw, "staged": staged})


def value_type_profile(spark, source) -> DataFrame:
    """Raw invoice amounts by what their text holds."""
    return profiling.value_type_profile(scan_table(spark, source, "invoices"), "amount")


def distinct_statuses(spark, source) -> DataFrame:
    """Distinct raw subscription statuses, NULL included."""
    return profiling.distinct_values(scan_table(spark, source, "subscriptions"), "status")


def preview_events(spark, source) -> DataFrame:
    """The first five raw events in arrival order."""
    return profiling.preview(scan_table(spark, source, "app_events"), ["received_at", "event_id"], 5)


def negative_amounts(spark, source) -> DataFrame:
    """Invoice amounts below zero after parsing."""
    return profiling.negative_count(scan_table(spark, source, "invoices"), "amount")


def date_column_audit(spark, source) -> DataFrame:
    """Stored type and first three values of every raw date column."""
    return quality.date_column_audit(load_tables(spark, source, [t for t in RAW if t != "plans"]))


def duplicate_count(spark, source) -> DataFrame:
    """Rows that deduplication on each table's key would remove."""
    tables = load_tables(spark, source, [t for t in RAW if t != "plans"])
    return profiling.duplicate_count(tables, quality.TABLE_KEYS)


def raw_profile_report(spark, source) -> DataFrame:
    """The post-load profile as one long table."""
    return quality.raw_profile_report(load_tables(spark, source, RAW))


def raw_validation_report(spark, source) -> DataFrame:
    """Counts of every kind of bad raw value."""
    return quality.raw_validation_report(load_tables(spark, source, RAW))


def raw_failing_rows(spark, source, target=None) -> DataFrame:
    """Every raw row that fails a validation check, written as a table for whoever mends the source."""
    out = target or scratch_path(spark, "quarantine")
    write_table(quality.raw_failing_rows(load_tables(spark, source, RAW)), out, "raw_failing_rows")
    return scan_table(spark, out, "raw_failing_rows")


def check_relationships(spark, source) -> DataFrame:
    """Foreign-key health of the raw tables."""
    return quality.check_relationships(load_tables(spark, source, RAW))


# -- marts -----------------------------------------------------------------------

def dim_user(spark, source) -> DataFrame:
    """User dimension with first-touch attribution."""
    return warehouse(spark, source).dim_user


def dim_plan(spark, source) -> DataFrame:
    """Plan dimension."""
    return warehouse(spark, source).dim_plan


def fact_subscription(spark, source) -> DataFrame:
    """Subscription fact with churn dates."""
    return warehouse(spark, source).fact_subscription


def fact_invoice(spark, source) -> DataFrame:
    """Invoice fact with revenue."""
    return warehouse(spark, source).fact_invoice


def fact_activity(spark, source) -> DataFrame:
    """Activity fact: distinct events per user, day and event name."""
    return warehouse(spark, source).fact_activity


# -- acquisition -----------------------------------------------------------------

def conversion_by_channel(spark, source) -> DataFrame:
    """Share of users from each first-touch acquisition channel who ever pay."""
    wh = warehouse(spark, source)
    return acquisition.conversion_by_channel(wh.dim_user, wh.payers)


def conversion_funnel(spark, source) -> DataFrame:
    """Users, activated users, subscribers and payers per channel."""
    wh = warehouse(spark, source)
    return acquisition.conversion_funnel(wh.dim_user, wh.user_days, wh.fact_subscription, wh.payers)


def region_summary(spark, source) -> DataFrame:
    """Signups and payers per region, ranked by signups."""
    wh = warehouse(spark, source)
    return acquisition.region_summary(wh.dim_user, wh.payers)


def channel_roi(spark, source) -> DataFrame:
    """Return on marketing spend per channel."""
    wh = warehouse(spark, source)
    return acquisition.channel_roi(wh.dim_user, wh.fact_invoice, wh.raw("channel_spend"))


def ltv_by_channel(spark, source) -> DataFrame:
    """Realised lifetime value per channel."""
    wh = warehouse(spark, source)
    return acquisition.ltv_by_channel(wh.dim_user, wh.fact_invoice)


def signups_by_week_channel(spark, source) -> DataFrame:
    """Weekly signups per channel."""
    return acquisition.signups_by_week_channel(warehouse(spark, source).dim_user)


def revenue_by_channel_month(spark, source) -> DataFrame:
    """Revenue and paid invoices per channel and invoice month."""
    wh = warehouse(spark, source)
    return acquisition.revenue_by_channel_month(wh.dim_user, wh.fact_invoice)


def time_to_first_payment(spark, source) -> DataFrame:
    """Days from signup to first payment per channel."""
    wh = warehouse(spark, source)
    return acquisition.time_to_first_payment(wh.dim_user, wh.fact_invoice)


# -- retention -------------------------------------------------------------------

def cohort_retention(spark, source) -> DataFrame:
    """Day 1, 7 and 30 retention per weekly signup cohort."""
    wh = warehouse(spark, source)
    return retention.cohort_retention(wh.dim_user, wh.user_days, wh.period)


def retention_curve(spark, source) -> DataFrame:
    """Pooled retention for days 0 to 60 with a trailing seven-point mean."""
    wh = warehouse(spark, source)
    return retention.retention_curve(wh.dim_user, wh.user_days, wh.period)


def retention_by_plan(spark, source) -> DataFrame:
    """Day-N retention by the plan of the first subscription."""
    wh = warehouse(spark, source)
    return retention.retention_by_plan(wh.dim_user, wh.fact_subscription, wh.user_days, wh.period)


def cohort_retention_matrix(spark, source) -> DataFrame:
    """Monthly cohort retention matrix."""
    wh = warehouse(spark, source)
    return retention.cohort_retention_matrix(wh.dim_user, wh.user_days, wh.period)


def feature_retention_lift(spark, source) -> DataFrame:
    """Second-week retention of first-week feature users against the rest."""
    wh = warehouse(spark, source)
    return retention.feature_retention_lift(wh.dim_user, wh.fact_activity, wh.period)


def feature_lift_significance(spark, source) -> DataFrame:
    """Two-proportion z-test of the feature retention lift."""
    return retention.feature_lift_significance(feature_retention_lift(spark, source))


def retention_plateau_fit(spark, source) -> DataFrame:
    """Decay-to-plateau fit of the pooled retention curve."""
    return curve_fit.retention_plateau_fit(retention_curve(spark, source))


# -- revenue -----------------------------------------------------------------------

def mrr_monthly(spark, source) -> DataFrame:
    """Monthly recurring revenue."""
    wh = warehouse(spark, source)
    return revenue.mrr_monthly(wh.fact_invoice, wh.period)


def mrr_growth(spark, source) -> DataFrame:
    """Month-over-month MRR change and growth rate."""
    return revenue.mrr_growth(mrr_monthly(spark, source))


def mrr_by_plan(spark, source) -> DataFrame:
    """Monthly recurring revenue per plan."""
    wh = warehouse(spark, source)
    return revenue.mrr_by_plan(wh.fact_invoice, wh.dim_plan, wh.period)


def mrr_movements(spark, source) -> DataFrame:
    """New, expansion, contraction and churned MRR per month."""
    wh = warehouse(spark, source)
    return revenue.mrr_movements(wh.fact_invoice, wh.period)


def ltv_by_plan(spark, source) -> DataFrame:
    """Realised lifetime value per plan."""
    wh = warehouse(spark, source)
    return revenue.ltv_by_plan(wh.fact_invoice, wh.dim_plan)


def arppu_monthly(spark, source) -> DataFrame:
    """Average revenue per paying user per month."""
    wh = warehouse(spark, source)
    return revenue.arppu_monthly(wh.fact_invoice, wh.period)


def refunds_by_month(spark, source) -> DataFrame:
    """Gross revenue, refunds and net revenue per month."""
    wh = warehouse(spark, source)
    return revenue.refunds_by_month(wh.fact_invoice, wh.period)


def payment_failure_rate(spark, source) -> DataFrame:
    """Share of issued invoices left unpaid per month."""
    wh = warehouse(spark, source)
    return revenue.payment_failure_rate(wh.fact_invoice, wh.period)


def cohort_revenue_curve(spark, source) -> DataFrame:
    """Cumulative revenue per user of monthly signup cohorts."""
    wh = warehouse(spark, source)
    return revenue.cohort_revenue_curve(wh.dim_user, wh.fact_invoice, wh.period)


# -- subscriptions -----------------------------------------------------------------

def monthly_churn(spark, source) -> DataFrame:
    """Monthly subscription churn rate."""
    wh = warehouse(spark, source)
    return lifecycle.monthly_churn(wh.fact_subscription, wh.period)


def monthly_churn_by_plan(spark, source) -> DataFrame:
    """Monthly churn rate per plan."""
    wh = warehouse(spark, source)
    return lifecycle.monthly_churn_by_plan(wh.fact_subscription, wh.period)


def active_subscriptions_daily(spark, source) -> DataFrame:
    """Live subscriptions and subscribed users per day."""
    wh = warehouse(spark, source)
    return lifecycle.active_subscriptions_daily(wh.fact_subscription, wh.period)


def plan_changes(spark, source) -> DataFrame:
    """Upgrades, downgrades and same-plan moves between consecutive subscriptions."""
    wh = warehouse(spark, source)
    return lifecycle.plan_changes(wh.fact_subscription, wh.dim_plan)


def subscription_overlap_audit(spark, source) -> DataFrame:
    """Users holding two subscriptions live at the same time."""
    wh = warehouse(spark, source)
    return lifecycle.subscription_overlap_audit(wh.fact_subscription, wh.period)


def invoice_period_audit(spark, source) -> DataFrame:
    """Subscriptions with reversed, gapped or overlapping billing periods."""
    return lifecycle.invoice_period_audit(warehouse(spark, source).fact_invoice)


def at_risk_subscribers(spark, source) -> DataFrame:
    """Live subscriptions at period end whose users went quiet for two weeks."""
    wh = warehouse(spark, source)
    return activity.at_risk_subscribers(wh.fact_subscription, wh.user_days, wh.period)


# -- activity ------------------------------------------------------------------------

def daily_active_users(spark, source) -> DataFrame:
    """DAU for every day of the period."""
    wh = warehouse(spark, source)
    return activity.daily_active_users(wh.user_days, wh.period)


def weekly_active_users(spark, source) -> DataFrame:
    """WAU for every Monday-starting week of the period."""
    wh = warehouse(spark, source)
    return activity.weekly_active_users(wh.user_days, wh.period)


def monthly_active_users(spark, source) -> DataFrame:
    """MAU for every month of the period."""
    wh = warehouse(spark, source)
    return activity.monthly_active_users(wh.user_days, wh.period)


def rolling_active_users(spark, source) -> DataFrame:
    """Per day: users active that day, in the trailing 7 and 30 days."""
    wh = warehouse(spark, source)
    return activity.rolling_active_users(wh.user_days, wh.period, partitions_for(wh.stg_events))


def stickiness(spark, source) -> DataFrame:
    """Average DAU over MAU per month."""
    wh = warehouse(spark, source)
    return activity.stickiness(wh.user_days, wh.period)


def weekly_feature_adoption(spark, source) -> DataFrame:
    """Per week, the share of active users who used each feature."""
    wh = warehouse(spark, source)
    return activity.weekly_feature_adoption(wh.fact_activity, wh.period)


def activity_streaks(spark, source) -> DataFrame:
    """Each user's longest run of consecutive active days."""
    return activity.activity_streaks(warehouse(spark, source).user_days)


def top_users_by_events(spark, source) -> DataFrame:
    """The ten users producing the most events."""
    return activity.top_users_by_events(scan_table(spark, source, "app_events"), 10)


def approx_monthly_active_users(spark, source) -> DataFrame:
    """MAU from mergeable HyperLogLog sketches."""
    wh = warehouse(spark, source)
    return activity.approx_monthly_active_users(wh.stg_events, wh.period)


def late_arrival_profile(spark, source) -> DataFrame:
    """How late events reach the collector, per event day."""
    return activity.late_arrival_profile(warehouse(spark, source).stg_events)


def user_360(spark, source) -> DataFrame:
    """One profile row per user."""
    wh = warehouse(spark, source)
    return activity.user_360(wh.dim_user, wh.stg_sessions, wh.fact_subscription, wh.fact_invoice, wh.user_days)


# -- exploratory statistics -------------------------------------------------------------

def _eda_columns(wh: Warehouse) -> dict[str, DataFrame]:
    return {
        "amount": wh.stg_invoices.where(F.col("amount").isNotNull()).select(F.col("amount").alias("value")),
        "event_count": wh.fact_activity.select(F.col("event_count").alias("value")),
    }


def outlier_profile(spark, source) -> DataFrame:
    """Tukey fences and outlier counts for invoice amounts and daily event counts."""
    return eda.outlier_profile(_eda_columns(warehouse(spark, source)))


def numeric_summary(spark, source) -> DataFrame:
    """Summary statistics of invoice amounts and daily event counts."""
    return eda.numeric_summary(_eda_columns(warehouse(spark, source)))


def event_name_distribution(spark, source) -> DataFrame:
    """Count and share of each normalised event name."""
    return eda.distribution(warehouse(spark, source).stg_events, "event_name", count_name="event_count")


def correlation_matrix(spark, source) -> DataFrame:
    """Pearson correlations between sessions, active days and revenue per user."""
    wh = warehouse(spark, source)
    profile = activity.user_360(wh.dim_user, wh.stg_sessions, wh.fact_subscription, wh.fact_invoice, wh.user_days)
    obs = profile.select(
        F.col("session_count").cast("double").alias("session_count"),
        F.col("active_days").cast("double").alias("active_days"),
        F.col("revenue").cast("double").alias("revenue"),
    )
    return eda.correlation_matrix(obs, ["session_count", "active_days", "revenue"])


def approx_amount_quantiles(spark, source) -> DataFrame:
    """Approximate quantiles of parsed invoice amounts (rank error at most 1%)."""
    amounts = warehouse(spark, source).stg_invoices.where(F.col("amount").isNotNull())
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    approx = amounts.agg(
        F.percentile_approx("amount", F.array(*[F.lit(q) for q in qs]), 10000).alias("v")
    )
    return approx.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("quantile_value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.quantile_value").cast("decimal(18,2)").alias("quantile_value"))


# -- reporting -------------------------------------------------------------------------

def kpi_dashboard_feed(spark, source, target=None) -> DataFrame:
    """Headline metrics as one long table, written for the reporting front end."""
    feed = reporting.kpi_dashboard_feed(warehouse(spark, source))
    out = target or scratch_path(spark, "reporting")
    write_table(feed, out, "kpi_dashboard_feed")
    return scan_table(spark, out, "kpi_dashboard_feed")


def release_run(spark, source, store=None) -> DataFrame:
    """Build, check and release staged tables, marts and metrics feed together; the released row counts."""
    return release.release_run(spark, source, store or scratch_path(spark, "releases"), BUSINESS_PERIOD)


def kpi_consistency_checks(spark, source) -> DataFrame:
    """Cross-checks of the published metrics."""
    return reporting.kpi_consistency_checks(warehouse(spark, source))


# -- streaming -----------------------------------------------------------------------

def _stream_run(spark, purpose: str) -> events.StreamLocations:
    root = scratch_path(spark, purpose)
    return events.StreamLocations(sink=f"{root}/sink", checkpoint=f"{root}/checkpoint")


def _event_log(spark, source) -> events.EventLog:
    """The event table as a log: one file, or a folder of files as Spark writes it."""
    table = as_namespace(source)
    if table.root is None:
        raise ValueError("streams read files; give the folder of the tables, not a database")
    files = scan_table(spark, table, "app_events").inputFiles()
    if len(files) == 1 and files[0].endswith("/app_events.parquet"):
        return events.EventLog(table.root, "app_events.parquet")  # streams watch folders, not files
    return events.EventLog(table.path("app_events"), "*.parquet")


def stg_events_stream(spark, source) -> DataFrame:
    """Stage the event log as a stream into an append-only table; the table as written."""
    where = _stream_run(spark, "stg-events-stream")
    events.run_until_caught_up(events.stage_events_stream(spark, _event_log(spark, source), where))
    return spark.read.parquet(where.sink)


def stream_dedup_events(spark, source) -> DataFrame:
    """Each event once, from the event stream; the delivered rows."""
    where = _stream_run(spark, "dedup-events-stream")
    events.run_until_caught_up(events.dedup_events_stream(spark, _event_log(spark, source), where))
    return spark.read.parquet(where.sink).select(*events.EVENT_COLUMNS)


def streaming_daily_active_users(spark, source) -> DataFrame:
    """Daily active users from the event stream, ignoring events later than three days."""
    where = _stream_run(spark, "dau-stream")
    events.run_until_caught_up(events.daily_active_users_stream(spark, _event_log(spark, source), where))
    return events.daily_active_users_result(spark, where.sink)


def streaming_event_counts(spark, source) -> DataFrame:
    """Hourly event counts per event name from the event stream, two hours of lateness."""
    where = _stream_run(spark, "event-counts-stream")
    events.run_until_caught_up(events.event_counts_stream(spark, _event_log(spark, source), where))
    return events.event_counts_result(spark, where.sink)


def mrr_by_channel(spark, source) -> DataFrame:
    """Monthly recurring revenue per first-touch acquisition channel."""
    wh = warehouse(spark, source)
    return revenue.mrr_by_channel(wh.fact_invoice, wh.dim_user, wh.period)


def subscription_survival(spark, source) -> DataFrame:
    """How long subscriptions last on each plan."""
    wh = warehouse(spark, source)
    return survival.subscription_survival(wh.fact_subscription, wh.period)


def churn_reasons(spark, source) -> DataFrame:
    """Monthly churn by plan, tenure and billing cycle."""
    wh = warehouse(spark, source)
    return survival.churn_reasons(wh.fact_subscription, wh.fact_invoice, wh.period)


def churn_forecast(spark, source) -> DataFrame:
    """The chance that each live subscription churns in the last month of the period."""
    wh = warehouse(spark, source)
    return churn.churn_forecast(wh.fact_subscription, wh.fact_invoice, wh.stg_events, wh.period.last_month, wh.period)


def user_value_forecast(spark, source) -> DataFrame:
    """What each user is expected to bring in the last quarter of the period, and what came."""
    wh = warehouse(spark, source)
    quarter = value_forecast.months_after(wh.period.last_month, 1 - value_forecast.QUARTER)
    return value_forecast.user_value_forecast(wh.dim_user, wh.stg_subscriptions, wh.stg_invoices, wh.fact_invoice, quarter)


def revenue_recognition(spark, source) -> DataFrame:
    """Revenue billed, earned and still owed as service per month."""
    wh = warehouse(spark, source)
    return recognition.revenue_recognition(wh.fact_invoice, wh.period)


def channel_attribution(spark, source) -> DataFrame:
    """Revenue per channel by first touch, last touch and equal shares."""
    wh = warehouse(spark, source)
    return attribution.channel_attribution(wh.dim_user, wh.stg_sessions, wh.fact_invoice)


def user_history(spark, source) -> DataFrame:
    """Each user's versions of signup day and region."""
    return history.user_history(scan_table(spark, source, "users"))


def app_visits(spark, source) -> DataFrame:
    """Visits to the app, half an hour of silence apart."""
    return history.app_visits(scan_table(spark, source, "app_events"))


# -- SQL statements of the simple jobs, used by tests ----------------------------

SCAN_APP_EVENTS_SQL = "SELECT * FROM app_events"

COERCE_EVENT_TIMESTAMPS_SQL = (
    f"SELECT event_id, received_at, event_date, {_sql.timestamp_sql('event_date')} AS event_ts FROM app_events"
)

COERCE_INVOICE_AMOUNTS_SQL = f"SELECT invoice_id, amount, {_sql.amount_sql('amount')} AS amount_value FROM invoices"

FILL_MISSING_STATUSES_SQL = (
    "SELECT subscription_id, user_id, plan_id, start_date, end_date, coalesce(status, 'unknown') AS status "
    "FROM subscriptions"
)

NORMALIZE_EVENT_NAMES_SQL = (
    f"SELECT event_id, user_id, event_date, {_sql.label_sql('event_name')} AS event_name, received_at FROM app_events"
)

DEDUP_SESSIONS_SQL = """
SELECT session_id, user_id, session_date, utm_source, utm_medium, utm_campaign, _seq FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY _seq) AS rn FROM sessions) WHERE rn = 1
"""

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {t})) AS column_count FROM {t}"
    for t in RAW
)

NEGATIVE_AMOUNTS_SQL = f"SELECT count(*) AS negative_count FROM invoices WHERE {_sql.amount_sql('amount')} < 0"

DISTINCT_STATUSES_SQL = "SELECT DISTINCT status FROM subscriptions"

PREVIEW_EVENTS_SQL = "SELECT * FROM app_events ORDER BY received_at, event_id LIMIT 5"
