"""Staging: raw tables cleaned into typed ``stg_*`` tables.

* ``stg_users`` / ``stg_sessions``: dates parsed, one row per key, the
  first-arrived row (smallest ``_seq``) kept; NULL keys form one group.
* ``stg_subscriptions``: dates parsed, status filled and normalised; every
  row kept.
* ``stg_invoices``: three dates and the amount parsed; every row kept,
  negative and missing amounts included.
* ``stg_events``: event time parsed, event names normalised; every row kept.

Optional columns (``subscriptions.end_date``, ``app_events.event_name``) are
cleaned when present and skipped when absent; unknown columns pass through.
Only users and sessions shuffle (their deduplication); the other three are a
single narrow projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.functions import normalize_label, parse_amount, parse_timestamp
from saaslens.operators.cleaning import apply_rules, dedup_by_key
from saaslens.plans.sql_rules import amount_sql, label_sql, timestamp_sql


def stg_users(users: DataFrame, order_by: str = "_seq") -> DataFrame:
    """One row per user_id (first to arrive), signup_date parsed, ``_seq`` dropped."""
    parsed = apply_rules(users, {"signup_date": parse_timestamp})
    return dedup_by_key(parsed, ["user_id"], [order_by]).drop(order_by)


def stg_sessions(sessions: DataFrame, order_by: str = "_seq") -> DataFrame:
    """One row per session_id (first to arrive), session_date parsed; UTM values untouched."""
    parsed = apply_rules(sessions, {"session_date": parse_timestamp})
    return dedup_by_key(parsed, ["session_id"], [order_by]).drop(order_by)


def _status_rule(c):
    return normalize_label(c, "unknown")


# Column rules of subscriptions: required columns, then optional ones.
SUBSCRIPTION_RULES = {"start_date": parse_timestamp, "status": _status_rule}
SUBSCRIPTION_OPTIONAL_RULES = {"end_date": parse_timestamp}


def stg_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Dates parsed (end_date if present) and status normalised; all rows kept."""
    return apply_rules(subscriptions, SUBSCRIPTION_RULES, SUBSCRIPTION_OPTIONAL_RULES)


def stg_invoices(invoices: DataFrame) -> DataFrame:
    """Period and invoice dates and the amount parsed; all rows kept."""
    return apply_rules(
        invoices,
        {
            "period_start": parse_timestamp,
            "period_end": parse_timestamp,
            "invoice_date": parse_timestamp,
            "amount": parse_amount,
        },
    )


def stg_events(app_events: DataFrame) -> DataFrame:
    """Event time parsed to UTC, event_name normalised if present; all rows kept."""
    return apply_rules(
        app_events, {"event_date": parse_timestamp}, {"event_name": _status_rule}
    )


STAGING_OUTPUTS = {
    "stg_users": "users",
    "stg_sessions": "sessions",
    "stg_subscriptions": "subscriptions",
    "stg_invoices": "invoices",
    "stg_events": "app_events",
}


def staged_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All five staged tables from the raw tables (lazy)."""
    return {
        "stg_users": stg_users(raw["users"]),
        "stg_sessions": stg_sessions(raw["sessions"]),
        "stg_subscriptions": stg_subscriptions(raw["subscriptions"]),
        "stg_invoices": stg_invoices(raw["invoices"]),
        "stg_events": stg_events(raw["app_events"]),
    }


def _long_metrics(table: str, df: DataFrame, exprs: dict) -> DataFrame:
    """One aggregation pass over ``df``, returned as (table_name, metric, value_count) rows."""
    row = df.agg(*[e.cast("bigint").alias(k) for k, e in exprs.items()])
    stack = ", ".join(f"'{k}', `{k}`" for k in exprs)
    return row.selectExpr(
        f"'{table}' AS table_name", f"stack({len(exprs)}, {stack}) AS (metric, value_count)"
    )


def staging_audit(raw: dict[str, DataFrame], staged: dict[str, DataFrame]) -> DataFrame:
    """The cleaning audit as ``(table_name, metric, value_count)`` rows.

    rows and duplicates_removed per deduplicated table, NULLs left in region
    and the UTM columns, raw NULL statuses (counted before filling), negative
    and NULL amounts after parsing, and staged events without a user.  Every
    table is aggregated in a single pass; only one-row summaries are combined.
    """
    n = F.count(F.lit(1))

    def isnull(c: str):
        return F.count_if(F.col(c).isNull())

    parts = [
        _long_metrics("stg_users", raw["users"], {"raw_rows": n}),
        _long_metrics("stg_users", staged["stg_users"], {"rows": n, "null_region": isnull("region")}),
        _long_metrics("stg_sessions", raw["sessions"], {"raw_rows": n}),
        _long_metrics(
            "stg_sessions",
            staged["stg_sessions"],
            {"rows": n, "null_utm_source": isnull("utm_source"), "null_utm_medium": isnull("utm_medium")},
        ),
        _long_metrics("stg_subscriptions", raw["subscriptions"], {"rows": n, "null_status": isnull("status")}),
        _long_metrics(
            "stg_invoices",
            staged["stg_invoices"],
            {"rows": n, "negative_amount": F.count_if(F.col("amount") < 0), "null_amount": isnull("amount")},
        ),
        _long_metrics("stg_events", staged["stg_events"], {"rows": n, "null_user_id": isnull("user_id")}),
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    removed = (
        long.where(F.col("table_name").isin("stg_users", "stg_sessions"))
        .groupBy("table_name")
        .agg(
            (
                F.sum(F.when(F.col("metric") == "raw_rows", F.col("value_count")))
                - F.sum(F.when(F.col("metric") == "rows", F.col("value_count")))
            ).alias("value_count")
        )
        .select("table_name", F.lit("duplicates_removed").alias("metric"), "value_count")
    )
    return long.where(F.col("metric") != "raw_rows").unionByName(removed)


# SQL statements over the raw tables giving each staged table; used by tests
# as an independent statement of the staging rules.
STG_USERS_SQL = f"""
SELECT user_id, signup_date, region FROM (
  SELECT user_id, {timestamp_sql('signup_date')} AS signup_date, region,
         row_number() OVER (PARTITION BY user_id ORDER BY _seq) AS rn
  FROM users) WHERE rn = 1
"""

STG_SESSIONS_SQL = f"""
SELECT session_id, user_id, session_date, utm_source, utm_medium, utm_campaign FROM (
  SELECT session_id, user_id, {timestamp_sql('session_date')} AS session_date,
         utm_source, utm_medium, utm_campaign,
         row_number() OVER (PARTITION BY session_id ORDER BY _seq) AS rn
  FROM sessions) WHERE rn = 1
"""

STG_SUBSCRIPTIONS_SQL = f"""
SELECT subscription_id, user_id, plan_id,
       {timestamp_sql('start_date')} AS start_date,
       {timestamp_sql('end_date')} AS end_date,
       {label_sql('status')} AS status
FROM subscriptions
"""

STG_INVOICES_SQL = f"""
SELECT invoice_id, subscription_id,
       {timestamp_sql('period_start')} AS period_start,
       {timestamp_sql('period_end')} AS period_end,
       {timestamp_sql('invoice_date')} AS invoice_date,
       {amount_sql('amount')} AS amount,
       is_paid
FROM invoices
"""

STG_EVENTS_SQL = f"""
SELECT event_id, user_id, {timestamp_sql('event_date')} AS event_date,
       {label_sql('event_name')} AS event_name, received_at
FROM app_events
"""

STAGING_RUN_SQL = f"""
WITH su AS ({STG_USERS_SQL}), ss AS ({STG_SESSIONS_SQL}), si AS ({STG_INVOICES_SQL}),
     se AS ({STG_EVENTS_SQL})
SELECT 'stg_users' AS table_name, 'rows' AS metric, (SELECT count(*) FROM su) AS value_count
UNION ALL SELECT 'stg_users', 'duplicates_removed', (SELECT count(*) FROM users) - (SELECT count(*) FROM su)
UNION ALL SELECT 'stg_users', 'null_region', (SELECT count(*) FROM su WHERE region IS NULL)
UNION ALL SELECT 'stg_sessions', 'rows', (SELECT count(*) FROM ss)
UNION ALL SELECT 'stg_sessions', 'duplicates_removed', (SELECT count(*) FROM sessions) - (SELECT count(*) FROM ss)
UNION ALL SELECT 'stg_sessions', 'null_utm_source', (SELECT count(*) FROM ss WHERE utm_source IS NULL)
UNION ALL SELECT 'stg_sessions', 'null_utm_medium', (SELECT count(*) FROM ss WHERE utm_medium IS NULL)
UNION ALL SELECT 'stg_subscriptions', 'rows', (SELECT count(*) FROM subscriptions)
UNION ALL SELECT 'stg_subscriptions', 'null_status', (SELECT count(*) FROM subscriptions WHERE status IS NULL)
UNION ALL SELECT 'stg_invoices', 'rows', (SELECT count(*) FROM si)
UNION ALL SELECT 'stg_invoices', 'negative_amount', (SELECT count(*) FROM si WHERE amount < 0)
UNION ALL SELECT 'stg_invoices', 'null_amount', (SELECT count(*) FROM si WHERE amount IS NULL)
UNION ALL SELECT 'stg_events', 'rows', (SELECT count(*) FROM se)
UNION ALL SELECT 'stg_events', 'null_user_id', (SELECT count(*) FROM se WHERE user_id IS NULL)
"""
