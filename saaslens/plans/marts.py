"""Marts: the star schema built from the staged tables.

Dimensions
  * ``dim_user``: one row per known user with signup date, region, signup
    week and first-touch acquisition channel, medium and campaign.
  * ``dim_plan``: one row per tariff plan.
  * ``dim_date``: one row per day of the business period.

Facts
  * ``fact_subscription``: one row per subscription with plan and churn date.
  * ``fact_invoice``: one row per invoice with its user, plan and revenue.
  * ``fact_activity``: events per user, day and event name.

Fan-out is avoided by reducing every side to its key before a join: the
first session per user, the latest paid period per subscription, one row per
subscription and invoice id.  The hot integration account only ever meets a
join after it has been reduced to one row per user (or per user and day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.functions import normalize_label
from saaslens.operators.calendar import month_start, week_start
from saaslens.operators.cleaning import dedup_by_key, first_by
from saaslens.operators.partitions import deal_out, partitions_for
from saaslens.plans.sql_rules import label_sql
from saaslens.plans.staging import (
    STG_EVENTS_SQL,
    STG_INVOICES_SQL,
    STG_SESSIONS_SQL,
    STG_SUBSCRIPTIONS_SQL,
    STG_USERS_SQL,
)

MONEY = "decimal(18,2)"


def _col_or_null(df: DataFrame, name: str, dtype: str):
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def first_sessions(stg_sessions: DataFrame) -> DataFrame:
    """Each user's first session: earliest session_date (NULL last), then smallest id."""
    s = stg_sessions.where(F.col("user_id").isNotNull()).select(
        "user_id",
        "session_id",
        "session_date",
        "utm_source",
        "utm_medium",
        _col_or_null(stg_sessions, "utm_campaign", "string").alias("utm_campaign"),
    )
    return first_by(
        s, ["user_id"], [F.col("session_date").asc_nulls_last(), F.col("session_id").asc_nulls_last()]
    )


def dim_user(stg_users: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """User dimension with first-touch attribution; 'UNKNOWN' channel without a session."""
    users = stg_users.where(F.col("user_id").isNotNull()).select(
        "user_id", F.to_date("signup_date").alias("signup_date"), "region"
    )
    first = first_sessions(stg_sessions).select(
        "user_id",
        normalize_label("utm_source").alias("channel"),
        F.col("utm_medium").alias("medium"),
        F.col("utm_campaign").alias("campaign"),
    )
    return users.join(first, "user_id", "left").select(
        "user_id",
        "signup_date",
        "region",
        week_start(F.col("signup_date")).alias("cohort_week"),
        F.coalesce("channel", F.lit("UNKNOWN")).alias("channel"),
        "medium",
        "campaign",
    )


def dim_plan(plans: DataFrame) -> DataFrame:
    """One row per non-NULL plan_id; the smallest plan_name, then price, wins."""
    p = plans.where(F.col("plan_id").isNotNull()).select("plan_id", "plan_name", "price")
    return first_by(
        p, ["plan_id"], [F.col("plan_name").asc_nulls_last(), F.col("price").asc_nulls_last()]
    )


def fact_subscription(
    stg_subscriptions: DataFrame, stg_invoices: DataFrame, plans_dim: DataFrame
) -> DataFrame:
    """One row per subscription with user, plan, dates, status and churn date.

    Among repeated rows of an id, a 'CHURNED' row wins, then the latest
    end_date, then the first by start_date, status, user_id and plan_id.
    churn_date is NULL unless churned; then end_date, else the day after the
    last paid period, else start_date.
    """
    subs = stg_subscriptions.select(
        "subscription_id",
        "user_id",
        "plan_id",
        F.to_date("start_date").alias("start_date"),
        F.to_date(_col_or_null(stg_subscriptions, "end_date", "timestamp_ntz")).alias("end_date"),
        "status",
    )
    subs = first_by(
        subs,
        ["subscription_id"],
        [
            F.when(F.col("status") == "CHURNED", 0).otherwise(1).asc(),
            F.col("end_date").desc_nulls_last(),
            F.col("start_date").asc_nulls_last(),
            F.col("status").asc_nulls_last(),
            F.col("user_id").asc_nulls_last(),
            F.col("plan_id").asc_nulls_last(),
        ],
    )
    paid_until = (
        stg_invoices.where(F.col("is_paid"))
        .groupBy("subscription_id")
        .agg(F.max(F.to_date("period_end")).alias("last_paid_end"))
    )
    plan_names = plans_dim.select("plan_id", "plan_name")
    churned = F.col("status") == "CHURNED"
    return (
        subs.join(paid_until, "subscription_id", "left")
        .join(plan_names, "plan_id", "left")
        .select(
            "subscription_id",
            "user_id",
            "plan_id",
            "plan_name",
            "start_date",
            "end_date",
            "status",
            F.when(
                churned,
                F.coalesce("end_date", F.date_add("last_paid_end", 1), "start_date"),
            ).alias("churn_date"),
        )
    )


def fact_invoice(stg_invoices: DataFrame, subscriptions_fact: DataFrame) -> DataFrame:
    """One row per invoice_id with user, plan, date parts, amount and revenue.

    revenue is the amount of a paid invoice with a parsed amount, else 0.00;
    refunds carry negative amounts and reduce it.
    """
    inv = dedup_by_key(stg_invoices, ["invoice_id"])
    owners = subscriptions_fact.select("subscription_id", "user_id", "plan_id")
    amount = F.col("amount").cast(MONEY)
    return inv.join(owners, "subscription_id", "left").select(
        "invoice_id",
        "subscription_id",
        "user_id",
        "plan_id",
        F.to_date("period_start").alias("period_start"),
        F.to_date("period_end").alias("period_end"),
        F.to_date("invoice_date").alias("invoice_date"),
        month_start(F.to_date("invoice_date")).alias("invoice_month"),
        amount.alias("amount"),
        "is_paid",
        F.when(F.col("is_paid") & amount.isNotNull(), amount)
        .otherwise(F.lit(0).cast(MONEY))
        .alias("revenue"),
    )


def fact_activity(stg_events: DataFrame) -> DataFrame:
    """Distinct events per (user_id, UTC activity_date, event_name).

    Rows without a user or a parsed time are left out; copies and re-sends
    of an event count once.  Hardly any event comes twice, so events are dealt
    by user, day and name before they are counted, in partitions of a bounded
    number of rows.  The hot integration account is spread over its days.
    """
    key = ["user_id", "activity_date", "event_name"]
    name = _col_or_null(stg_events, "event_name", "string")
    events = stg_events.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()).select(
        "user_id",
        F.to_date("event_date").alias("activity_date"),
        F.coalesce(name, F.lit("UNKNOWN")).alias("event_name"),
        "event_id",
    )
    return deal_out(events, key, partitions_for(stg_events)).groupBy(*key).agg(F.count_distinct("event_id").alias("event_count"))


def user_days(stg_events: DataFrame) -> DataFrame:
    """Distinct (user_id, UTC activity_date): the days each user was active.

    Taken straight from the staged events, dealt by user and day in partitions
    of a bounded number of rows, so a heavy account is spread over its days; it
    equals the distinct (user, day) pairs of the activity fact.
    """
    days = stg_events.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()).select(
        "user_id", F.to_date("event_date").alias("activity_date")
    )
    return deal_out(days, ["user_id", "activity_date"], partitions_for(stg_events)).distinct()


def payers(invoice_fact: DataFrame) -> DataFrame:
    """Distinct users with at least one paid invoice of a positive amount."""
    return (
        invoice_fact.where(F.col("is_paid") & (F.col("amount") > 0) & F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )


MART_KEYS = {
    "dim_user": ["user_id"],
    "dim_plan": ["plan_id"],
    "dim_date": ["date_day"],
    "fact_subscription": ["subscription_id"],
    "fact_invoice": ["invoice_id"],
    "fact_activity": ["user_id", "activity_date", "event_name"],
}


# ---------------------------------------------------------------------------
# The same star schema as SQL over the raw tables, used by tests.

STAGED_CTES = f"""
stg_users AS ({STG_USERS_SQL}),
stg_sessions AS ({STG_SESSIONS_SQL}),
stg_subscriptions AS ({STG_SUBSCRIPTIONS_SQL}),
stg_invoices AS ({STG_INVOICES_SQL}),
stg_events AS ({STG_EVENTS_SQL})
"""

DIM_USER_BODY = f"""
SELECT u.user_id, CAST(u.signup_date AS DATE) AS signup_date, u.region,
       CAST(date_trunc('week', CAST(u.signup_date AS DATE)) AS DATE) AS cohort_week,
       coalesce(f.channel, 'UNKNOWN') AS channel, f.medium, f.campaign
FROM stg_users u LEFT JOIN (
  SELECT user_id, {label_sql('utm_source')} AS channel, utm_medium AS medium, utm_campaign AS campaign
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                  ORDER BY session_date NULLS LAST, session_id NULLS LAST) AS rn
        FROM stg_sessions WHERE user_id IS NOT NULL) WHERE rn = 1
) f ON f.user_id = u.user_id
WHERE u.user_id IS NOT NULL
"""

DIM_PLAN_BODY = """
SELECT plan_id, plan_name, price FROM (
  SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY plan_name NULLS LAST, price NULLS LAST) AS rn
  FROM plans WHERE plan_id IS NOT NULL) WHERE rn = 1
"""

FACT_SUBSCRIPTION_BODY = """
SELECT s.subscription_id, s.user_id, s.plan_id, p.plan_name, s.start_date, s.end_date, s.status,
       CASE WHEN s.status = 'CHURNED'
            THEN coalesce(s.end_date, CAST(pe.last_paid_end + INTERVAL 1 DAY AS DATE), s.start_date) END AS churn_date
FROM (
  SELECT * FROM (
    SELECT subscription_id, user_id, plan_id, CAST(start_date AS DATE) AS start_date,
           CAST(end_date AS DATE) AS end_date, status,
           row_number() OVER (PARTITION BY subscription_id ORDER BY
             CASE WHEN status = 'CHURNED' THEN 0 ELSE 1 END, CAST(end_date AS DATE) DESC NULLS LAST,
             CAST(start_date AS DATE) NULLS LAST, status NULLS LAST, user_id NULLS LAST, plan_id NULLS LAST) AS rn
    FROM stg_subscriptions) WHERE rn = 1
) s
LEFT JOIN (SELECT subscription_id, max(CAST(period_end AS DATE)) AS last_paid_end
           FROM stg_invoices WHERE is_paid GROUP BY subscription_id) pe
  ON pe.subscription_id = s.subscription_id
LEFT JOIN dim_plan p ON p.plan_id = s.plan_id
"""

FACT_INVOICE_BODY = """
SELECT i.invoice_id, i.subscription_id, s.user_id, s.plan_id,
       CAST(i.period_start AS DATE) AS period_start, CAST(i.period_end AS DATE) AS period_end,
       CAST(i.invoice_date AS DATE) AS invoice_date,
       CAST(date_trunc('month', CAST(i.invoice_date AS DATE)) AS DATE) AS invoice_month,
       i.amount, i.is_paid,
       CASE WHEN i.is_paid AND i.amount IS NOT NULL THEN i.amount ELSE CAST(0 AS DECIMAL(18,2)) END AS revenue
FROM (SELECT DISTINCT * FROM stg_invoices) i
LEFT JOIN fact_subscription s ON s.subscription_id = i.subscription_id
"""

FACT_ACTIVITY_BODY = """
SELECT user_id, CAST(event_date AS DATE) AS activity_date, event_name,
       count(DISTINCT event_id) AS event_count
FROM stg_events WHERE user_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL
"""

MART_CTES = f"""{STAGED_CTES},
dim_user AS ({DIM_USER_BODY}),
dim_plan AS ({DIM_PLAN_BODY}),
fact_subscription AS ({FACT_SUBSCRIPTION_BODY}),
fact_invoice AS ({FACT_INVOICE_BODY}),
fact_activity AS ({FACT_ACTIVITY_BODY}),
user_days AS (SELECT DISTINCT user_id, activity_date FROM fact_activity),
payers AS (SELECT DISTINCT user_id FROM fact_invoice WHERE is_paid AND amount > 0 AND user_id IS NOT NULL)
"""


def with_marts(select: str) -> str:
    """A full SQL statement: the staged and mart CTEs, then ``select``.

    ``select`` may open with its own ``WITH``; its CTEs follow the mart ones.
    """
    body = select.lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH {MART_CTES},\n{body[4:]}"
    return f"WITH {MART_CTES}\n{body}"


DIM_USER_SQL = with_marts("SELECT * FROM dim_user")
DIM_PLAN_SQL = with_marts("SELECT * FROM dim_plan")
FACT_SUBSCRIPTION_SQL = with_marts("SELECT * FROM fact_subscription")
FACT_INVOICE_SQL = with_marts("SELECT * FROM fact_invoice")
FACT_ACTIVITY_SQL = with_marts("SELECT * FROM fact_activity")
