"""Survival, revenue recognition, attribution, histories and failing rows, against plain computations and laws."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from saaslens import queries as q
from saaslens.plans import attribution, history, recognition, survival
from saaslens.plans.model import BUSINESS_PERIOD as P

CENT = Decimal("0.01")
SUBSCRIPTIONS = "subscription_id bigint, plan_id bigint, start_date date, churn_date date"


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def wh(spark, odd):
    return q.warehouse(spark, odd)


def test_survival(spark, odd, wh):
    subs = [r for r in wh.fact_subscription.collect()
            if r.start_date and r.start_date <= P.last_day and (r.churn_date is None or r.churn_date >= r.start_date)]
    ages = defaultdict(list)
    for r in subs:
        churned = r.churn_date is not None and r.churn_date <= P.last_day
        ages[r.plan_id].append((((r.churn_date if churned else P.last_day) - r.start_date).days, churned))
    expected = {}
    for plan, rows in ages.items():
        rate = 1.0
        for day in sorted({age for age, churned in rows if churned}):
            at_risk, gone = sum(age >= day for age, _ in rows), rows.count((day, True))
            rate *= 1 - gone / at_risk
            expected[plan, day] = (at_risk, gone, rate)
    found = {(r.plan_id, r.day_n): (r.at_risk, r.churned, r.survival_rate) for r in q.subscription_survival(spark, odd).collect()}
    assert found.keys() == expected.keys() and None in {plan for plan, _ in found}
    assert all(f[:2] == expected[k][:2] and math.isclose(f[2], expected[k][2], abs_tol=1e-12) for k, f in found.items())


def test_churn_reasons_add_up_to_monthly_churn(spark, odd, wh):
    rows = q.churn_reasons(spark, odd).collect()
    opening, churned = Counter(), Counter()
    for r in rows:
        opening[r.month_start] += r.opening
        churned[r.month_start] += r.churned
    for r in q.monthly_churn(spark, odd).collect():
        assert (opening[r.month_start], churned[r.month_start]) == (r.opening, r.churned)
    assert {r.billing_months for r in rows} >= {1, 12} and {r.tenure_band for r in rows} == {"1-29", "30-89", "90-179", "180+"}


def test_tenure_and_cycle_of_a_subscription(spark):
    d = dt.date
    subs = spark.createDataFrame([(1, None, d(2024, 9, 2), d(2024, 12, 31)), (2, 7, d(2025, 9, 1), None)], SUBSCRIPTIONS)
    invoices = spark.createDataFrame(
        [(1, d(2024, 9, 2), d(2025, 9, 1)), (1, d(2025, 2, 1), d(2025, 1, 1)), (2, None, None)],
        "subscription_id bigint, period_start date, period_end date",
    )
    found = sorted(tuple(r) for r in survival.churn_reasons(subs, invoices, P).collect())
    assert found == [
        (d(2024, 10, 1), None, "1-29", 12, 1, 0, 0.0), (d(2024, 11, 1), None, "30-89", 12, 1, 0, 0.0),
        (d(2024, 12, 1), None, "90-179", 12, 1, 1, 1.0),
    ]


def _plain_recognition(invoices):
    def earned(r, day):
        billed_on = r.invoice_date or r.period_start
        if r.period_start and r.period_end and r.period_start <= r.period_end:
            days = (r.period_end - r.period_start).days + 1
            elapsed = min(max((day - r.period_start).days + 1, 0), days)
            return (r.revenue * elapsed / days).quantize(CENT, ROUND_HALF_UP)
        return r.revenue if billed_on <= day else Decimal(0)

    out = {}
    used = [r for r in invoices if r.invoice_date or r.period_start]
    for i in range(12):
        first = dt.date(2024 + (9 + i) // 12, (9 + i) % 12 + 1, 1)
        last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
        dates = [r.invoice_date or r.period_start for r in used]
        out[first] = (
            sum(r.revenue for r, day in zip(used, dates) if first <= day <= last),
            sum(earned(r, last) - earned(r, first - dt.timedelta(days=1)) for r in used),
            sum(r.revenue for r, day in zip(used, dates) if day <= last) - sum(earned(r, last) for r in used),
        )
    return out


def test_revenue_recognition(spark, odd, wh):
    found = {r.month_start: tuple(r)[1:] for r in q.revenue_recognition(spark, odd).collect()}
    assert found == _plain_recognition(wh.fact_invoice.collect())
    months = sorted(found)
    for before, month in zip(months, months[1:]):
        assert found[month][2] - found[before][2] == found[month][0] - found[month][1]


def test_recognition_of_odd_invoices(spark):
    d, schema = dt.date, "revenue decimal(18,2), invoice_date date, period_start date, period_end date"
    rows = [
        (Decimal("100.01"), d(2024, 8, 20), d(2024, 8, 20), d(2025, 8, 19)),  # begins before the period
        (Decimal("90.00"), d(2026, 1, 1), d(2025, 9, 15), d(2026, 9, 14)),  # billed after it
        (Decimal("-7.77"), None, d(2025, 1, 31), d(2025, 3, 1)),
        (Decimal("5.00"), d(2025, 2, 2), d(2025, 3, 1), d(2025, 1, 1)),
        (Decimal("6.00"), d(2023, 2, 2), None, d(2025, 1, 1)),
        (Decimal("8.00"), None, None, d(2025, 1, 1)),
    ]
    invoices = spark.createDataFrame(rows, schema)
    found = {r.month_start: tuple(r)[1:] for r in recognition.revenue_recognition(invoices, P).collect()}
    assert found == _plain_recognition(invoices.collect())
    empty = recognition.revenue_recognition(spark.createDataFrame([], schema), P).collect()
    assert len(empty) == 12 and {tuple(r)[1:] for r in empty} == {(0, 0, 0)}


def test_attribution_laws(spark, odd):
    rows = q.channel_attribution(spark, odd).collect()
    first = sum(r.first_touch_revenue for r in rows)
    assert first == sum(r.last_touch_revenue for r in rows)
    assert math.isclose(first, sum(r.linear_revenue for r in rows), abs_tol=1e-6)
    by_channel = {r.channel: r.revenue for r in q.ltv_by_channel(spark, odd).collect()}
    assert {r.channel: r.first_touch_revenue for r in rows if r.channel in by_channel} == by_channel
    assert all(r.first_touch_revenue == 0 for r in rows if r.channel not in by_channel)


def test_attribution_of_a_few_users(spark):
    t = lambda day, hour=0: dt.datetime(2025, 1, day, hour)
    users = spark.createDataFrame([(1, "VK"), (2, "EMAIL"), (3, "GOOGLE"), (4, "UNKNOWN")], "user_id bigint, channel string")
    sessions = spark.createDataFrame(
        [(10, 1, t(1), " vk"), (11, 1, t(5, 23), "Google"), (None, 1, t(5, 23), "google"), (12, 1, t(6), "email"),
         (13, 2, t(9), "email"), (14, 3, None, "vk"), (15, 9, t(1), "vk")],
        "session_id bigint, user_id bigint, session_date timestamp_ntz, utm_source string",
    )
    invoices = spark.createDataFrame(
        [(1, Decimal(30), True, dt.date(2025, 1, 5)), (1, Decimal(-3), True, dt.date(2025, 1, 1)), (2, Decimal(8), True, dt.date(2025, 1, 2)),
         (3, Decimal(4), True, None), (None, Decimal(50), True, None)],
        "user_id bigint, revenue decimal(18,2), is_paid boolean, invoice_date date",
    ).selectExpr("*", "revenue AS amount")
    found = {r.channel: tuple(map(float, tuple(r)[1:])) for r in attribution.channel_attribution(users, sessions, invoices).collect()}
    assert found == {
        "VK": (27, 0, pytest.approx(9)), "GOOGLE": (4, 31, pytest.approx(22)), "EMAIL": (8, 8, 8), "UNKNOWN": (0, 0, 0)
    }


def test_user_history(spark, odd):
    schema = "user_id bigint, signup_date string, region string, _seq bigint"
    rows = [
        (1, "2025-01-02", "Nord", 1), (1, "02.01.2025", " nord", 2), (1, "2025-01-02", "Sud", 3), (1, "2025-01-02", "NORD", 4),
        (2, None, None, 5), (2, "junk", "unknown", 6), (None, None, None, 7), (2, "2025-01-02", None, 8),
    ]
    day = dt.date(2025, 1, 2)
    assert sorted(tuple(r) for r in history.user_history(spark.createDataFrame(rows, schema)).collect()) == [
        (1, 1, 3, day, "Nord", False), (1, 3, 4, day, "Sud", False), (1, 4, None, day, "NORD", True),
        (2, 5, 8, None, None, False), (2, 8, None, day, None, True),
    ]
    versions = q.user_history(spark, odd).collect()
    first = {}
    for r in sorted(versions, key=lambda r: r.first_seq):
        first.setdefault(r.user_id, (r.signup_date, r.region))
    assert first == {r.user_id: (r.signup_date, r.region) for r in q.dim_user(spark, odd).collect()}
    assert sum(r.is_current for r in versions) == len(first) < len(versions)


def _plain_visits(events):
    """(user, start, end, events) from staged (event_id, user, time text, parsed time, received_at) rows."""
    first = {}
    for e in sorted(events, key=lambda e: e.received_at):
        first.setdefault(e.event_id, e)
    out = {}
    for e in sorted((e for e in first.values() if e.user_id is not None and e.at and ":" in e.event_date), key=lambda e: e.at):
        runs = out.setdefault(e.user_id, [])
        if runs and e.at - runs[-1][1] <= dt.timedelta(minutes=30):
            runs[-1][1:] = [e.at, runs[-1][2] + 1]
        else:
            runs.append([e.at, e.at, 1])
    return sorted((user, *run) for user, runs in out.items() for run in runs)


def test_app_visits(spark, odd):
    events = q.coerce_event_timestamps(spark, odd).withColumnRenamed("event_ts", "at")
    owners = q.scan_app_events(spark, odd).select("event_id", "received_at", "user_id").distinct()
    rows = events.join(owners, ["event_id", "received_at"]).collect()
    assert sorted(tuple(r) for r in q.app_visits(spark, odd).collect()) == _plain_visits(rows)


def test_failing_rows_match_the_report(spark, odd):
    failing = q.raw_failing_rows(spark, odd)
    counts = {(r.table_name, r.column_name, r.check): r["count"] for r in failing.groupBy("table_name", "column_name", "check").count().collect()}
    for r in q.raw_validation_report(spark, odd).collect():
        found = counts.get((r.table_name, r.column_name, r.check), 0)
        assert found == r.violations if r.check != "repeated_key" else (found > r.violations or found == r.violations == 0)
    assert failing.where("check = 'null_key' AND raw_value IS NOT NULL OR check != 'null_key' AND raw_value IS NULL").count() == 0
    assert {r.row_id for r in failing.where("table_name = 'users' AND check = 'null_key'").collect()} == {
        r._seq for r in spark.read.parquet(f"{odd}/users.parquet").where("user_id IS NULL").collect()
    }
