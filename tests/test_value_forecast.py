"""The value forecast: better than the average of all users, and blind to what comes later."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from saaslens import queries as q
from saaslens.plans.value_forecast import months_after, user_value_forecast

DAY = dt.date(2025, 7, 1)


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _expected(wh, subscriptions, invoices):
    rows = user_value_forecast(wh.dim_user, subscriptions, invoices, wh.fact_invoice, DAY).collect()
    return {r.user_id: r.expected_revenue for r in rows}


def test_months():
    assert [months_after(DAY, n) for n in (-7, 0, 6)] == [dt.date(2024, 12, 1), DAY, dt.date(2026, 1, 1)]


def test_forecast_beats_the_average(spark, source):
    wh = q.warehouse(spark, source)
    rows = q.user_value_forecast(spark, source).collect()
    users = {r.user_id for r in wh.dim_user.where(F.col("signup_date") < F.lit(DAY)).collect()}
    assert {r.user_id for r in rows} == users and len(rows) == len(users)
    came, earlier = dict.fromkeys(users, 0), 0
    for r in wh.fact_invoice.where("user_id IS NOT NULL AND invoice_date IS NOT NULL").collect():
        if r.user_id in users:
            came[r.user_id] += r.revenue if DAY <= r.invoice_date < dt.date(2025, 10, 1) else 0
            earlier += r.revenue if dt.date(2025, 4, 1) <= r.invoice_date < DAY else 0
    assert {r.user_id: r.revenue for r in rows} == came
    average = float(earlier) / len(users)
    error = sum((float(r.revenue) - r.expected_revenue) ** 2 for r in rows)
    assert error <= 0.8 * sum((float(r.revenue) - average) ** 2 for r in rows)


def test_later_data_has_no_influence(spark, source):
    wh = q.warehouse(spark, source)
    ended_later = F.coalesce(F.col("end_date") >= F.lit(DAY), F.lit(True))
    subscriptions = wh.stg_subscriptions.where(F.col("start_date") < F.lit(DAY)).withColumns({
        "status": F.when(ended_later, "ACTIVE").otherwise(F.col("status")), "end_date": F.when(~ended_later, F.col("end_date")),
    })
    invoices = wh.stg_invoices.where(F.col("invoice_date") < F.lit(DAY))
    before = _expected(wh, wh.stg_subscriptions, wh.stg_invoices)
    assert _expected(wh, subscriptions, invoices) == pytest.approx(before, abs=1e-9)


def test_without_a_past(spark, source):
    wh = q.warehouse(spark, source)
    assert set(_expected(wh, wh.stg_subscriptions.limit(0), wh.stg_invoices.limit(0)).values()) == {0.0}
    day = dt.date(2024, 10, 1)  # nobody had signed up a quarter earlier
    assert user_value_forecast(wh.dim_user, wh.stg_subscriptions, wh.stg_invoices, wh.fact_invoice, day).where("expected_revenue IS NULL").count() == 0
