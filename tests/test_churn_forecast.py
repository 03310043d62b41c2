"""The churn forecast: better than one rate for all, and blind to what comes later."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from saaslens import queries as q
from saaslens.plans.churn_forecast import churn_forecast
from saaslens.plans.model import BUSINESS_PERIOD as P

MONTH = dt.date(2025, 9, 1)


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_forecast_beats_the_last_rate(spark, source):
    rows = q.churn_forecast(spark, source).collect()
    churn = {r.month_start: r for r in q.monthly_churn(spark, source).collect()}
    assert (len(rows), sum(r.churned for r in rows)) == (churn[MONTH].opening, churn[MONTH].churned)
    last = churn[dt.date(2025, 8, 1)].churn_rate
    loss = lambda p, churned: -math.log(p if churned else 1 - p)
    own = sum(loss(min(max(r.churn_probability, 1e-6), 1 - 1e-6), r.churned) for r in rows)
    assert own <= 0.98 * sum(loss(last, r.churned) for r in rows)


def test_later_data_has_no_influence(spark, source):
    wh = q.warehouse(spark, source)
    chances = lambda *tables: {r.subscription_id: r.churn_probability for r in churn_forecast(*tables, MONTH, P).collect()}
    before = chances(wh.fact_subscription, wh.fact_invoice, wh.stg_events)
    later = F.coalesce(F.col("churn_date") >= F.lit(MONTH), F.lit(False))
    live = wh.fact_subscription.select(
        *(c for c in wh.fact_subscription.columns if c not in ("status", "end_date", "churn_date")),
        F.when(later, "ACTIVE").otherwise(F.col("status")).alias("status"),
        *(F.when(~later, F.col(c)).alias(c) for c in ("end_date", "churn_date")),
    )
    invoices = wh.fact_invoice.where(F.coalesce("invoice_date", "period_start") < F.lit(MONTH))
    events = wh.stg_events.where((F.col("event_date") < F.lit(MONTH)) & (F.col("received_at") < F.lit(MONTH)))
    assert chances(live, invoices, events) == pytest.approx(before, abs=1e-9)


def test_without_a_past(spark, source):
    wh = q.warehouse(spark, source)
    subs = wh.fact_subscription.limit(0)
    assert churn_forecast(subs, wh.fact_invoice, wh.stg_events, MONTH, P).count() == 0
    new = wh.fact_subscription.where("start_date = DATE'2025-08-05' AND churn_date IS NULL").limit(1)
    rows = churn_forecast(new, wh.fact_invoice, wh.stg_events, MONTH, P).collect()
    assert len(rows) == 1 and rows[0].churn_probability == pytest.approx(0.5, abs=0.01)
