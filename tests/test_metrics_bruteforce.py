"""Metrics without an SQL statement, checked against plain pandas computations and laws."""

import datetime as dt
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from saaslens import queries as q
from saaslens.plans.model import BUSINESS_PERIOD as P


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def wh(spark, odd):
    return q.warehouse(spark, odd)


@pytest.fixture(scope="module")
def frames(wh):
    """Small marts collected once for the pandas versions."""
    return {
        "users": wh.dim_user.toPandas(),
        "days": wh.user_days.toPandas(),
        "activity": wh.fact_activity.toPandas(),
        "subs": wh.fact_subscription.toPandas(),
        "inv": wh.fact_invoice.toPandas(),
        "plans": wh.dim_plan.toPandas(),
        "sessions": wh.stg_sessions.toPandas(),
    }


def _by(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.to_dict("records")}


def _in_period(d):
    return P.first_day <= d <= P.last_day


def test_rolling_active_users_laws(spark, odd):
    rolling = q.rolling_active_users(spark, odd).toPandas()
    dau = q.daily_active_users(spark, odd).toPandas()
    assert len(rolling) == 365
    assert ((rolling.dau <= rolling.wau_7d) & (rolling.wau_7d <= rolling.mau_30d)).all()
    merged = rolling.merge(dau, on="activity_date")
    assert (merged.dau == merged.active_users).all()


def test_feature_retention_lift(spark, odd, frames):
    got = _by(q.feature_retention_lift(spark, odd).toPandas(), ["feature", "used_feature"])
    users = frames["users"].dropna(subset=["signup_date"])
    users = users[users.signup_date.map(_in_period) & (users.signup_date + dt.timedelta(days=13)).map(_in_period)]
    act = frames["activity"]
    for feature in ("FEATURE_A", "FEATURE_B"):
        rates = {}
        for used in (True, False):
            n = r = 0
            for u in users.itertuples():
                a = act[act.user_id == u.user_id]
                off = (a.activity_date - u.signup_date).map(lambda x: x.days)
                did = ((a.event_name == feature) & off.between(0, 6)).any()
                if did != used:
                    continue
                n += 1
                r += int(off.between(7, 13).any())
            row = got[(feature, used)]
            assert (row["users"], row["retained"]) == (n, r)
            rates[used] = r / n if n else None
        lift = rates[True] - rates[False] if None not in rates.values() else None
        for used in (True, False):
            value = got[(feature, used)]["lift"]
            assert (value is None or math.isnan(value)) if lift is None else math.isclose(value, lift, abs_tol=1e-12)


def test_feature_lift_significance(spark, odd):
    lift = _by(q.feature_retention_lift(spark, odd).toPandas(), ["feature", "used_feature"])
    sig = _by(q.feature_lift_significance(spark, odd).toPandas(), ["feature"])
    for (feature,), row in sig.items():
        n1, r1 = lift[(feature, True)]["users"], lift[(feature, True)]["retained"]
        n0, r0 = lift[(feature, False)]["users"], lift[(feature, False)]["retained"]
        p = (r1 + r0) / (n1 + n0)
        z = (r1 / n1 - r0 / n0) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n0))
        assert math.isclose(row["z_score"], z, rel_tol=1e-9)
        assert math.isclose(row["p_value"], math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-9)


def test_retention_by_plan(spark, odd, frames):
    got = _by(q.retention_by_plan(spark, odd).toPandas(), ["plan_id", "day_n"])
    subs = frames["subs"][frames["subs"].user_id.notna()].copy()
    subs["k"] = subs.start_date.isna()
    first = subs.sort_values(["user_id", "k", "start_date", "subscription_id"]).groupby("user_id").head(1)
    users = frames["users"].dropna(subset=["signup_date"]).merge(first[["user_id", "plan_id"]], on="user_id")
    active = set(zip(frames["days"].user_id, frames["days"].activity_date))
    expected = {}
    for u in users.itertuples():
        for n in (1, 7, 30):
            d = u.signup_date + dt.timedelta(days=n)
            key = (None if pd.isna(u.plan_id) else int(u.plan_id), n)
            e, r = expected.get(key, (0, 0))
            if _in_period(d):
                e += 1
                r += int((u.user_id, d) in active)
            expected[key] = (e, r)
    assert len(got) == len(expected)
    for (plan, n), (e, r) in expected.items():
        row = got[(plan, n)] if plan is not None else next(v for k, v in got.items() if pd.isna(k[0]) and k[1] == n)
        assert (row["eligible_users"], row["retained_users"]) == (e, r)


def test_cohort_retention_matrix(spark, odd, frames):
    got = _by(q.cohort_retention_matrix(spark, odd).toPandas(), ["cohort_month", "month_offset"])
    users = frames["users"].dropna(subset=["signup_date"]).copy()
    users["cm"] = users.signup_date.map(lambda d: d.replace(day=1))
    users = users[users.cm <= P.last_month]
    months = {(r.user_id, r.activity_date.replace(day=1)) for r in frames["days"].itertuples()}
    for cm, g in users.groupby("cm"):
        k = 0
        m = cm
        while m <= P.last_month:
            active = sum((u, m) in months for u in g.user_id)
            row = got[(cm, k)]
            assert (row["cohort_users"], row["active_users"]) == (len(g), active)
            k += 1
            m = (pd.Timestamp(m) + pd.DateOffset(months=1)).date()
    assert len(got) == sum(
        (P.last_month.year - cm.year) * 12 + P.last_month.month - cm.month + 1 for cm in users.cm.unique()
    )


def test_cohort_revenue_curve(spark, odd, frames):
    got = q.cohort_revenue_curve(spark, odd).toPandas()
    users = frames["users"].dropna(subset=["signup_date"]).copy()
    users["cm"] = users.signup_date.map(lambda d: d.replace(day=1))
    inv = frames["inv"].dropna(subset=["invoice_month", "user_id"]).merge(users[["user_id", "cm"]], on="user_id")
    inv = inv[(inv.invoice_month >= inv.cm) & (inv.invoice_month <= P.last_month)]
    for row in got.itertuples():
        m = (pd.Timestamp(row.cohort_month) + pd.DateOffset(months=row.month_offset)).date()
        sel = inv[(inv.cm == row.cohort_month) & (inv.invoice_month <= m)]
        assert float(row.cumulative_revenue) == pytest.approx(float(sel.revenue.sum()))
        assert row.revenue_per_user == pytest.approx(float(sel.revenue.sum()) / row.cohort_users)


def test_mrr_laws(spark, odd):
    mrr = q.mrr_monthly(spark, odd).toPandas().set_index("month_start")
    by_plan = q.mrr_by_plan(spark, odd).toPandas()
    assert len(by_plan) == 36
    per_month = by_plan.groupby("month_start").mrr.sum()
    for m, v in per_month.items():
        assert v <= mrr.loc[m, "mrr"]
    moves = q.mrr_movements(spark, odd).toPandas().sort_values("month_start")
    assert len(moves) == 11
    assert (moves.net_change == moves.new_mrr + moves.expansion_mrr - moves.contraction_mrr - moves.churned_mrr).all()
    growth = q.mrr_growth(spark, odd).toPandas().sort_values("month_start")
    assert growth.prev_mrr.iloc[0] is None or pd.isna(growth.prev_mrr.iloc[0])
    assert (growth.mrr.iloc[1:].values == mrr.sort_index().mrr.iloc[1:].values).all()


def test_mrr_movements_bridge_total(spark, odd, wh):
    from saaslens.plans.revenue import mrr_terms

    terms = mrr_terms(wh.fact_invoice, P).where(F.col("user_id").isNotNull()).toPandas()
    total = terms.groupby("month_start").term.sum()
    moves = q.mrr_movements(spark, odd).toPandas().set_index("month_start")
    for m, row in moves.iterrows():
        prev = (pd.Timestamp(m) - pd.DateOffset(months=1)).date()
        assert row.net_change == total.get(m, 0) - total.get(prev, 0)


def test_churn_by_plan_sums(spark, odd):
    total = q.monthly_churn(spark, odd).toPandas().set_index("month_start")
    by_plan = q.monthly_churn_by_plan(spark, odd).toPandas()
    sums = by_plan.groupby("month_start")[["opening", "churned"]].sum()
    for m, row in sums.iterrows():
        assert (row.opening, row.churned) == (total.loc[m, "opening"], total.loc[m, "churned"])


def test_stickiness(spark, odd, frames):
    got = q.stickiness(spark, odd).toPandas().set_index("month_start")
    assert len(got) == 12
    days = frames["days"]
    for month, row in got.iterrows():
        mine = days[days.activity_date.map(lambda d: d.replace(day=1)) == month]
        length = pd.Timestamp(month).days_in_month
        mau = mine.user_id.nunique()
        assert row.mau == mau
        assert row.avg_dau == pytest.approx(len(mine) / length)
        assert pd.isna(row.stickiness) if not mau else row.stickiness == pytest.approx(len(mine) / length / mau)


def test_mrr_by_plan(spark, odd, frames):
    """Every paid invoice spreads its amount over the months whose last day it covers or that it starts in."""
    want = {}
    for r in frames["inv"].dropna(subset=["period_start", "period_end", "plan_id", "amount"]).itertuples():
        start, end = pd.Timestamp(r.period_start).normalize(), pd.Timestamp(r.period_end).normalize()
        if r.is_paid is not True or r.amount <= 0 or end < start:
            continue
        months = max(1, round(((end - start).days + 1) / 30.4375))
        share = (r.amount / months).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for month in pd.date_range(start.replace(day=1), end, freq="MS"):
            if month + pd.offsets.MonthEnd(0) <= end:
                want[month.date(), r.plan_id] = want.get((month.date(), r.plan_id), 0) + share
    for row in q.mrr_by_plan(spark, odd).collect():
        assert row.mrr == want.get((row.month_start, row.plan_id), 0)


def test_kpi_feed_repeats_its_metrics(spark, odd):
    feed = q.kpi_dashboard_feed(spark, odd).toPandas()
    for metric, job, key, value in (
        ("mrr", q.mrr_monthly, "month_start", "mrr"),
        ("mau", q.monthly_active_users, "month_start", "active_users"),
        ("churn_rate", q.monthly_churn, "month_start", "churn_rate"),
        ("conversion_rate", q.conversion_by_channel, "channel", "conversion_rate"),
        ("ltv", q.ltv_by_plan, "plan_name", "ltv"),
    ):
        mine = feed[feed.metric == metric]
        at = mine.period if key == "month_start" else mine.dimension
        known = [(str(k), None if pd.isna(v) else round(float(v), 9)) for k, v in zip(at, mine.metric_value)]
        want = [(str(r[key]), None if r[value] is None else round(float(r[value]), 9)) for r in job(spark, odd).collect()]
        assert sorted(known, key=str) == sorted(want, key=str)


def test_consistency_checks_find_a_repeated_mart_row(spark, odd, wh):
    from saaslens.plans.reporting import kpi_consistency_checks

    assert all(r.passed and r.violations == 0 for r in q.kpi_consistency_checks(spark, odd).collect())
    marts = wh.marts()
    marts["dim_plan"] = marts["dim_plan"].union(marts["dim_plan"].limit(1))  # made up for the test
    failed = {r.check_name: r.violations for r in kpi_consistency_checks(wh, marts).collect() if not r.passed}
    assert failed == {"mart_grain": 1}


@pytest.mark.parametrize("values", [[], [None], [3.0], [1.0, 2.0], [5.0] * 9 + [1e12], [float(i * i % 977) for i in range(3000)]])
def test_exact_quantiles(spark, values):
    from saaslens.operators.eda import exact_quantiles

    got = exact_quantiles(spark.createDataFrame([(v,) for v in values], "value double"), (0.0, 0.25, 0.5, 0.99, 1.0)).first()
    known = [v for v in values if v is not None]
    want = np.quantile(known, (0.0, 0.25, 0.5, 0.99, 1.0)) if known else [None] * 5
    assert got.q == (pytest.approx(list(want)) if known else want)


def test_weekly_feature_adoption(spark, odd, frames):
    got = q.weekly_feature_adoption(spark, odd).toPandas()
    a = frames["activity"][frames["activity"].activity_date.map(_in_period)].copy()
    a["w"] = a.activity_date.map(lambda d: d - dt.timedelta(days=d.weekday()))
    assert len(got) == 53
    for row in got.itertuples():
        g = a[a.w == row.week_start]
        assert row.wau == g.user_id.nunique()
        assert row.feature_a_users == g[g.event_name == "FEATURE_A"].user_id.nunique()
        assert row.feature_b_users == g[g.event_name == "FEATURE_B"].user_id.nunique()


def test_user_360(spark, odd, frames):
    got = q.user_360(spark, odd).toPandas().set_index("user_id")
    assert len(got) == len(frames["users"])
    subs = frames["subs"][frames["subs"].user_id.notna()]
    inv = frames["inv"][frames["inv"].user_id.notna()]
    sessions = frames["sessions"][frames["sessions"].user_id.notna()]
    for uid in frames["users"].user_id.sample(200, random_state=1):
        row = got.loc[uid]
        assert row.session_count == (sessions.user_id == uid).sum()
        mine = subs[subs.user_id == uid]
        assert row.subscription_count == len(mine)
        if len(mine):
            m = mine.assign(k=mine.start_date.notna()).sort_values(["k", "start_date", "subscription_id"], na_position="first")
            last = m.iloc[-1].plan_id
            assert (pd.isna(row.current_plan_id) and pd.isna(last)) or row.current_plan_id == last
        paid = inv[inv.user_id == uid]
        assert float(row.revenue) == pytest.approx(float(paid.revenue.sum()))
        assert bool(row.is_payer) == bool(((paid.is_paid.astype("boolean").fillna(False).astype(bool)) & (paid.amount > 0)).any())


def test_at_risk_subscribers(spark, odd, frames):
    got = set(q.at_risk_subscribers(spark, odd).toPandas().subscription_id)
    end = P.last_day
    days = frames["days"]
    recent = set(days[(days.activity_date >= end - dt.timedelta(days=13)) & (days.activity_date <= end)].user_id)
    s = frames["subs"]
    live = s[s.user_id.notna() & s.start_date.notna()]
    live = live[live.start_date.map(lambda d: d <= end) & live.churn_date.map(lambda d: d is None or pd.isna(d) or d > end)]
    want = set(live[~live.user_id.isin(recent)].subscription_id)
    assert got == want


def test_top_users_by_events(spark, odd):
    got = q.top_users_by_events(spark, odd).toPandas()
    raw = spark.read.parquet(os.path.join(odd, "app_events.parquet")).toPandas()
    per_user = raw.dropna(subset=["user_id"]).groupby("user_id").event_id.nunique()
    top = sorted(per_user.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert list(got.user_id) == [k for k, _ in top]
    assert list(got.event_count) == [v for _, v in top]
    assert got.share.iloc[0] == pytest.approx(top[0][1] / raw.event_id.nunique())
    assert list(got.rank_no) == list(range(1, 11))


def test_approximations_within_bounds(spark, odd, wh):
    exact = q.monthly_active_users(spark, odd).toPandas().set_index("month_start")
    approx = q.approx_monthly_active_users(spark, odd).toPandas().set_index("month_start")
    for m, row in exact.iterrows():
        a = approx.loc[m, "approx_active_users"]
        assert (a == 0) == (row.active_users == 0)
        assert abs(a - row.active_users) <= 0.02 * row.active_users
    values = np.sort(wh.stg_invoices.where(F.col("amount").isNotNull()).toPandas().amount.astype(float).values)
    n = len(values)
    got = q.approx_amount_quantiles(spark, odd).toPandas().sort_values("q")
    assert list(got.quantile_value) == sorted(got.quantile_value)
    for row in got.itertuples():
        positions = np.nonzero(values == float(row.quantile_value))[0] + 1
        assert len(positions)
        target = math.ceil(row.q * n)
        assert np.min(np.abs(positions - target)) <= 0.01 * n


def _exact_quantile(values, q_):
    return float(np.quantile(np.asarray(values, dtype=float), q_, method="linear"))


def test_eda_statistics(spark, odd, wh, frames):
    amounts = wh.stg_invoices.where(F.col("amount").isNotNull()).toPandas().amount.astype(float).values
    counts = frames["activity"].event_count.astype(float).values
    summary = q.numeric_summary(spark, odd).toPandas().set_index("column_name")
    fences = q.outlier_profile(spark, odd).toPandas().set_index("column_name")
    for name, v in (("amount", amounts), ("event_count", counts)):
        s = summary.loc[name]
        assert s.value_count == len(v)
        assert s["mean"] == pytest.approx(v.mean())
        assert s.stddev == pytest.approx(v.std(ddof=1))
        assert (s.min_value, s.max_value) == (v.min(), v.max())
        q1, med, q3 = (_exact_quantile(v, x) for x in (0.25, 0.5, 0.75))
        assert (s["q1"], s["median"], s["q3"]) == pytest.approx((q1, med, q3))
        f = fences.loc[name]
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert (f.lower_fence, f.upper_fence) == pytest.approx((lo, hi))
        assert (f.below_count, f.above_count) == ((v < lo).sum(), (v > hi).sum())


def test_distribution_and_correlation(spark, odd, wh, frames):
    dist = q.event_name_distribution(spark, odd).toPandas()
    names = wh.stg_events.select("event_name").toPandas().event_name.value_counts()
    assert dist.share.sum() == pytest.approx(1.0)
    assert dict(zip(dist.event_name, dist.event_count)) == names.to_dict()
    corr = _by(q.correlation_matrix(spark, odd).toPandas(), ["col_a", "col_b"])
    prof = q.user_360(spark, odd).toPandas()
    obs = pd.DataFrame(
        {"session_count": prof.session_count.astype(float), "active_days": prof.active_days.astype(float), "revenue": prof.revenue.astype(float)}
    )
    m = obs.corr()
    for (a, b), row in corr.items():
        assert row["correlation"] == pytest.approx(m.loc[a, b], abs=1e-9)


def test_time_bounds_of_curve_fit(spark, odd):
    curve = q.retention_curve(spark, odd).toPandas()
    pts = curve[(curve.day_n >= 1) & curve.retention_rate.notna()]
    x, y, w = pts.day_n.values.astype(float), pts.retention_rate.values, pts.eligible_users.values.astype(float)
    fit = q.retention_plateau_fit(spark, odd).first()
    assert 0 <= fit.plateau <= 1 and -1 <= fit.amplitude <= 1 and 0.1 <= fit.decay_days <= 365

    def sse(p, a, tau):
        return float(np.sum(w * (y - p - a * np.exp(-x / tau)) ** 2))

    got = sse(fit.plateau, fit.amplitude, fit.decay_days)
    assert fit.weighted_rmse == pytest.approx(math.sqrt(got / w.sum()), rel=1e-6)
    # no point of a coarse brute-force grid does better
    best = min(
        sse(p, a, tau)
        for tau in np.geomspace(0.1, 365, 60)
        for p in np.linspace(0, 1, 41)
        for a in np.linspace(-1, 1, 41)
    )
    assert got <= best * (1 + 1e-9)


def test_mrr_by_channel(spark, odd, wh, frames):
    from saaslens.plans.revenue import mrr_terms

    got = q.mrr_by_channel(spark, odd).toPandas()
    channels = frames["users"].channel.nunique()
    assert len(got) == 12 * channels
    terms = mrr_terms(wh.fact_invoice, P).toPandas().merge(frames["users"][["user_id", "channel"]], on="user_id")
    want = terms.groupby(["channel", "month_start"]).term.sum()
    for row in got.itertuples():
        assert row.mrr == want.get((row.channel, row.month_start), 0)
    total = q.mrr_monthly(spark, odd).toPandas().set_index("month_start").mrr
    for m, v in got.groupby("month_start").mrr.sum().items():
        assert v <= total[m]
