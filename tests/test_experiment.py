"""The experiment readout against a plain computation; users, days and invoices are made up for the test."""

import datetime as dt
import math
import statistics as st

import pytest

from saaslens.operators.calendar import Period
from saaslens.plans.experiment import experiment_readout

BEFORE, DURING = Period(dt.date(2025, 4, 1), dt.date(2025, 6, 30)), Period(dt.date(2025, 7, 1), dt.date(2025, 9, 30))


def _tables(spark, users):
    """users: {user_id: (is_test, days before, days during, revenue before, revenue during)}"""
    days = [(u, p.first_day + dt.timedelta(i)) for u, v in users.items() for p, n in ((BEFORE, v[1]), (DURING, v[2])) for i in range(n)]
    bills = [(u, p.last_day, x) for u, v in users.items() for p, x in ((BEFORE, v[3]), (DURING, v[4])) if x]
    ignored = dt.date(2025, 10, 1)
    return (
        spark.createDataFrame([(u, v[0]) for u, v in users.items()], "user_id long, is_test boolean"),
        spark.createDataFrame([*days, (1, ignored), (99, DURING.first_day)], "user_id long, activity_date date"),
        spark.createDataFrame([*bills, (1, ignored, 9.0), (1, None, 9.0), (None, DURING.first_day, 9.0)], "user_id long, invoice_date date, revenue double")
        .selectExpr("user_id", "invoice_date", "cast(revenue as decimal(18,2)) revenue"),
    )


def _plain(users, at):
    xs, ys = [v[at] for v in users.values()], [v[at + 1] for v in users.values()]
    t = st.covariance(xs, ys) / st.variance(xs) if len(set(xs)) > 1 else 0
    groups = [[v[at + 1] - t * (v[at] - st.mean(xs)) for v in users.values() if v[0] == test] for test in (False, True)]
    means = [st.mean(g) if g else None for g in groups]
    effect = means[1] - means[0] if all(groups) else None
    margin = 1.96 * math.sqrt(sum(st.variance(g) / len(g) for g in groups)) if min(map(len, groups)) > 1 else None
    ends = (effect - margin, effect + margin) if margin is not None else (None, None)
    return (*map(len, groups), *means, effect, *ends)


@pytest.mark.parametrize("users", [
    {u: (u % 3 == 0, u % 7, (u * 5) % 11 + u % 7, u % 4 * 10.5, u % 5 * 9.0) for u in range(1, 40)},
    {u: (u % 2 == 0, 2, u, 24.0, 24.0) for u in range(1, 9)},  # nothing differs before
    {1: (True, 1, 2, 0, 5.0), 2: (False, 3, 1, 9.0, 0), 3: (False, 0, 0, 0, 0)},  # one test user
    {1: (False, 1, 2, 0, 5.0), 2: (False, 3, 1, 9.0, 0)},  # no test user
])
def test_readout(spark, users):
    found = {r.metric: tuple(r)[1:] for r in experiment_readout(*_tables(spark, users), BEFORE, DURING).collect()}
    for metric, at in (("active_days", 1), ("revenue", 3)):
        for a, b in zip(found.pop(metric), _plain(users, at), strict=True):
            assert (a is None and b is None) or a == pytest.approx(b, abs=1e-6)
    assert not found


def test_nobody_takes_part(spark):
    tables = _tables(spark, {1: (True, 1, 1, 1.0, 1.0)})
    rows = experiment_readout(tables[0].limit(0), *tables[1:], BEFORE, DURING).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, None, None, None, None, None)] * 2
