"""Profiling and quality reports against pandas computations over the raw tables."""

import datetime as dt
import math
import os
import re

import pandas as pd
import pytest

from saaslens import queries as q
from saaslens.operators import profiling
from saaslens.plans.quality import FOREIGN_KEYS

NAMES = ("users", "sessions", "plans", "subscriptions", "invoices", "app_events")


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def raw(spark, odd):
    return {n: spark.read.parquet(os.path.join(odd, f"{n}.parquet")).toPandas() for n in NAMES}


def test_table_shape_and_nulls(spark, odd, raw):
    shape = {r.table_name: (r.row_count, r.column_count) for r in q.table_shape(spark, odd).collect()}
    assert shape == {n: (len(df), len(df.columns)) for n, df in raw.items()}
    nulls = {(r.table_name, r.column_name): (r.null_count, r.null_pct) for r in q.null_profile(spark, odd).collect()}
    want = {}
    for n, df in raw.items():
        for c in df.columns:
            k = int(df[c].isna().sum())
            if k:
                tenths = (2000 * k + len(df)) // (2 * len(df))
                want[(n, c)] = (k, tenths / 10)
    assert nulls == want


def test_value_types_distinct_negative(spark, odd, raw):
    classes = {r.value_class: r.value_count for r in q.value_type_profile(spark, odd).collect()}
    assert set(classes) == {"null", "integer", "decimal", "text"}
    assert sum(classes.values()) == len(raw["invoices"])
    assert classes["null"] == raw["invoices"].amount.isna().sum()
    statuses = [r.status for r in q.distinct_statuses(spark, odd).collect()]
    want = raw["subscriptions"].status.drop_duplicates().tolist()
    assert sorted(statuses, key=str) == sorted([None if pd.isna(s) else s for s in want], key=str)
    neg = q.negative_amounts(spark, odd).first()[0]
    assert neg == sum(1 for v in raw["invoices"].amount.dropna() if v.strip().startswith("-") and _num(v) and _num(v) < 0)


def _num(text):
    try:
        v = float(text.strip())
    except ValueError:
        return None
    return v if math.isfinite(v) and not text.strip().lower().endswith(("nan", "inf", "infinity")) else None


AMOUNT = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _is_date(text):
    for form in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M:%S%z", "%Y-%m-%d %H:%M:%S%z", "%d.%m.%Y", "%Y/%m/%d"):
        try:
            dt.datetime.strptime(text.strip(), form)
            return True
        except ValueError:
            pass
    return False


def test_preview_and_date_audit(spark, odd, raw):
    ev = raw["app_events"].sort_values(["received_at", "event_id"])
    got = q.preview_events(spark, odd).toPandas()
    assert list(got.event_id) == list(ev.event_id.head(5))
    audit = q.date_column_audit(spark, odd).toPandas()
    assert len(audit) == 24
    first_users = raw["users"].sort_values("_seq").signup_date.head(3).tolist()
    mine = audit[(audit.table_name == "users")].sort_values("position").raw_value.tolist()
    assert mine == first_users
    assert set(audit.data_type) == {"string"}


def test_duplicate_count(spark, odd, raw):
    got = {r.table_name: r.duplicate_rows for r in q.duplicate_count(spark, odd).collect()}
    keys = {"users": "user_id", "sessions": "session_id", "subscriptions": "subscription_id", "invoices": "invoice_id", "app_events": "event_id"}
    for t, k in keys.items():
        df = raw[t]
        distinct = df[k].nunique(dropna=True) + int(df[k].isna().any())
        assert got[t] == len(df) - distinct


def test_check_relationships(spark, odd, raw):
    got = {(r.child_table, r.child_column): r for r in q.check_relationships(spark, odd).collect()}
    assert len(got) == len(FOREIGN_KEYS)
    for fk in FOREIGN_KEYS:
        child, parent = raw[fk.child_table], raw[fk.parent_table]
        keys = child[fk.child_column]
        parents = set(parent[fk.parent_column].dropna())
        row = got[(fk.child_table, fk.child_column)]
        assert row.child_rows == len(child)
        assert row.null_keys == keys.isna().sum()
        assert row.orphan_rows == sum(1 for k in keys.dropna() if k not in parents)
        counts = parent[fk.parent_column].dropna().value_counts()
        assert row.duplicate_parent_keys == int((counts > 1).sum())


def test_validation_and_profile_reports(spark, odd, raw):
    report = {(r.table_name, r.column_name, r.check): r.violations for r in q.raw_validation_report(spark, odd).collect()}
    assert report[("users", "user_id", "null_key")] == raw["users"].user_id.isna().sum()
    ids = raw["invoices"].invoice_id
    assert report[("invoices", "invoice_id", "repeated_key")] == ids.notna().sum() - ids.nunique()
    for (table, column, check), found in report.items():
        if check == "bad_date":
            assert found == sum(not _is_date(v) for v in raw[table][column].dropna())
    amounts = raw["invoices"].amount.dropna()
    assert report[("invoices", "amount", "bad_amount")] == sum(not AMOUNT.fullmatch(v.strip()) for v in amounts)
    rel = {(r.child_table, r.child_column): r.orphan_rows for r in q.check_relationships(spark, odd).collect()}
    for (t, c), v in rel.items():
        assert report[(t, c, "orphan")] == v
    assert all(v >= 0 for v in report.values())
    profile = q.raw_profile_report(spark, odd).toPandas()
    assert set(profile.metric) >= {"rows", "columns", "nulls", "type_null", "type_text", "status_value", "negative"}
    status_rows = profile[profile.metric == "status_value"]
    assert len(status_rows) == raw["subscriptions"].status.nunique(dropna=False)
    assert "NULL" in set(status_rows.column_name)


def test_schema_profile(spark, odd):
    prof = q.schema_profile(spark, odd).toPandas()
    staged = prof[(prof.stage == "staged") & (prof.table_name == "invoices")].sort_values("position")
    assert list(staged.data_type) == ["bigint", "bigint", "timestamp_ntz", "timestamp_ntz", "timestamp_ntz", "decimal(18,2)", "boolean"]
    raw_events = prof[(prof.stage == "raw") & (prof.table_name == "app_events")].sort_values("position")
    assert list(raw_events.column_name) == ["event_id", "user_id", "event_date", "event_name", "received_at"]
    assert list(raw_events.data_type) == ["bigint", "bigint", "string", "string", "timestamp"]


def test_null_profile_of_an_empty_table(spark):
    rows = profiling.null_profile({"t": spark.createDataFrame([], "a int, b string")}, only_missing=False).collect()
    assert sorted(tuple(r) for r in rows) == [("t", "a", 0, None), ("t", "b", 0, None)]
