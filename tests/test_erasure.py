"""Erasure: what goes, what stays, and runs that stop halfway."""

import os

import pytest
from pyspark.sql import functions as F

from saaslens.plans import erasure, jobs
from saaslens.sources.contracts import STAGING_INPUTS
from saaslens.sources.tables import WritesFailed, load_tables, scan_table, write_tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def target(spark, data_dir, scratch_dir):
    raw = load_tables(spark, os.path.join(data_dir, "odd"), STAGING_INPUTS)
    write_tables(raw, f"{scratch_dir}/raw")
    jobs.marts_build(spark, f"{scratch_dir}/raw", f"{scratch_dir}/staged", f"{scratch_dir}/marts")
    return scratch_dir


def test_erasure_after_a_stop_halfway(spark, data_dir, target, monkeypatch):
    source = load_tables(spark, os.path.join(data_dir, "odd"), STAGING_INPUTS)
    asked = lambda: scan_table(spark, f"{target}/raw", "subscriptions").where("user_id % 3 = 0").select("user_id")
    gone = {r.user_id for r in asked().collect()}
    billed = {r.subscription_id for r in source["subscriptions"].collect() if r.user_id in gone}
    assert gone and billed

    replace = erasure.write_tables

    def stops(tables, where, *args):  # subscriptions are replaced, invoices are not
        if where.endswith("/raw"):
            replace({"subscriptions": tables["subscriptions"]}, where)
            raise WritesFailed({"invoices": "made to fail"})
        replace(tables, where, *args)

    monkeypatch.setattr(erasure, "write_tables", stops)
    with pytest.raises(WritesFailed):
        erasure.erase_users(spark, asked(), target)
    monkeypatch.setattr(erasure, "write_tables", replace)

    users = spark.createDataFrame([(u,) for u in [*gone, None]], "user_id long")
    report = {r.table_name: r for r in erasure.erase_users(spark, users, target).collect()}
    assert len(report) == 14
    expected = {n: [r for r in source[n].collect() if r.user_id not in gone] for n in erasure.BY_USER}
    expected["invoices"] = [r for r in source["invoices"].collect() if r.subscription_id not in billed]
    for name, rows in expected.items():
        assert _rows(scan_table(spark, f"{target}/raw", name)) == sorted(map(tuple, rows), key=str)
        assert report[name].rows_left == len(rows)
        assert scan_table(spark, f"{target}/erasure", name).count() == 0
    jobs.marts_build(spark, f"{target}/raw", f"{target}/staged2", f"{target}/marts2")
    for name in erasure.ERASED_MARTS:
        assert _rows(scan_table(spark, f"{target}/marts", name)) == _rows(scan_table(spark, f"{target}/marts2", name))

    again = erasure.erase_users(spark, users, target).collect()
    assert {(r.table_name, r.rows_removed, r.rows_left) for r in again} == {(n, 0, r.rows_left) for n, r in report.items()}


def test_remaining_users_are_reported(spark, target, monkeypatch):
    one = scan_table(spark, f"{target}/marts", "dim_user").select("user_id").limit(1)
    monkeypatch.setattr(jobs, "marts_build", lambda *args: None)  # staged tables and marts stay as they were
    with pytest.raises(erasure.UsersRemain, match="dim_user .*stg_users"):
        erasure.erase_users(spark, one.where(F.lit(True)), target)
