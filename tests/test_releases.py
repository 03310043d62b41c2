"""Releases and the refreshed activity mart: what readers see after repeats and failures."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from saaslens import queries as q
from saaslens.plans import release, reporting
from saaslens.plans.activity_refresh import ActivityMart
from saaslens.sources.tables import TablesUnavailable, scan_table
from saaslens.sources.versions import ChangedMeanwhile, VersionStore


def test_release_and_refusal(spark, data_dir, scratch_dir, monkeypatch):
    source, store = os.path.join(data_dir, "odd"), f"{scratch_dir}/releases"
    assert release.current_release(spark, store) is None
    rows = {r.table_name: r.row_count for r in release.release_run(spark, source, store).collect()}
    assert set(rows) == set(release.REPORTED)
    assert rows["fact_activity"] == q.fact_activity(spark, source).count()
    first = release.current_release(spark, store)
    assert first.table("dim_date").count() == 365 and first.table("relationships").count() == 5
    assert first.warehouse(source).stg_users.count() == q.stg_users(spark, source).count()

    passing = reporting.kpi_consistency_checks

    def failing(*args):  # two checks are made to fail, so that both must be named
        found = passing(*args)
        fails = F.col("check_name").isin("mart_grain", "dau_match")
        return found.select("check_name", F.when(fails, 3).otherwise(F.col("violations")).alias("violations"), (~fails).alias("passed"))

    monkeypatch.setattr(reporting, "kpi_consistency_checks", failing)
    with pytest.raises(release.ReleaseRefused, match="dau_match .*mart_grain"):
        release.release_run(spark, source, store)
    with pytest.raises(TablesUnavailable):
        release.release_run(spark, f"{scratch_dir}/nothing", store)
    assert release.current_release(spark, store) == first

    monkeypatch.setattr(reporting, "kpi_consistency_checks", passing)
    again = {r.table_name: r.row_count for r in release.release_run(spark, source, store).collect()}
    second = release.current_release(spark, store)
    assert again == rows and second.folder != first.folder
    assert first.table("fact_invoice").count() == rows["fact_invoice"]  # still there for readers who opened it


def test_overtaken_version(spark, scratch_dir):
    store = VersionStore(spark, f"{scratch_dir}/versions")
    slow, fast = store.draft(), store.draft()
    store.publish(fast)
    with pytest.raises(ChangedMeanwhile):
        store.publish(slow)
    assert store.current() == fast


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("deliveries", [1, 4])
def test_any_split_gives_the_activity_fact(spark, data_dir, scratch_dir, deliveries):
    source = os.path.join(data_dir, "odd")
    events = scan_table(spark, source, "app_events")
    mart = ActivityMart(spark, f"{scratch_dir}/activity")
    assert mart.table().count() == 0
    for i in range(deliveries):
        mart.merge(events.where(F.pmod(F.xxhash64("event_id", "received_at"), F.lit(deliveries)) == i))
    assert _rows(mart.table()) == _rows(q.fact_activity(spark, source))
    before = mart.versions.current()
    assert mart.merge(events) == [] and mart.versions.current() == before


def _event(event_id, day, user=1, name="app_open"):
    return event_id, user, day, name, dt.datetime(2025, 9, 1)


def test_late_repeated_and_failed_deliveries(spark, scratch_dir, monkeypatch):
    schema = "event_id bigint, user_id bigint, event_date string, event_name string, received_at timestamp"
    deliver = lambda *rows: spark.createDataFrame(list(rows), schema)
    mart = ActivityMart(spark, f"{scratch_dir}/activity")
    mart.merge(deliver(_event(1, "2025-03-05"), _event(2, "2025-04-01"), _event(3, "junk"), _event(4, "2025-04-02", None)))
    april = mart._layout()[dt.date(2025, 4, 1)]
    # Event 1 is sent again, event 5 is late, and event 2 comes back on another day.
    second = deliver(_event(1, "2025-03-05 10:00:00"), _event(5, "05.03.2025"), _event(2, "2025-03-06"))
    with monkeypatch.context() as broken:
        broken.setattr(VersionStore, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            mart.merge(second)
    assert mart.table().count() == 2
    assert mart.merge(second) == [dt.date(2025, 3, 1)]
    assert mart._layout()[dt.date(2025, 4, 1)] == april  # the month without new events stays in its files
    assert _rows(mart.table()) == [
        (1, dt.date(2025, 3, 5), "APP_OPEN", 2), (1, dt.date(2025, 3, 6), "APP_OPEN", 1), (1, dt.date(2025, 4, 1), "APP_OPEN", 1)
    ]


def test_key_folders_are_joined(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("saaslens.plans.activity_refresh.MOST_KEY_FOLDERS", 2)
    schema = "event_id bigint, user_id bigint, event_date string, event_name string, received_at timestamp"
    mart = ActivityMart(spark, f"{scratch_dir}/activity")
    for i in (1, 2, 3, 4, 2, 3):
        mart.merge(spark.createDataFrame([_event(i, "2025-03-05")], schema))
    assert mart.table().first()["event_count"] == 4
    assert len(mart._layout()[dt.date(2025, 3, 1)][1]) == 2
