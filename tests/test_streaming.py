"""Streaming jobs: restart without loss or repeats, and results equal to batch brute force."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from saaslens.plans.staging import stg_events
from saaslens.streaming import events as st
from oracle import rows_of_spark


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "odd", "app_events.parquet"))


def _arrivals(raw, folder, parts):
    """Split the event log by received_at into arrival files part-0 .. part-(n-1)."""
    ordered = raw.withColumn("__r", F.unix_micros("received_at"))
    cuts = [r[0] for r in ordered.selectExpr(f"percentile(__r, array({','.join(str(i / parts) for i in range(1, parts))}))").collect()][0]
    edges = [None, *cuts, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("__r") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("__r") <= edges[i + 1])
        path = os.path.join(folder, f"part-{i}")
        ordered.where(cond).drop("__r").orderBy("received_at").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _log_with(paths_done, folder):
    """An event log folder holding the first files only (the rest arrive later)."""
    os.makedirs(folder, exist_ok=True)
    for p in paths_done:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dst = os.path.join(folder, os.path.basename(p) + "-" + f)
                if not os.path.exists(dst):
                    os.link(os.path.join(p, f), dst)
    return st.EventLog(folder, "*.parquet")


@pytest.fixture(scope="module")
def arrival_files(raw, tmp_path_factory):
    return _arrivals(raw, str(tmp_path_factory.mktemp("arrivals")), 4)


def test_staged_stream_survives_restart(spark, raw, arrival_files, tmp_path):
    log_dir = str(tmp_path / "log")
    where = st.StreamLocations(str(tmp_path / "sink"), str(tmp_path / "cp"))
    st.run_until_caught_up(st.stage_events_stream(spark, _log_with(arrival_files[:2], log_dir), where, max_files_per_trigger=1))
    st.run_until_caught_up(st.stage_events_stream(spark, _log_with(arrival_files, log_dir), where, max_files_per_trigger=1))
    st.run_until_caught_up(st.stage_events_stream(spark, _log_with(arrival_files, log_dir), where))
    got = spark.read.parquet(where.sink)
    assert rows_of_spark(got) == rows_of_spark(stg_events(raw).select(*st.EVENT_COLUMNS))


def test_dedup_stream_delivers_each_event_once(spark, raw, arrival_files, tmp_path):
    log_dir = str(tmp_path / "log")
    where = st.StreamLocations(str(tmp_path / "sink"), str(tmp_path / "cp"))
    st.run_until_caught_up(st.dedup_events_stream(spark, _log_with(arrival_files[:3], log_dir), where, max_files_per_trigger=1))
    st.run_until_caught_up(st.dedup_events_stream(spark, _log_with(arrival_files, log_dir), where, max_files_per_trigger=1))
    got = spark.read.parquet(where.sink).select(*st.EVENT_COLUMNS).toPandas()
    assert got.event_id.is_unique
    pdf = raw.toPandas()
    first = pdf.sort_values("received_at").groupby("event_id").head(1)
    assert len(got) == len(first)
    merged = got.merge(first[["event_id", "received_at"]], on="event_id", suffixes=("", "_want"))
    assert (merged.received_at == merged.received_at_want).all()


def _counted(spark, raw):
    s = stg_events(raw).where(F.col("event_date").isNotNull()).withColumn(
        "recv", F.timestamp_add("MICROSECOND", F.unix_micros("received_at"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    )
    return s.toPandas()


def test_streaming_daily_active_users(spark, raw, arrival_files, tmp_path):
    log_dir = str(tmp_path / "log")
    where = st.StreamLocations(str(tmp_path / "sink"), str(tmp_path / "cp"))
    st.run_until_caught_up(st.daily_active_users_stream(spark, _log_with(arrival_files[:1], log_dir), where, max_files_per_trigger=1))
    st.run_until_caught_up(st.daily_active_users_stream(spark, _log_with(arrival_files, log_dir), where, max_files_per_trigger=1))
    got = st.daily_active_users_result(spark, where.sink).toPandas().set_index("activity_date").active_users
    ev = _counted(spark, raw).dropna(subset=["user_id"])
    day = ev.event_date.dt.normalize()
    ok = ev.recv < day + pd.Timedelta(hours=96)
    want = ev[ok].assign(d=day[ok].dt.date).groupby("d").user_id.nunique()
    assert got.sort_index().to_dict() == want.sort_index().to_dict()


def test_streaming_event_counts(spark, raw, arrival_files, tmp_path):
    log_dir = str(tmp_path / "log")
    where = st.StreamLocations(str(tmp_path / "sink"), str(tmp_path / "cp"))
    st.run_until_caught_up(st.event_counts_stream(spark, _log_with(arrival_files[:2], log_dir), where, max_files_per_trigger=1))
    st.run_until_caught_up(st.event_counts_stream(spark, _log_with(arrival_files, log_dir), where, max_files_per_trigger=1))
    got = st.event_counts_result(spark, where.sink).toPandas()
    ev = _counted(spark, raw)
    start = ev.event_date.dt.floor("h")
    ok = ev.recv < start + pd.Timedelta(hours=3)
    want = ev[ok].assign(w=start[ok]).groupby(["w", "event_name"]).event_id.nunique()
    got_map = {(r.window_start, r.event_name): r.event_count for r in got.itertuples()}
    assert got_map == {(pd.Timestamp(k[0]).to_pydatetime(), k[1]): v for k, v in want.items()}
    assert (got.window_end - got.window_start == pd.Timedelta(hours=1)).all()


def _split_across_time(raw, folder):
    """Four files whose arrival times overlap, as parallel collectors write them."""
    for i in range(4):
        part = raw.where(F.pmod(F.hash("event_id", "received_at"), F.lit(4)) == i)
        part.orderBy("received_at").coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))
    return [os.path.join(folder, f"part-{i}") for i in range(4)]


def test_overlapping_files_lose_no_row(spark, raw, tmp_path):
    log = _log_with(_split_across_time(raw, str(tmp_path / "arrivals")), str(tmp_path / "log"))
    results = []
    for name, per_batch in (("one", None), ("four", 1)):
        where = st.StreamLocations(str(tmp_path / name), str(tmp_path / f"{name}-cp"))
        st.run_until_caught_up(st.event_counts_stream(spark, log, where, max_files_per_trigger=per_batch))
        results.append(rows_of_spark(st.event_counts_result(spark, where.sink)))
        closed = st.closed_windows(spark, where.sink)
        assert closed.groupBy("window_start", "event_name").count().where("count > 1").count() == 0
    assert results[0] == results[1]
    assert st.late_members(spark, where.sink).agg(F.sum("members")).first()[0] > 0


def test_queries_read_a_folder_table(spark, raw, tmp_path):
    from saaslens import queries

    raw.repartition(3).write.parquet(str(tmp_path / "app_events.parquet"))
    assert queries.stg_events_stream(spark, str(tmp_path)).count() == raw.count()
    with pytest.raises(ValueError, match="folder"):
        queries.stg_events_stream(spark, queries.Namespace(database="shop"))
