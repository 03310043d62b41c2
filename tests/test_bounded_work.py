"""How often jobs read their input, and how many rows they hand to one task."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from saaslens.functions import parse_timestamp
from saaslens.operators.calendar import Period
from saaslens.operators.partitions import partitions_for
from saaslens.plans import activity, history, jobs, marts, quality
from saaslens.sources.csv import multiset_mismatch
from saaslens.streaming import events as streams


@pytest.fixture
def plan_of(capsys):
    def plan(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return plan


@pytest.fixture
def raw_events(spark):
    return spark.range(40).selectExpr(
        "id AS event_id",
        "id % 4 AS user_id",
        "concat('2025-01-0', 1 + id % 4, ' 10:00:00') AS event_date",
        "concat('open ', id % 4) AS event_name",
        "timestamp_seconds(1735725600 + id) AS received_at",
    )


def test_partitions_grow_with_the_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    assert partitions_for(spark.range(0)) == cores
    assert partitions_for(spark.range(1000), most=10) == max(cores, 100)
    assert partitions_for(spark.range(1001), most=10) == max(cores, 101)


def test_activity_deals_events_out_once(raw_events, plan_of):
    staged = raw_events.withColumn("event_date", parse_timestamp("event_date"))
    fact = marts.fact_activity(staged)
    assert plan_of(fact).count("Exchange hashpartitioning") == 1
    assert sorted(r.event_count for r in fact.collect()) == [10] * 4


def test_visits_are_dealt_in_a_set_number_of_partitions(raw_events, plan_of):
    visits = history.app_visits(raw_events)
    plan = plan_of(visits)
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_NUM") == 3
    assert sorted(r.event_count for r in visits.collect()) == [10] * 4


def test_references_read_each_table_once(spark, plan_of):
    child = spark.range(6).select(F.when(F.col("id") > 0, F.col("id")).alias("k"))
    parent = spark.range(1, 4).unionAll(spark.range(3, 4))
    counts = quality.reference_counts(child, "k", parent, "id")
    assert plan_of(counts).count("Range (") == 3
    assert counts.first().asDict() == {"child_rows": 6, "null_keys": 1, "orphan_rows": 2, "duplicate_parent_keys": 1}


def test_keys_of_references_are_dealt_out_before_they_are_counted(spark, plan_of):
    child = spark.range(0, 40, 1, 4).selectExpr("CASE WHEN id < 20 THEN 1 ELSE nullif(id % 4, 0) END AS k")
    parent = spark.range(1, 3).unionAll(spark.range(2, 3))
    counts = quality.reference_counts(child, "k", parent, "id")
    plan = plan_of(counts)
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_NUM") == 2
    assert counts.first().asDict() == {"child_rows": 40, "null_keys": 5, "orphan_rows": 5, "duplicate_parent_keys": 1}


def test_repeated_keys_are_listed_without_a_join(spark, raw_events, plan_of):
    tables = {
        "users": spark.createDataFrame([(1, "2025-01-01", 1), (1, "2025-01-01", 2), (None, "2025-01-01", 3), (None, "2025-01-01", 4)], "user_id bigint, signup_date string, _seq bigint"),
        "sessions": spark.createDataFrame([], "session_id bigint, user_id bigint, session_date string, _seq bigint"),
        "subscriptions": spark.createDataFrame([], "subscription_id bigint, start_date string, end_date string"),
        "invoices": spark.createDataFrame([], "invoice_id bigint, period_start string, period_end string, invoice_date string, amount string"),
        "app_events": raw_events,
    }
    failing = quality.raw_failing_rows(tables, keys=())
    assert "Join" not in plan_of(failing)
    assert sorted((r.row_id, r.raw_value) for r in failing.where("check = 'repeated_key'").collect()) == [(1, "1"), (2, "1")]


def test_dangling_keys_are_found_without_sorting_rows(spark, raw_events, plan_of):
    users = spark.createDataFrame([(1, "2025-01-01", 1), (1, "2025-01-01", 2), (2, "2025-01-01", 3), (None, "2025-01-01", 4)], "user_id bigint, signup_date string, _seq bigint")
    events = raw_events.withColumn("user_id", F.when(F.col("user_id") > 0, F.col("user_id")))
    none = events.limit(0)
    tables = {
        "users": users,
        "sessions": none.selectExpr("event_id AS session_id", "event_date AS session_date", "event_id AS _seq"),
        "subscriptions": none.selectExpr("event_id AS subscription_id", "event_date AS start_date"),
        "invoices": none.selectExpr("event_id AS invoice_id", "event_date AS invoice_date", "'1' AS amount"),
        "app_events": events,
    }
    failing = quality.raw_failing_rows(tables, keys=[quality.ForeignKey("app_events", "user_id", "users", "user_id")])
    dangling = failing.where("check = 'orphan'")
    plan = plan_of(dangling)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted((r.row_id, r.raw_value) for r in dangling.collect()) == [(i, "3") for i in range(3, 40, 4)]


def test_repeated_keys_are_counted_after_dealing_them_out(raw_events, plan_of):
    none = raw_events.limit(0)
    tables = {
        "users": none.selectExpr("user_id", "event_date AS signup_date"),
        "sessions": none.selectExpr("event_id AS session_id", "event_date AS session_date"),
        "subscriptions": none.selectExpr("event_id AS subscription_id", "event_date AS start_date"),
        "invoices": none.selectExpr("event_id AS invoice_id", "event_date AS invoice_date", "'1' AS amount"),
        "app_events": raw_events.unionAll(raw_events.limit(3)),
    }
    report = quality.raw_validation_report(tables, keys=())
    assert "REPARTITION_BY_NUM" in plan_of(report)
    repeated = {r.table_name: r.violations for r in report.where("check = 'repeated_key'").collect()}
    assert repeated == {"users": 0, "sessions": 0, "subscriptions": 0, "invoices": 0, "app_events": 3}


def test_multisets_are_compared_in_one_pass(spark, plan_of):
    left = spark.range(5).selectExpr("nullif(id, 0) AS a").unionAll(spark.range(1, 2))
    right = spark.range(1, 7).selectExpr("id AS a")
    mismatch = multiset_mismatch(left, right)
    assert plan_of(mismatch).count("Range (") == 3
    assert mismatch.first()[0] == 4  # NULL and a second 1 on the left, 5 and 6 on the right


def test_counting_streams_read_a_batch_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(name):
        read.add(1)
        return name

    batch = spark.range(20).select(
        F.to_date(F.lit("2025-01-01")).alias("activity_date"),
        seen(F.col("id").cast("string")).alias("user_id"),
        F.expr("timestamp_ntz'2025-01-05 00:00:00'").alias("deadline"),
        F.expr("timestamp_ntz'2025-01-01 12:00:00'").alias("received_utc"),
    )
    streams._count_windows(str(tmp_path / "sink"), ["activity_date"], "user_id")(batch, 0)
    assert read.value == 20
    assert streams.daily_active_users_result(spark, str(tmp_path / "sink")).first().active_users == 20


def test_marts_do_not_wait_for_the_staging_audit(spark, tmp_path, monkeypatch, sf001):
    monkeypatch.setattr(jobs.staging, "staging_audit", lambda raw, written: None)
    counts = jobs.marts_build(spark, sf001, str(tmp_path / "staged"), str(tmp_path / "marts"))
    assert {r.table_name for r in counts.collect()} == {"dim_user", "dim_plan", "dim_date", "fact_subscription", "fact_invoice", "fact_activity"}


@pytest.mark.parametrize("end", ["\n", "\u0085", "\u2028", "\u00a0"])
def test_plain_dates_with_blanks_still_parse(spark, end):
    got = spark.createDataFrame([("2025-01-02" + end,)], "v string").select(parse_timestamp("v").cast("string")).first()[0]
    assert got == "2025-01-02 00:00:00"


def test_user_days_are_dealt_out_once(raw_events, plan_of):
    days = marts.user_days(raw_events.withColumn("event_date", parse_timestamp("event_date")))
    plan = plan_of(days)
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_NUM") == 1
    assert sorted((r.user_id, r.activity_date.day) for r in days.collect()) == [(i, i + 1) for i in range(4)]


def test_rolling_counts_order_the_days_of_a_user_once(spark, plan_of):
    period = Period(date(2025, 1, 1), date(2025, 2, 28))
    days = spark.sql("SELECT id % 3 AS user_id, date_add(DATE'2024-12-01', CAST(id * id % 97 AS INT)) AS activity_date FROM range(90)").distinct()
    rolling = activity.rolling_active_users(days, period, partitions=7)
    plan = plan_of(rolling)
    assert plan.count("Window [lead(") == 1 and "REPARTITION_BY_NUM" in plan
    active = {(r.user_id, r.activity_date) for r in days.collect()}
    trailing = lambda day, width: len({u for u, d in active if day - timedelta(days=width) < d <= day})
    got = rolling.collect()
    assert len(got) == 59
    assert all((r.dau, r.wau_7d, r.mau_30d) == tuple(trailing(r.activity_date, w) for w in (1, 7, 30)) for r in got)


def test_keys_of_stored_marts_are_dealt_out_before_they_are_counted(spark, plan_of):
    repeated = jobs.repeated_keys(jobs.stored_keys(spark.range(6).selectExpr("id % 5 AS k", "id"), ["k"]), ["k"])
    assert "REPARTITION_BY_NUM" in plan_of(repeated)
    assert repeated.first().repeated == 1
