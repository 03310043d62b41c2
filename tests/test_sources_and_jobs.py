"""Sources, sinks and the write jobs: combined errors, replace semantics, lossless CSV."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saaslens.plans import jobs
from saaslens.plans.incremental import merge_user_batch, staged_users
from saaslens.sources.contracts import RAW_TABLES, STAGING_INPUTS, ContractViolation, check_contracts
from saaslens.sources.csv import ingest_csv_tables, multiset_mismatch, read_csv, write_csv
from saaslens.sources.tables import TablesUnavailable, WritesFailed, load_tables, scan_table, write_table, write_tables
from oracle import rows_of_spark


def test_load_tables_names_every_missing_table(spark, sf001, scratch_dir):
    with pytest.raises(TablesUnavailable) as err:
        load_tables(spark, scratch_dir, ["users", "sessions"])
    assert set(err.value.failures) == {"users", "sessions"}
    assert "users" in str(err.value) and "sessions" in str(err.value)
    assert set(load_tables(spark, sf001, STAGING_INPUTS)) == set(STAGING_INPUTS)


def test_contract_check_names_all_problems(spark, sf001):
    tables = load_tables(spark, sf001, STAGING_INPUTS)
    tables["users"] = tables["users"].drop("signup_date")
    tables["invoices"] = tables["invoices"].drop("amount").drop("is_paid")
    del tables["plans"]
    with pytest.raises(ContractViolation) as err:
        check_contracts(tables)
    text = str(err.value)
    for part in ("users.signup_date", "invoices.amount", "invoices.is_paid", "missing table plans"):
        assert part in text


def test_write_table_replaces_contents_and_schema(spark, sf001, scratch_dir):
    users = scan_table(spark, sf001, "users")
    write_table(spark.range(5).withColumn("other", F.lit("x")), scratch_dir, "users_copy")
    write_table(users, scratch_dir, "users_copy")
    back = scan_table(spark, scratch_dir, "users_copy")
    assert back.schema == users.schema
    assert rows_of_spark(back) == rows_of_spark(users)
    write_table(users, scratch_dir, "users_copy")
    assert scan_table(spark, scratch_dir, "users_copy").count() == users.count()


def test_write_tables_reports_every_failure(spark, scratch_dir):
    good = spark.range(2)
    bad = spark.range(2).select(F.col("id").alias("a"), F.col("id").alias("a"))  # duplicate column names
    with pytest.raises(WritesFailed) as err:
        write_tables({"bad_one": bad, "fine": good, "bad_two": bad}, scratch_dir)
    assert set(err.value.failures) == {"bad_one", "bad_two"}
    assert scan_table(spark, scratch_dir, "fine").count() == 2


def test_csv_round_trip_keeps_odd_values(spark, scratch_dir):
    # made-up rows for the test: blanks, tabs, line breaks, quotes, Cyrillic, NULL vs ''
    rows = [
        (1, "  padded ", "x", 1),
        (2, "", "\ttab\t", 2),
        (3, None, "line\nbreak\r\nend", 3),
        (4, 'quo"te, comma', "Нижний　", 4),
        (5, "\\N", "", 5),
        (5, "\\N", "", 5),
        (None, "x" * 700, None, 6),
    ]
    df = spark.createDataFrame(rows, RAW_TABLES["users"].schema)
    write_csv(df, scratch_dir, "users")
    back = read_csv(spark, scratch_dir, "users", RAW_TABLES["users"].schema)
    assert multiset_mismatch(back, df).first()[0] == 0
    landed = ingest_csv_tables(spark, scratch_dir, os.path.join(scratch_dir, "landed"), ["users"])
    assert multiset_mismatch(landed["users"], df).first()[0] == 0


def test_csv_timestamps_and_decimals(spark, scratch_dir):
    ts = dt.datetime(2025, 1, 2, 3, 4, 5, 678901)
    ev = spark.createDataFrame([(1, None, " 2025-01-01 ", None, ts)], RAW_TABLES["app_events"].schema)
    plans = spark.createDataFrame([(1, "Basic", Decimal("9.00")), (None, "", None)], RAW_TABLES["plans"].schema)
    for name, df in (("app_events", ev), ("plans", plans)):
        write_csv(df, scratch_dir, name)
        assert multiset_mismatch(read_csv(spark, scratch_dir, name, RAW_TABLES[name].schema), df).first()[0] == 0


def test_incremental_users_any_split(spark, data_dir, scratch_dir):
    odd = os.path.join(data_dir, "odd")
    users = scan_table(spark, odd, "users")
    from saaslens.plans.staging import stg_users

    want = rows_of_spark(stg_users(users))
    seqs = sorted(r[0] for r in users.select("_seq").collect())
    for cut in (seqs[len(seqs) // 5], seqs[len(seqs) // 2]):
        store = os.path.join(scratch_dir, f"store-{cut}")
        early = users.where(F.col("_seq") <= cut)
        late = users.where(F.col("_seq") > cut)
        merge_user_batch(spark, store, late)  # later rows may arrive first
        merge_user_batch(spark, store, early)
        merge_user_batch(spark, store, early)  # a re-run batch changes nothing
        assert rows_of_spark(staged_users(spark, store)) == want


def test_staging_is_idempotent_and_marts_have_unique_grains(spark, sf001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    first = {(r.table_name, r.metric): r.value_count for r in jobs.staging_run(spark, sf001, staged).collect()}
    second = {(r.table_name, r.metric): r.value_count for r in jobs.staging_run(spark, sf001, staged).collect()}
    assert first == second and len(first) == 14
    plans = scan_table(spark, sf001, "plans")
    counts = {r.table_name: r.row_count for r in jobs.build_marts(spark, staged, plans, os.path.join(scratch_dir, "marts")).collect()}
    assert counts["dim_date"] == 365 and counts["dim_plan"] == 3
    marts = os.path.join(scratch_dir, "marts")
    assert any(p.startswith("invoice_month=") for p in os.listdir(os.path.join(marts, "fact_invoice.parquet")))
    assert any(p.startswith("activity_month=") for p in os.listdir(os.path.join(marts, "fact_activity.parquet")))


def test_metrics_from_written_star_schema_match_raw(spark, sf001, scratch_dir):
    from saaslens import queries as q
    from saaslens.plans import revenue
    from saaslens.plans.model import Warehouse

    staged = os.path.join(scratch_dir, "staged")
    marts = os.path.join(scratch_dir, "marts")
    jobs.staging_run(spark, sf001, staged).collect()
    jobs.build_marts(spark, staged, scan_table(spark, sf001, "plans"), marts).collect()
    wh = Warehouse.from_written(spark, sf001, staged, marts)
    assert rows_of_spark(revenue.mrr_monthly(wh.fact_invoice, wh.period)) == rows_of_spark(q.mrr_monthly(spark, sf001))
    from saaslens.plans import acquisition

    got = acquisition.conversion_by_channel(wh.dim_user, wh.payers)
    assert rows_of_spark(got) == rows_of_spark(q.conversion_by_channel(spark, sf001))
    from saaslens.plans import activity

    for metric, job in ((activity.monthly_active_users, q.monthly_active_users), (activity.rolling_active_users, q.rolling_active_users)):
        got = metric(wh.user_days, wh.period)
        assert rows_of_spark(got) == rows_of_spark(job(spark, sf001))
        assert "PartitionFilters: [isnotnull(activity_month" in got._jdf.queryExecution().toString()


def test_one_error_names_tables_and_columns(spark, data_dir, tmp_path):
    import os

    from saaslens.plans.jobs import staging_run

    for name in ("users", "sessions", "subscriptions", "invoices", "app_events"):
        df = spark.read.parquet(os.path.join(data_dir, "odd", f"{name}.parquet"))
        df.drop("signup_date").write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(TablesUnavailable) as err:
        staging_run(spark, str(tmp_path), str(tmp_path / "out"))
    assert "plans" in str(err.value) and "users.signup_date" in str(err.value)


def test_partitioned_replace_under_dynamic_overwrite(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_table(spark.range(6).withColumn("p", F.col("id") % 3), str(tmp_path), "t", ["p"])
        write_table(spark.range(2).withColumn("p", F.lit(0)), str(tmp_path), "t", ["p"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert scan_table(spark, str(tmp_path), "t").count() == 2


def test_reordered_csv_header_fails(spark, tmp_path):
    from saaslens.sources.csv import read_csv

    (tmp_path / "users.csv").write_text("user_id,region,signup_date,_seq\n1,North,2025-01-01,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path), "users", RAW_TABLES["users"].schema).collect()


def test_unreadable_snapshots_are_not_an_empty_store(spark, tmp_path):
    (tmp_path / "published").mkdir()
    (tmp_path / "published" / "part-0.parquet").write_text("damaged on purpose for this test")
    batch = spark.createDataFrame([(1, "2025-01-01", "North", 1)], "user_id long, signup_date string, region string, _seq long")
    with pytest.raises(Exception, match="(?i)parquet|footer|infer"):
        merge_user_batch(spark, str(tmp_path), batch)


def test_audits_of_null_keys_and_empty_tables(spark):
    from saaslens.operators.profiling import duplicate_count
    from saaslens.plans.lifecycle import invoice_period_audit

    rows = [(i, None, f"2025-0{m}-01", f"2025-0{m}-20", 5) for i, m in enumerate((1, 1, 4))]
    facts = spark.createDataFrame(rows, "invoice_id long, subscription_id long, period_start string, period_end string, amount int")
    facts = facts.withColumns({c: F.to_date(c) for c in ("period_start", "period_end")})
    assert [tuple(r) for r in invoice_period_audit(facts).collect()] == [(None, 3, 0, 1, 1)]
    empty = duplicate_count({"t": spark.range(0)}, {"t": "id"}).first()
    assert empty.duplicate_rows == 0
