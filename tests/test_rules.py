"""The date, amount and label rules on hand-built values, odd ones included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saaslens.functions import amount_text_class, normalize_label, parse_amount, parse_timestamp

T = dt.datetime

# Raw values below are made up for the test: each spelling the exports use,
# plus impossible days, junk and padding.

DATE_CASES = [
    ("2025-01-06", T(2025, 1, 6)),
    ("  2025-01-06\t", T(2025, 1, 6)),
    ("2025-01-07 10:00:00", T(2025, 1, 7, 10)),
    ("2025-01-07T10:00:00", T(2025, 1, 7, 10)),
    ("2025-01-07T10:00:00+03:00", T(2025, 1, 7, 7)),
    ("2025-01-01T01:30:00+03:00", T(2024, 12, 31, 22, 30)),
    ("2025-01-07 23:00:00-02:30", T(2025, 1, 8, 1, 30)),
    ("05.01.2025", T(2025, 1, 5)),
    ("2025/01/06", T(2025, 1, 6)),
    ("9999-12-31", T(9999, 12, 31)),
    ("2024-02-29", T(2024, 2, 29)),
    ("2025-02-30", None),
    ("2024-11-31", None),
    ("0000-00-00", None),
    ("2025-01-07 24:00:00", None),
    ("2025-01-07 10:60:00", None),
    ("2025-01-07 10:00:60", None),
    ("2025-01-07 10:00", None),
    ("2025-01-06+03:00", None),
    ("31.02.2025", None),
    ("2025", None),
    ("", None),
    ("junk", None),
    ("n/a", None),
    (None, None),
    (" 2025-03-01　", T(2025, 3, 1)),
]


def test_date_rule(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(DATE_CASES)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", parse_timestamp("v").alias("t")).collect()}
    for i, (raw, want) in enumerate(DATE_CASES):
        assert got[i] == want, raw
    assert dict(df.select(parse_timestamp("v")).dtypes)  # type is timestamp_ntz
    assert df.select(parse_timestamp("v").alias("t")).dtypes[0][1] == "timestamp_ntz"


def test_date_rule_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2025-01-07T10:00:00+03:00",)], "v string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(parse_timestamp("v")).first()[0] == T(2025, 1, 7, 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


AMOUNT_CASES = [
    ("24.00", Decimal("24.00"), "decimal"),
    ("24", Decimal("24.00"), "integer"),
    (" 24.00 ", Decimal("24.00"), "decimal"),
    (" 7 ", Decimal("7.00"), "integer"),
    ("-5", Decimal("-5.00"), "integer"),
    ("+5", Decimal("5.00"), "integer"),
    ("2.4e1", Decimal("24.00"), "decimal"),
    ("1E3", Decimal("1000.00"), "decimal"),
    ("1.005", Decimal("1.01"), "decimal"),
    ("-1.005", Decimal("-1.01"), "decimal"),
    (".5", Decimal("0.50"), "decimal"),
    ("1.", Decimal("1.00"), "decimal"),
    ("$24", None, "text"),
    ("24,00", None, "text"),
    ("1,5", None, "text"),
    ("10d", None, "text"),
    ("NaN", None, "text"),
    ("inf", None, "text"),
    ("n/a", None, "text"),
    ("", None, "text"),
    ("1e20", None, "decimal_overflow"),
    ("99999999999999999999", None, "integer"),
    (None, None, "null"),
]


def test_amount_rule_and_classes(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(AMOUNT_CASES)], "i int, v string")
    rows = df.select("i", parse_amount("v").alias("a"), amount_text_class("v").alias("c")).collect()
    got = {r.i: (r.a, r.c) for r in rows}
    for i, (raw, want, cls) in enumerate(AMOUNT_CASES):
        assert got[i][0] == want, raw
        expected_class = "text" if cls == "decimal_overflow" else cls
        assert got[i][1] == expected_class, raw


LABEL_CASES = [
    (None, "UNKNOWN"),
    (" active ", "ACTIVE"),
    ("Active", "ACTIVE"),
    ("churned\t", "CHURNED"),
    ("\nCHURNED", "CHURNED"),
    ("  ", ""),
    ("", ""),
    ("активен", "АКТИВЕН"),
    ("straße", "STRASSE"),
    ("\x1cfeature_a\x1f", "FEATURE_A"),
    ("feature a", "FEATURE A"),
    (" app_open ", "APP_OPEN"),
]


def test_label_rule(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LABEL_CASES)], "i int, v string")
    got = {r.i: r.l for r in df.select("i", normalize_label("v").alias("l")).collect()}
    for i, (raw, want) in enumerate(LABEL_CASES):
        assert got[i] == want, raw


def test_label_rule_is_idempotent(spark):
    df = spark.createDataFrame([(v,) for v, _ in LABEL_CASES], "v string")
    once = df.select(normalize_label("v").alias("v"))
    twice = once.select(normalize_label("v").alias("v"))
    assert sorted(r.v for r in once.collect()) == sorted(r.v for r in twice.collect())


@pytest.mark.parametrize("text", ["2025-01-06", "06.01.2025", "2025/01/06"])
def test_formats_agree(spark, text):
    got = spark.createDataFrame([(text,)], "v string").select(F.to_date(parse_timestamp("v"))).first()[0]
    assert got == dt.date(2025, 1, 6)
