"""Timestamp and date text handling, independent of the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caseflow.functions import timestamps as T

D = dt.date


@pytest.mark.parametrize("text,prefix,at_start", [
    ("2024-03-01 10:00:00", D(2024, 3, 1), D(2024, 3, 1)),
    ("2024-03-01T10:00:00", D(2024, 3, 1), D(2024, 3, 1)),
    ("2024-03-01", D(2024, 3, 1), D(2024, 3, 1)),
    ("2024-03-01x", D(2024, 3, 1), None),
    ("2024-02-30 10:00:00", None, None),
    ("2024-3-01 10:00:00", None, None),
    ("junk", None, None),
    ("", None, None),
    (None, None, None),
])
def test_dates_from_text(spark, text, prefix, at_start):
    row = spark.createDataFrame([(text,)], "t string").select(
        T.date_prefix("t").alias("p"), T.date_at_start("t").alias("s")).collect()[0]
    assert (row["p"], row["s"]) == (prefix, at_start)


@pytest.mark.parametrize("start,end,hours", [
    ("2024-03-01 23:00:00", "2024-03-02 00:59:59", 1),
    ("2024-03-01 10:00:00", "2024-03-01 08:30:00", -1),
    ("2024-03-01 10:00:00", "2024-03-01T15:00:00.0", 5),
    ("2024-03-01 10:00:00.5", "2024-03-01 11:00:00.4", 0),
    ("2024-03-08 14:36:23", "2024-03-10 02:45:20", 36),
    ("2024-03-01 10:00:00", "junk", None),
    ("2024-03-01 10:00:00", None, None),
    ("2024-03-01 10:00:00", "2024-03-01 10:00:00\n", None),
])
@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_hours_between_ignore_the_session_zone(spark, start, end, hours, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = spark.createDataFrame([(start, end)], "a string, b string").select(
            T.hours_between("a", "b").alias("h")).collect()[0]["h"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == hours


def test_exact_timestamps(spark):
    vals = ["2024-03-01 10:00:00", "2024-03-01T10:00:00", "2024-03-01 10:00:00.0", "2024-03-01 24:00:00", None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "t string").select(
        T.is_exact_timestamp("t")).collect()]
    assert got == [True, False, False, False, False]


def test_epoch_micros_read_as_utc(spark):
    row = spark.createDataFrame([("1970-01-02 00:00:01.25",)], "t string").select(
        T.epoch_micros_utc(T.parse_timestamp(F.col("t"))).alias("e")).collect()[0]
    assert row["e"] == 86_401_250_000


def test_hours_between_parses_each_time_once(spark):
    df = spark.createDataFrame([("2024-03-02 08:00:00", "2024-03-01 06:30:00.5"), ("1969-12-31T23:00:00", "1970-01-01 02:59:59")], "a string, b string")
    hours = df.select(T.hours_between("a", "b").alias("h"))
    assert [r["h"] for r in hours.collect()] == [-25, 3]
    assert hours._jdf.queryExecution().analyzed().toString().count("regexp_replace") == 2
