"""Triage reports on hand-worked rows."""

import datetime as dt

from pyspark.sql import functions as F

from caseflow.plans import triage
from tests.rows import cases, small_dims, surveys


def tables(spark, folder, events, answers=()):
    frames = {**small_dims(spark), "case_history": cases(spark, events), "survey_history": surveys(spark, answers or [("S", "none", None, 1, "Y")])}
    for name in ("case_history", "survey_history", "dim_category", "dim_priority"):
        frames[name].write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_backlog_and_curve(spark, scratch):
    other = {"category": "CAT9"}  # has no label
    base = tables(spark, scratch, [
        ("C1", "Open", "2025-12-31 00:00:00", None),  # exactly a day
        ("C2", "Open", "2025-12-31 00:00:01", None),
        ("C3", "Closed", "2025-12-01 00:00:00", "2026-01-01 00:00:01"),  # still open at the time
        ("C4", "Closed", "2025-12-31 00:00:00", "2025-12-31 02:59:59"),
        ("C5", "Closed", "2025-12-31 00:00:00", "2025-12-31 05:00:00"),
        ("C6", "Open", "2026-01-01 00:00:01", None),
        ("C7", "Open", "junk", None, other),
        ("C8", "Closed", "2025-12-31 00:00:00", "2025-12-30 00:00:00"),
    ])
    got = {tuple(r) for r in triage.backlog_age_bands(spark, base).collect()}
    assert got == {("High", "1-7 days", 1), ("High", "under 1 day", 1), ("High", "over 30 days", 1), (None, None, 1)}
    curve = sorted(tuple(r) for r in triage.time_to_close_curve(spark, base).collect())
    # five cases last 2, 5, 23, 24 and 744 hours; the last three are still open
    assert [c[:4] for c in curve] == [("High", 2, 5, 1), ("High", 5, 4, 1)]
    assert [round(c[4], 9) for c in curve] == [0.8, 0.6]


def test_response_lag(spark, scratch):
    closed = [(f"C{i}", "Closed", "2025-12-01 00:00:00", "2025-12-01 10:00:00") for i in range(4)] + [("C9", "Open", "2025-12-01 00:00:00", None)]
    answers = [("S0", "C0", "2025-12-01 12:59:00", 1, "Y"), ("S1", "C1", "2025-12-01 08:30:00", 1, "Y"), ("S2", "C2", "junk", 1, "Y"), ("S9", "C9", "2025-12-02 00:00:00", 1, "Y")]
    got = triage.survey_response_lag(spark, tables(spark, scratch, closed, answers)).collect()
    assert [tuple(r) for r in got] == [("Call", 2, 0.5)]  # 2 hours after and 1 before


def test_a_planted_jump_is_found_and_a_weekly_pattern_is_not(spark):
    first = dt.date(2025, 1, 6)
    rows = []
    for day in range(120):
        at = first + dt.timedelta(days=day)
        weekly = 20 if at.weekday() == 0 else day % 3
        rows += [("product", "P1", at, weekly), ("product", "P2", at, 30 if day == 100 else 2), ("category", "C", at, 40 + day % 5)]
    rows.append(("product", "P3", first + dt.timedelta(days=90), 9))  # never seen before
    rows.append(("product", "P4", first + dt.timedelta(days=3), 9))  # too early to tell
    counts = spark.createDataFrame(rows, "kind string, item string, day date, n int")
    created = counts.select("kind", "item", "day", F.explode(F.expr("case when n > 0 then sequence(1, n) else array() end"))).drop("col")
    got = {(r["item"], (r["day"] - first).days, r["new_cases"], r["usual_cases"]) for r in triage.new_case_spikes(created).collect()}
    assert got == {("P2", 100, 30, 2.0), ("P3", 90, 9, 0.0)}
