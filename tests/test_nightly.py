"""The nightly load over small tables written by the tests; all rows are made up."""

import datetime as dt
import os

import pytest

from caseflow.functions import json_codec
from caseflow.operators import daily
from caseflow.plans import nightly
from caseflow.schemas import CASE_TOPIC, DIMENSIONS, SURVEY_TOPIC
from caseflow.sinks import tables as sink
from caseflow.sinks.loads import Warehouse
from tests.rows import cases, small_dims, surveys

HISTORY = [("C1", "Open", "2024-03-01 08:00:00", "2024-03-01 08:00:00"), ("C2", "Open", "2024-03-02 08:00:00", "2024-03-02 08:00:00"),
           ("C4", "Open", None, None), ("C4", "Open", None, None)]
LIVE = [("C1", "Closed", "2024-03-01 08:00:00", "2024-03-01 11:30:00"), ("C3", "Open", "2024-03-02 09:00:00", None), ("C4", "Open", None, None)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Source tables in which a live event closes a case of the history, and a live survey answers it."""
    def messages(rows, topic, encode):
        values = [r[0] for r in rows.select(encode()).collect()]
        return [(topic, 0, i, i, v, dt.datetime(2024, 3, 3, 0, i)) for i, v in enumerate(values)]

    found = messages(cases(spark, LIVE), CASE_TOPIC, json_codec.encode_case)
    found += messages(surveys(spark, [("S1", "C1", "2024-03-02 10:00:00", 9, "Y")]), SURVEY_TOPIC, json_codec.encode_survey)
    sources = {**small_dims(spark), "case_history": cases(spark, HISTORY), "survey_history": surveys(spark, [("S0", "C9", "2024-03-02 10:00:00", 1, "N")]),
               "event_message": spark.createDataFrame(found, "topic string, topic_partition int, msg_offset long, msg_key long, msg_value string, publish_time timestamp")}
    folder = str(tmp_path_factory.mktemp("base"))
    for name, frame in sources.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def first_night(spark, base, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    return root, {r[0]: r[1] for r in nightly.run_nightly(spark, base, root).collect()}


def contents(spark, root):
    tables = Warehouse(spark, root)
    return {name: sorted(map(str, tables.read(name).drop("row_insertion_dttm").collect())) for name in nightly.TABLES}


def test_live_events_reach_the_mart_and_a_second_night_changes_nothing(spark, base, first_night):
    root, counts = first_night
    assert [counts[t] for t in ("case_daily", "survey_daily", "case_fact", "support_mart")] == [5, 2, 4, 4]
    mart = {r["case_no"]: r for r in Warehouse(spark, root).read("support_mart").collect()}
    assert (mart["C1"]["status"], mart["C1"]["hours_to_close"], mart["C1"]["Support_Process_Feedback"]) == ("Closed", 3, "Positive")
    assert mart["C2"]["status"] == mart["C3"]["status"] == "Open" and mart["C1"]["priority_details"] == "High"
    before = contents(spark, root)
    nightly.run_nightly(spark, base, root)
    assert contents(spark, root) == before


def test_damaged_and_missing_tables_fail_the_check(spark, first_night):
    root = first_night[0]
    assert all(r["passed"] for r in nightly.verify_layers(spark, root).collect())
    spark.range(1).write.mode("overwrite").orc(f"{root}/case_fact")
    os.rename(f"{root}/dim_product", f"{root}/elsewhere")
    got = {r["table_name"]: tuple(r)[1:] for r in nightly.verify_layers(spark, root).collect()}
    assert got["case_fact"] == (4, 1, False) and got["dim_product"] == (1, None, False)
    assert sum(r[-1] for r in got.values()) == len(DIMENSIONS) + 4 - 2


def test_a_load_stopped_while_it_replaces_partitions_is_ended_by_the_next(spark, scratch, monkeypatch):
    history = daily.case_daily_from_history(cases(spark, HISTORY))
    live = daily.case_daily_from_store(cases(spark, LIVE))
    nightly.load_daily(Warehouse(spark, f"{scratch}/whole"), "case_daily", live, history)
    replace = sink.overwrite_partitions

    def stopped(rows, path, partition_by, fmt):
        # the old partitions are gone, not all new ones are there
        replace(rows.where("case_no = 'C3'"), path, partition_by, fmt)
        raise RuntimeError("stopped")

    tables = Warehouse(spark, f"{scratch}/stopped")
    monkeypatch.setattr(sink, "overwrite_partitions", stopped)
    with pytest.raises(RuntimeError):
        nightly.load_daily(tables, "case_daily", live, history)
    monkeypatch.setattr(sink, "overwrite_partitions", replace)
    nightly.load_daily(tables, "case_daily", live, history)
    whole = spark.read.orc(f"{scratch}/whole/case_daily").drop("row_insertion_dttm")
    got = spark.read.orc(f"{scratch}/stopped/case_daily").drop("row_insertion_dttm")
    assert got.count() == whole.count() == 5 and got.exceptAll(whole).count() == 0


def test_rows_are_counted_from_footers(spark, scratch):
    spark.range(100).write.orc(f"{scratch}/wh/t")
    before = spark.conf.get("spark.sql.sources.useV1SourceList")
    plans = []

    def explained(tables, name):
        frame = tables.read(name).groupBy().count().withColumnRenamed("count", "n")
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return frame

    keep, nightly.count_from_footers = nightly.count_from_footers, explained
    try:
        assert nightly._stored_rows(Warehouse(spark, f"{scratch}/wh"), "t") == 100
    finally:
        nightly.count_from_footers = keep
    assert "PushedAggregation: [COUNT(*)]" in plans[0]
    assert spark.conf.get("spark.sql.sources.useV1SourceList") == before


def test_dates_new_to_the_table_and_empty_loads_are_counted(spark, scratch):
    """Live events may be of dates without history; then no old row comes out of the shuffle before the merge."""
    history = daily.case_daily_from_history(cases(spark, HISTORY[:2]))
    live = daily.case_daily_from_store(cases(spark, [("C5", "Open", "2024-04-01 08:00:00", None)]))
    history.write.parquet(f"{scratch}/history")
    tables = Warehouse(spark, f"{scratch}/wh")
    with sink.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        nightly.load_daily(tables, "case_daily", live, spark.read.parquet(f"{scratch}/history"))
        tables.replace({"empty": spark.read.parquet(f"{scratch}/history").where("case_no = 'none'")}, "create_date")
    assert {r[0]: r[1] for r in nightly.loaded_counts(tables).collect()} == {"case_daily": 3, "empty": 0}
