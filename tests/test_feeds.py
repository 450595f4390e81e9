"""Landing files to the fact, stopped after each of its write steps.  All files are made up."""

import datetime as dt
import json

import pytest

from caseflow.plans import feeds
from caseflow.schemas import FACT_COLUMNS
from caseflow.sinks.event_store import EventStore
from caseflow.sinks.loads import Warehouse

AT = dt.datetime(2026, 1, 1)


def case(no, status, at="2026-01-02 00:00:00"):
    return {"case_no": no, "status": status, "create_timestamp": "2026-01-01 00:00:00", "last_modified_timestamp": at}


FILES = [
    ("landing/n1/case/case_data_100.json", AT, json.dumps([case("C1", "Open"), case("C2", "Open"), case("C1", "Open")])),
    ("landing/n2/case/case_data_100.json", AT, json.dumps([case("C1", "Closed")])),
    ("landing/n1/case/case_data_101.json", AT, '[{"case_no": "C3"'),
    ("landing/n1/case/case_data_102.json", AT, "[]"),
    ("landing/n1/survey/survey_data_100.json", AT, json.dumps([{"case_no": "C1", "survey_id": "S1", "survey_timestamp": "2026-01-03 00:00:00", "Q1": 9}])),
]
LATER = [("landing/n1/case/case_data_200.json", AT, json.dumps([case("C2", "Closed")]))]
SCHEMA = "file_path string, modified_time timestamp, body string"


def fact(spark, root):
    return sorted(str(r) for r in Warehouse(spark, root).read("case_fact").select(*FACT_COLUMNS).collect())


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """The fact after one load, and after another with a later file."""
    root = str(tmp_path_factory.mktemp("whole"))
    feeds.run_landing_load(spark.createDataFrame(FILES, SCHEMA), root)
    first = fact(spark, root)
    feeds.run_landing_load(spark.createDataFrame(FILES + LATER, SCHEMA), root)
    return root, first, fact(spark, root)


def test_files_reach_the_fact(spark, loaded):
    root, first, second = loaded
    assert len(first) == len(second) == 2
    assert "C1" in first[0] and "Closed" in first[0] and "q1='9'" in first[0] and "status='Open'" in first[1] and "status='Closed'" in second[1]
    rejected = spark.read.parquet(f"{root}/rejected_files").collect()
    assert [(r["file_path"], r["reason"]) for r in rejected] == [("landing/n1/case/case_data_101.json", "bad_json")]
    keys = [r["msg_key"] for r in spark.read.parquet(f"{root}/topics/case").collect()]
    assert sorted(keys) == [0, 1, 2, 3, 4]


STEPS = [("note", "case_feed"), ("sink", 1), ("save", 1), ("note", "case_daily"), ("note", "survey_feed"), ("note", "survey_daily")]


def test_a_compacted_store_has_the_same_rows(spark, scratch, loaded):
    store = EventStore(f"{loaded[0]}/case_store")
    new = store.compact_into(spark, f"{scratch}/new")
    assert sorted(map(str, new.read(spark).collect())) == sorted(map(str, store.read(spark).collect()))
