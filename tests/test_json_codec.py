"""Strict and lenient JSON handling against Python's own JSON reader."""

import datetime as dt
import json

from pyspark.sql import functions as F

from caseflow.functions import json_codec as J
from caseflow.plans.messages import message_field_inventory
from caseflow.schemas import CASE_FIELDS, CASE_MESSAGE_ORDER, MESSAGE_SCHEMA, SURVEY_MESSAGE_ORDER

# Message bodies below are made up for the tests.
CASE_VALUES = [
    '{"status":"Open","case_no":"1"}',
    '{"status":"Open"} junk',
    '{"status":"Open"}]x[{}',
    '{"status":"Open"}}',
    '{"status":"Open","case_no":"1"},{"status":"Closed"}',
    '{"status":"Op',
    '[{"status":"Open"}]',
    '"text"',
    "null",
    "",
    '  {"status":"Open"}  ',
    '{"status":"Open","channel":"web"}',
    '{"status":"Open","case_no":7}',
    '{"status":null,"case_no":"2"}',
    '{"Status":"Open"}',
    "{}",
    None,
]


def python_case_reason(v):
    if v is None:
        return "null_value"
    try:
        obj = json.loads(v)
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    if any(k not in CASE_FIELDS for k in obj):
        return "unknown_field"
    if any(x is not None and not isinstance(x, str) for x in obj.values()):
        return "wrong_type"
    return None


def test_case_reasons_match_python(spark):
    df = spark.createDataFrame([(v,) for v in CASE_VALUES], "v string")
    got = [r["r"] for r in df.select(J.case_message_reason(F.col("v")).alias("r")).collect()]
    assert got == [python_case_reason(v) for v in CASE_VALUES]


def test_lenient_decode_keeps_rows_and_nulls_bad_values(spark):
    df = spark.createDataFrame([(v,) for v in CASE_VALUES], "v string")
    rows = df.select(J.decode_case_lenient(F.col("v")).alias("e")).collect()
    assert len(rows) == len(CASE_VALUES)
    for v, r in zip(CASE_VALUES, rows):
        status = r["e"]["status"] if r["e"] is not None else None
        try:
            obj = json.loads(v) if v is not None else None
        except ValueError:
            obj = None
        want = obj.get("status") if isinstance(obj, dict) else None
        assert status == want, v


SURVEY_VALUES = [
    '{"Q1":7,"Q4":"Y"}',
    '{"Q1":"7","Q3":"10"}',
    '{"Q1":"7.5"}',
    '{"Q1":7.5}',
    '{"Q1":"seven"}',
    '{"Q1":true}',
    '{"Q4":5}',
    '{"Q1":null,"survey_id":"S-1"}',
    '{"q1":7}',
    '{"Q1":-1,"Q5":99}',
]


def python_survey_reason(v):
    obj = json.loads(v)
    allowed = ["Q1", "Q2", "Q3", "Q4", "Q5", "case_no", "survey_timestamp", "survey_id"]
    if any(k not in allowed for k in obj):
        return "unknown_field"
    for k, x in obj.items():
        if x is None:
            continue
        if k in ("Q1", "Q2", "Q3", "Q5"):
            ok = (isinstance(x, int) and not isinstance(x, bool)) or (
                isinstance(x, str) and x.lstrip("-").isdigit() and x.count("-") <= 1 and not x.startswith("--"))
            if not ok:
                return "wrong_type"
        elif not isinstance(x, str):
            return "wrong_type"
    return None


def test_survey_reasons_match_python(spark):
    df = spark.createDataFrame([(v,) for v in SURVEY_VALUES], "v string")
    got = [r["r"] for r in df.select(J.survey_message_reason(F.col("v")).alias("r")).collect()]
    assert got == [python_survey_reason(v) for v in SURVEY_VALUES]


def test_string_scores_are_taken_as_integers(spark):
    df = spark.createDataFrame([('{"Q1":"7","Q2":3,"Q4":"N"}',)], "v string")
    row = df.select(*J.survey_columns_from_fields(J.object_fields(F.col("v")))).collect()[0]
    assert (row["q1"], row["q2"], row["q3"], row["q4"]) == (7, 3, None, "N")


def test_case_encoding_matches_python(spark):
    # made-up rows with quotes, control characters, accents and NULLs
    vals = [("1", "a\"b", "x\ny\r\u0001", None, "é", "C", "Open", None, None, "Web", "aa"),
            (None,) * 11]
    df = spark.createDataFrame(vals, ", ".join(f"{c} string" for c in CASE_FIELDS))
    got = [r[0] for r in df.select(J.encode_case()).collect()]
    want = []
    for v in vals:
        d = dict(zip(CASE_FIELDS, v))
        want.append(json.dumps({k: d[k] for k in CASE_MESSAGE_ORDER if d[k] is not None},
                               separators=(",", ":"), ensure_ascii=False))
    assert got == want


def test_survey_encoding_order_and_types(spark):
    df = spark.createDataFrame([("S-1\n", "9", "2024-01-01 00:00:00", 1, None, 3, "Y", 5)],
                               "survey_id string, case_no string, survey_timestamp string, q1 int, q2 int, q3 int, q4 string, q5 int")
    got = df.select(J.encode_survey()).collect()[0][0]
    assert got == '{"Q1":1,"Q3":3,"Q5":5,"Q4":"Y","case_no":"9","survey_timestamp":"2024-01-01 00:00:00","survey_id":"S-1\\n"}'
    assert list(json.loads(got)) == [k for k in SURVEY_MESSAGE_ORDER if k != "Q2"]


def test_encode_then_decode_round_trip(spark, sf0001):
    from caseflow.sources.tables import read_table

    cases = read_table(spark, sf0001, "case_history")
    back = cases.select(J.decode_case_lenient(J.encode_case()).alias("e")).select("e.*")
    assert back.select(*CASE_FIELDS).exceptAll(cases.select(*CASE_FIELDS)).count() == 0
    assert cases.select(*CASE_FIELDS).exceptAll(back.select(*CASE_FIELDS)).count() == 0


def test_field_inventory_parses_each_message_once(spark, tmp_path):
    # a made-up message
    row = ("support-case-events", 0, 0, 0, '{"status":"Open","case_no":null}', dt.datetime(2024, 3, 1))
    spark.createDataFrame([row], MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/event_message.parquet")
    found = message_field_inventory(spark, str(tmp_path))
    assert {(r["field"], r["json_type"], r["messages"]) for r in found.collect()} == {("status", "string", 1), ("case_no", "null", 1)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
