"""Edge semantics of the fact, the mart and the case KPIs on hand-made rows."""

import datetime as dt

import pytest

from caseflow.operators import cases as case_ops
from caseflow.operators import daily, kpis
from caseflow.operators.lookups import build_mart
from tests import rows as R

GOLDEN_CASES = [
    ("1", "Open", "2024-03-01 10:00:00", "2024-03-01 10:00:00"),
    ("2", "Open", "2024-03-01 23:00:00", "2024-03-01 23:00:00"),
    ("2", "Closed", "2024-03-01 23:00:00", "2024-03-02 00:59:59"),
    ("3", "Closed", "2024-03-01 10:00:00", "2024-03-01 12:00:00"),
    ("3", "Open", "2024-03-01 10:00:00", "2024-03-05 09:00:00"),
    ("4", "Closed", "2024-03-01 10:00:00", "2024-03-01 08:30:00"),
    ("5", "Closed", "2024-03-01 10:00:00", "junk"),
    ("6", "Closed", "2024-03-01 10:00:00", "2024-03-01 11:00:00"),
    ("6", None, "2024-03-01 10:00:00", "2024-03-01 10:00:00"),
    ("7", "Closed", "2024-03-01 10:00:00", "2024-03-01 10:30:00"),
    ("7", "Closed", "2024-03-01 10:00:00", "2024-03-01 15:00:00"),
]

GOLDEN_SURVEYS = [
    ("S-01", "1", "2024-03-02 09:00:00", 9, "Y"),
    ("S-02", "2", "2024-03-03 09:00:00", 10, "Y"),
    ("S-03", "2", "2024-03-02 09:00:00", 4, "N"),
    ("S-04", "3", "2024-03-02 09:00:00", 5, "Y"),
    ("S-05", "3", "2024-03-02 09:00:00", 1, "N"),
    ("S-06", "4", "2024-03-02 09:00:00", 1, "N"),
    ("S-07", "4", None, 10, "y"),
    ("S-08", "5", "2024-03-02 09:00:00", 11, "Y"),
    ("S-09", "6", "2024-03-02 09:00:00", 8, "Y"),
    ("S-10", "99", "2024-03-02 09:00:00", 8, "Y"),
]

D = dt.date
# case_no: status, case_close_date, hours_to_close, Support_Process_Feedback, Overall_Feedback
EXPECTED = {
    "1": ("Open", D(2024, 3, 1), None, None, None),
    "2": ("Closed", D(2024, 3, 2), 1, "Negative", "Negative"),
    "3": ("Closed", D(2024, 3, 1), 2, "Neutral", "Positive"),
    "4": ("Closed", D(2024, 3, 1), -1, "Positive", None),
    "5": ("Closed", None, None, None, "Positive"),
    "6": (None, D(2024, 3, 1), None, None, None),
    "7": ("Closed", D(2024, 3, 1), 5, None, None),
}


@pytest.fixture(scope="module")
def golden_mart(spark):
    c = daily.case_daily_from_history(R.cases(spark, GOLDEN_CASES))
    s = daily.survey_daily_from_history(R.surveys(spark, GOLDEN_SURVEYS))
    fact = case_ops.build_fact(c, s)
    return fact, build_mart(spark, fact, R.small_dims(spark))


def test_golden_mart_rows(golden_mart):
    _, mart = golden_mart
    got = {r["case_no"]: (r["status"], r["case_close_date"], r["hours_to_close"], r["Support_Process_Feedback"],
                          r["Overall_Feedback"]) for r in mart.collect()}
    assert got == EXPECTED


def test_fact_one_row_per_case_and_no_survey_for_unknown_case(golden_mart):
    fact, mart = golden_mart
    assert fact.count() == 7 and mart.count() == 7
    assert fact.where("case_no = '99'").count() == 0


def test_repeated_rows_change_nothing(spark, golden_mart):
    fact, _ = golden_mart
    c = daily.case_daily_from_history(R.cases(spark, GOLDEN_CASES + GOLDEN_CASES))
    s = daily.survey_daily_from_history(R.surveys(spark, GOLDEN_SURVEYS + GOLDEN_SURVEYS))
    again = case_ops.build_fact(c, s)
    assert sorted(again.collect()) == sorted(fact.collect())


def test_row_order_does_not_matter(spark, golden_mart):
    fact, _ = golden_mart
    c = daily.case_daily_from_history(R.cases(spark, list(reversed(GOLDEN_CASES))).repartition(5))
    s = daily.survey_daily_from_history(R.surveys(spark, list(reversed(GOLDEN_SURVEYS))).repartition(3))
    assert sorted(case_ops.build_fact(c, s).collect()) == sorted(fact.collect())


def test_case_kpis_on_golden_rows(spark):
    row = kpis.case_kpis(R.cases(spark, GOLDEN_CASES)).collect()
    assert [(r["case"], r["total_cases"], r["total_closed_cases"], r["total_open_case"]) for r in row] == [
        ("Case_KPIs", 3, 7, -4)]


def test_case_kpis_on_empty_input_give_no_row(spark):
    assert kpis.case_kpis(R.cases(spark, GOLDEN_CASES).limit(0)).count() == 0


def test_duplicate_question_id_fails_the_mart(spark, golden_mart):
    fact, _ = golden_mart
    dims = R.small_dims(spark)
    dims["dim_question"] = dims["dim_question"].unionByName(dims["dim_question"].limit(1))
    with pytest.raises(ValueError):
        build_mart(spark, fact, dims)


def test_lower_case_country_codes_never_match(spark, golden_mart):
    fact, _ = golden_mart
    mart = build_mart(spark, fact, R.small_dims(spark))
    # the centre's country 'aa' is lower-case, so it finds no upper-cased alpha_2
    assert mart.where("call_center_country IS NOT NULL").count() == 0
    assert mart.where("case_country = 'Aland'").count() == 7
