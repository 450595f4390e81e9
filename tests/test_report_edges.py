"""Response-time, management roll-up, arrival-pattern and score-distribution reports
on hand-made tables.

All rows are made up for the tests: dirty spellings of Open, changes dated before
creation, timestamps with a T, a management cycle, an unknown employee, and surveys
of an unknown case with a score off the scale or missing."""

import os

import pytest

from caseflow.plans import reports
from tests import rows as R

CASES = [
    ("1", "Open", "2024-03-01 10:00:00", "2024-03-01 10:00:00"),
    ("2", "Open", "2024-03-01 10:00:00", "2024-03-01 10:00:00"),
    ("2", "Closed", "2024-03-01 10:00:00", "2024-03-01 10:30:59"),
    ("3", "Open", "2024-03-01 10:00:00", "2024-03-01 10:00:00"),
    ("3", "Open ", "2024-03-01 10:00:00", "2024-03-01 10:05:00"),
    ("3", "Cancelled", "2024-03-01 10:00:00", "2024-03-01 11:00:00"),
    ("3", "Closed", "2024-03-01 10:00:00", "2024-03-01 12:00:00"),
    ("4", "Open", "2024-03-01 10:00:00", "2024-03-01 10:00:00"),
    ("4", "Closed", "2024-03-01 10:00:00", "2024-03-01 09:00:00"),
    ("4", "Closed", "2024-03-01 10:00:00", "2024-03-01 10:10:00"),
    ("5", "Closed", "junk", "2024-03-01 11:00:00"),
    ("6", "Open", "2024-03-01 10:00:00", "2024-03-01 10:00:00"),
    ("6", None, "2024-03-01 10:00:00", "2024-03-01 10:20:00"),
    ("6", "Closed", "2024-03-01 10:00:00", "2024-03-01T10:45:00"),
    ("7", "Open", "2024-03-01 09:00:00", "2024-03-01 09:00:00"),
    ("7", "Closed", "2024-03-01 10:00:00", "2024-03-01 09:30:00"),
    ("8", "Open", "2024-03-01 10:00:00", "2024-03-01 10:00:00", {"category": "CATX", "created_employee_key": "E2"}),
    ("8", "Closed", "2024-03-01 10:00:00", "2024-03-01 11:00:00", {"category": "CATX", "created_employee_key": "E2"}),
    ("9", "Closed", "2024-03-01 10:00:00", "2024-03-01 13:00:00", {"created_employee_key": "E4"}),
    ("10", "Closed", "2024-03-01 10:00:00", "2024-03-01 14:00:00", {"created_employee_key": "E9"}),
]

SURVEYS = [
    ("S-1", "2", "2024-03-02 09:00:00", 9, "Y"),
    ("S-2", "4", "2024-03-02 09:00:00", 2, "N"),
    ("S-3", "8", "2024-03-02 09:00:00", 9, "Y"),
    ("S-4", "9", "2024-03-02 09:00:00", 9, "y"),
    ("S-5", "99", "2024-03-02 09:00:00", 11, "Y"),
    ("S-6", "99", "2024-03-02 09:00:00", None, "N"),
]

# E1 reports to E0 (the top); E2 and E3 manage each other; E4's manager is not an employee.
EMPLOYEES = [("E1", "Ann", "Lee", "E0"), ("E0", "Bo", "Kim", None), ("E2", "Cy", "Ng", "E3"),
             ("E3", "Di", "Ho", "E2"), ("E4", "Ed", "Wu", "EZ")]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edges"))
    tables = R.small_dims(spark)
    tables["dim_employee"] = spark.createDataFrame(
        EMPLOYEES, "emp_key string, first_name string, last_name string, manager string")
    tables["case_history"] = R.cases(spark, CASES)
    tables["survey_history"] = R.surveys(spark, SURVEYS)
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_first_response_minutes(spark, base):
    got = {r["priority_details"]: (r["cases"], r["responded"], r["median_minutes"])
           for r in reports.first_response_minutes(spark, base).collect()}
    # High: responses of 30 (2), 60 (3: Cancelled, not "Open "), 10 (4: the change before
    # creation is skipped), 45 (6: T form), 30 (7: earliest create time), 180 (9), 240 (10);
    # 1 has no change and 5 no valid create time.
    assert got == {"High": (9, 7, 45.0), None: (1, 1, 60.0)}


def test_agent_resolution_chain(spark, base):
    got = {r["top_key"]: (r["employees"], r["closed_cases"], r["median_hours"], r["satisfied_share"])
           for r in reports.agent_resolution_chain(spark, base).collect()}
    assert got == {
        # closed cases 2, 4, 5 (no valid hours) and 7 (closed before its create time: 0 hours)
        "E0": (1, 4, 0.0, 0.5),
        # a manager key that names no employee ends the chain at E4 itself; "y" is not an answer
        "E4": (1, 1, 3.0, None),
        # E2 sits in a cycle and E9 is not an employee
        None: (2, 2, 2.5, 1.0),
    }


def test_case_arrivals_by_weekday_hour(spark, base):
    got = {(r["weekday"], r["hour"]): (r["cases"], r["closed"])
           for r in reports.case_arrivals_by_weekday_hour(spark, base).collect()}
    # 2024-03-01 was a Friday; case 5 has no valid create time; case 7's deciding
    # (Closed) event was created at 10:00
    assert got == {(5, 10): (9, 6)}


def test_survey_score_distribution(spark, base):
    got = {(r["question"], r["score"]): (r["responses"], r["on_scale"])
           for r in reports.survey_score_distribution(spark, base).collect()}
    assert got == {
        ("Q1", 9): (3, True), ("Q1", 2): (1, True), ("Q1", 11): (1, False), ("Q1", None): (1, None),
        ("Q2", 5): (6, True), ("Q3", 5): (6, True), ("Q5", 5): (6, True),
    }
