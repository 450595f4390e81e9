"""Small DataFrames built by tests.  All rows here are made up for the tests."""

from pyspark.sql import functions as F

from caseflow.schemas import CASE_FIELDS

CASE_DEFAULTS = {
    "created_employee_key": "E1",
    "call_center_id": "CC01",
    "category": "CAT1",
    "sub_category": "SCAT1",
    "communication_mode": "Call",
    "country_cd": "AA",
    "product_code": "P1",
}


def cases(spark, rows):
    """rows: (case_no, status, create_timestamp, last_modified_timestamp[, overrides dict])."""
    data = []
    for r in rows:
        extra = r[4] if len(r) > 4 else {}
        d = dict(CASE_DEFAULTS, case_no=r[0], status=r[1], create_timestamp=r[2], last_modified_timestamp=r[3])
        d.update(extra)
        data.append(tuple(d[c] for c in CASE_FIELDS))
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in CASE_FIELDS))


def surveys(spark, rows):
    """rows: (survey_id, case_no, survey_timestamp, q1, q4)."""
    data = [(s, c, t, q1, 5, 5, q4, 5) for s, c, t, q1, q4 in rows]
    return spark.createDataFrame(
        data, "survey_id string, case_no string, survey_timestamp string, q1 int, q2 int, q3 int, q4 string, q5 int")


def questions(spark, neg="1-4", neu="5-7", pos="8-10"):
    rows = [(f"Q{i}", f"Question {i}", "Scale", "1-10", neg, neu, pos) for i in (1, 2, 3, 5)]
    rows.append(("Q4", "Question 4", "Options", "Y/N", "N", None, "Y"))
    return spark.createDataFrame(rows, "question_id string, question_desc string, response_type string, range string, "
                                       "negative_response_range string, neutral_response_range string, "
                                       "positive_response_range string")


def small_dims(spark):
    return {
        "dim_category": spark.createDataFrame([("CAT1", "SCAT1", "PR01")], "category_key string, sub_category_key string, priority string"),
        "dim_priority": spark.createDataFrame([("PR01", "High", "Sev1", 8)], "priority_key string, priority string, severity string, sla int"),
        "dim_employee": spark.createDataFrame([("E1", "Ann", "Lee", "E0"), ("E0", "Bo", "Kim", None)],
                                              "emp_key string, first_name string, last_name string, manager string"),
        "dim_product": spark.createDataFrame([("P1", "Dept", "Brand", "Thing", "std")],
                                             "product_id string, department string, brand string, commodity_desc string, sub_commodity_desc string"),
        "dim_calendar": spark.range(1).select(
            F.explode(F.sequence(F.lit("2024-02-25").cast("date"), F.lit("2024-03-10").cast("date"))).alias("calendar_date")
        ).select("calendar_date", F.concat(F.lit("W"), F.weekofyear("calendar_date")).alias("week_name"),
                 F.concat(F.lit("M"), F.month("calendar_date")).alias("month_name"),
                 F.concat(F.lit("Q"), F.quarter("calendar_date")).alias("quarter_name")),
        "dim_call_center": spark.createDataFrame([("CC01", "Vendor", "aa")], "call_center_id string, call_center_vendor string, country string"),
        "dim_country": spark.createDataFrame([("aa", "AAA", "Aland")], "alpha_2 string, alpha_3 string, name string"),
        "dim_question": questions(spark),
    }
