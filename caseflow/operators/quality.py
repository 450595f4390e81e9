"""Data-quality rules, duplicate and orphan detection, and layer reconciliation."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import drop_row_delimiters, has_row_delimiter
from caseflow.functions.timestamps import is_exact_timestamp, parse_exact_timestamp
from caseflow.schemas import CASE_FIELDS, CLOSED, OPEN


def first_broken_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds (NULL conditions count as not broken)."""
    expr = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def case_event_reason(df: DataFrame) -> Column:
    c = F.col
    return first_broken_rule([
        ("missing_case_no", c("case_no").isNull() | (F.trim(c("case_no")) == "")),
        ("bad_status", ~F.coalesce(c("status").isin(OPEN, CLOSED), F.lit(False))),
        ("bad_create_time", ~is_exact_timestamp("create_timestamp")),
        ("bad_modified_time", ~is_exact_timestamp("last_modified_timestamp")),
        ("modified_before_create",
         parse_exact_timestamp("last_modified_timestamp") < parse_exact_timestamp("create_timestamp")),
    ])


def split_case_events(cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed rows unchanged, rejected rows with their first broken rule as reason)."""
    tagged = cases.withColumn("reason", case_event_reason(cases))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def known_case_numbers(cases: DataFrame) -> DataFrame:
    """Distinct case numbers with a marker column, for existence lookups."""
    return cases.select("case_no").where(F.col("case_no").isNotNull()).distinct().withColumn("_known", F.lit(True))


def survey_reason(surveys: DataFrame, cases: DataFrame) -> DataFrame:
    """Surveys with the first rule each breaks (NULL when none)."""
    c = F.col
    scores_bad = reduce(lambda a, b: a | b,
                        [c(q).isNull() | (c(q) < 1) | (c(q) > 10) for q in ("q1", "q2", "q3", "q5")])
    joined = surveys.join(known_case_numbers(cases), "case_no", "left")
    reason = first_broken_rule([
        ("bad_timestamp", ~is_exact_timestamp("survey_timestamp")),
        ("bad_score", scores_bad),
        ("bad_answer", ~F.coalesce(c("q4").isin("Y", "N"), F.lit(False))),
        ("unknown_case", c("_known").isNull()),
    ])
    return joined.withColumn("reason", reason).drop("_known")


def split_surveys(surveys: DataFrame, cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = survey_reason(surveys, cases)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def duplicate_events(cases: DataFrame) -> DataFrame:
    """Groups of identical case events (NULL equal to NULL) with more than one member."""
    return cases.groupBy(*CASE_FIELDS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def surveys_without_case(surveys: DataFrame, cases: DataFrame) -> DataFrame:
    known = cases.select("case_no").where(F.col("case_no").isNotNull()).distinct()
    return surveys.join(known, "case_no", "left_anti").select("survey_id", "case_no", "survey_timestamp")


def delimiter_rows(surveys: DataFrame) -> DataFrame:
    cols = ("survey_id", "case_no", "survey_timestamp", "q4")
    hit = reduce(lambda a, b: a | b, [F.coalesce(has_row_delimiter(c), F.lit(False)) for c in cols])
    return surveys.where(hit).select(
        F.col("survey_id").alias("raw_survey_id"), *[drop_row_delimiters(c).alias(c) for c in cols]
    )


def stack_rows(one_row: DataFrame, rows: list[tuple], names: list[str]) -> DataFrame:
    """Turn a one-row DataFrame into several rows with ``stack``: each entry of ``rows``
    is a tuple of SQL expressions over its columns."""
    body = ", ".join(", ".join(r) for r in rows)
    return one_row.selectExpr(f"stack({len(rows)}, {body}) AS ({', '.join(names)})")


def orphan_counts(cases: DataFrame, lookup: str, key_cols: list[str], dim_keys: DataFrame) -> DataFrame:
    """Rows and distinct keys of case events whose non-NULL key finds no dimension row."""
    keyed = cases.select(*key_cols)
    for k in key_cols:
        keyed = keyed.where(F.col(k).isNotNull())
    missing = keyed.join(dim_keys, key_cols, "left_anti")
    return missing.agg(
        F.lit(lookup).alias("lookup"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*[F.col(k) for k in key_cols]).alias("distinct_keys"),
    )
