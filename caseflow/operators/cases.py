"""Case fact: each case's deciding status event and, when closed, its first survey.

Both picks are top-1-per-case windows.  Spark plans ``row_number() == 1`` with a
partial WindowGroupLimit before the shuffle, so each map task forwards at most one
row per case: a case with a huge number of events cannot swamp one reducer.  The
two sides then arrive hash-partitioned on case_no and join without another shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.schemas import CASE_FIELDS, CLOSED, FACT_COLUMNS


def deciding_event_order() -> list[Column]:
    """Status in code-point order (NULL first), then latest last_modified_timestamp
    (NULL last), then the remaining columns ascending so the pick is repeatable."""
    rest = [F.col(c).asc_nulls_first() for c in CASE_FIELDS if c not in ("case_no", "status", "last_modified_timestamp")]
    return [F.col("status").asc_nulls_first(), F.col("last_modified_timestamp").desc_nulls_last(), *rest]


def first_survey_order(score_cols=("q1", "q2", "q3", "q4", "q5")) -> list[Column]:
    """Earliest survey_timestamp text (NULL first), then smallest survey_id, then the answers."""
    return [
        F.col("survey_timestamp").asc_nulls_first(),
        F.col("survey_id").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in score_cols],
    ]


def top_one_per_case(df: DataFrame, order: list[Column]) -> DataFrame:
    """The first row of each case_no under ``order``."""
    w = Window.partitionBy("case_no").orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def deciding_events(cases: DataFrame) -> DataFrame:
    return top_one_per_case(cases, deciding_event_order())


def first_surveys(surveys: DataFrame) -> DataFrame:
    return top_one_per_case(surveys, first_survey_order())


def _with_count(picked: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows without a case number are a case of their own, as in the fact."""
    counts = counts.withColumnRenamed("case_no", "_case")
    return picked.join(counts, F.col("case_no").eqNullSafe(F.col("_case")))


def final_case_status(cases: DataFrame) -> DataFrame:
    """case_no, deciding status and times, and the number of events of the case."""
    picked = deciding_events(cases.select("case_no", "status", "create_timestamp", "last_modified_timestamp",
                                          *[c for c in CASE_FIELDS if c not in ("case_no", "status", "create_timestamp", "last_modified_timestamp")]))
    counts = cases.groupBy("case_no").agg(F.count(F.lit(1)).alias("events"))
    return _with_count(picked, counts).select(
        "case_no", "status", "create_timestamp", "last_modified_timestamp", "events"
    )


def first_survey_per_case(surveys: DataFrame) -> DataFrame:
    """Each case's first survey, with the number of surveys it received."""
    picked = first_surveys(surveys)
    counts = surveys.groupBy("case_no").agg(F.count(F.lit(1)).alias("surveys"))
    return _with_count(picked, counts).select(
        "case_no", "survey_id", "survey_timestamp", "q1", "q2", "q3", "q4", "q5", "surveys"
    )


def build_fact(case_daily: DataFrame, survey_daily: DataFrame) -> DataFrame:
    """One row per case: its deciding event and, if that is exactly Closed, its first survey.

    ``case_daily`` carries close_date and create_date; ``survey_daily`` carries
    survey_date and answers as text.  Repeated rows change nothing.
    """
    events = deciding_events(case_daily.select(*CASE_FIELDS, "close_date", "create_date"))
    firsts = first_surveys(
        survey_daily.select("case_no", "survey_id", "survey_timestamp", "q1", "q2", "q3", "q4", "q5", "survey_date")
    ).withColumnRenamed("case_no", "s_case_no")
    joined = events.join(
        firsts,
        (events["case_no"] == firsts["s_case_no"]) & (events["status"] == F.lit(CLOSED)),
        "left",
    )
    return joined.select(
        *CASE_FIELDS,
        "survey_timestamp",
        "q1",
        "q2",
        "q3",
        "q4",
        "q5",
        F.col("close_date").alias("case_close_date"),
        "survey_date",
        F.col("create_date").alias("case_create_date"),
    ).select(*FACT_COLUMNS)
