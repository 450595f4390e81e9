"""Daily case and survey tables: event rows with load time and derived dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import drop_row_delimiters
from caseflow.functions.timestamps import date_at_start, date_prefix
from caseflow.schemas import CASE_DAILY_COLUMNS, CASE_FIELDS, SURVEY_DAILY_COLUMNS, SURVEY_SCORES


def _load_time(at) -> Column:
    # current_timestamp() is fixed once per query, so every row of a run shares it.
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def case_daily_from_history(cases: DataFrame, at=None) -> DataFrame:
    """History rows as daily rows: dates from the first ten characters (valid dates only)."""
    return cases.select(
        *[F.col(c) for c in CASE_FIELDS],
        _load_time(at).alias("row_insertion_dttm"),
        date_prefix("last_modified_timestamp").alias("close_date"),
        date_prefix("create_timestamp").alias("create_date"),
    )


def case_daily_from_store(store: DataFrame, at=None) -> DataFrame:
    """Event-store rows as daily rows: dates accepted when the text starts with a date then a space or T."""
    return store.select(
        *[F.col(c) for c in CASE_FIELDS],
        _load_time(at).alias("row_insertion_dttm"),
        date_at_start("last_modified_timestamp").alias("close_date"),
        date_at_start("create_timestamp").alias("create_date"),
    ).select(*CASE_DAILY_COLUMNS)


def survey_daily_from_history(surveys: DataFrame, at=None) -> DataFrame:
    """History surveys as daily rows, with row-delimiter characters removed from the text columns."""
    clean = {c: drop_row_delimiters(c) for c in ("survey_id", "case_no", "survey_timestamp", "q4")}
    cols = []
    for c in ("survey_id", "case_no", "survey_timestamp", "q1", "q2", "q3", "q4", "q5"):
        if c in SURVEY_SCORES:
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(clean[c].alias(c))
    return surveys.select(*cols, _load_time(at).alias("row_insertion_dttm")).withColumn(
        "survey_date", date_prefix("survey_timestamp")
    )


def survey_daily_from_store(store: DataFrame, at=None) -> DataFrame:
    """Event-store surveys as daily rows: text unchanged, scores as decimal text."""
    cols = [F.col(c).cast("string").alias(c) if c in SURVEY_SCORES else F.col(c) for c in
            ("survey_id", "case_no", "survey_timestamp", "q1", "q2", "q3", "q4", "q5")]
    return store.select(
        *cols,
        _load_time(at).alias("row_insertion_dttm"),
        date_at_start("survey_timestamp").alias("survey_date"),
    ).select(*SURVEY_DAILY_COLUMNS)
