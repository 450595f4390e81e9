"""Warehouse layers: daily tables, dimension snapshots, the case fact and the mart.

Report functions take ``(spark, base_dir)`` and return the layer as a DataFrame;
``run_*`` jobs write it to a table location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.feedback import checked_scale_bounds, feedback_columns, question_bounds
from caseflow.functions.timestamps import hours_between
from caseflow.operators import cases as case_ops
from caseflow.operators import daily
from caseflow.operators.lookups import build_mart
from caseflow.plans import sqlparts
from caseflow.schemas import CLOSED, DIMENSIONS, FACT_COLUMNS, MART_COLUMNS, SURVEY_HISTORY_SCHEMA
from caseflow.sinks import tables as sink
from caseflow.sources import delimited
from caseflow.sources.tables import read_table


def dimensions(spark: SparkSession, base_dir: str) -> dict:
    return {name: read_table(spark, base_dir, name) for name in DIMENSIONS}


# ---------------------------------------------------------------- daily tables

def backfill_case_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily case rows rebuilt from the relational history: one row per history row,
    create and close dates from the first ten characters of the timestamps."""
    return daily.case_daily_from_history(read_table(spark, base_dir, "case_history"))


BACKFILL_CASE_HISTORY_SQL = f"""WITH {sqlparts.CASE_DAILY_CTE}
SELECT {sqlparts.CASE_COLS}, close_date, create_date FROM case_daily"""


def backfill_survey_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily survey rows rebuilt from the relational history, row delimiters removed from text."""
    return daily.survey_daily_from_history(read_table(spark, base_dir, "survey_history"))


BACKFILL_SURVEY_HISTORY_SQL = f"""WITH {sqlparts.SURVEY_DAILY_CTE}
SELECT survey_id, case_no, survey_timestamp, q1, q2, q3, q4, q5, survey_date FROM survey_daily"""


def run_backfill_cases(spark: SparkSession, base_dir: str, stage_path: str, table_path: str, fmt: str = "orc") -> None:
    """Stage the extract as a typed Parquet copy (replacing any earlier stage), then
    drop and rebuild the daily case table partitioned by create_date."""
    read_table(spark, base_dir, "case_history").write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    sink.replace_table(daily.case_daily_from_history(staged), table_path, fmt, partition_by="create_date")


def run_backfill_surveys(spark: SparkSession, base_dir: str, stage_path: str, table_path: str, fmt: str = "orc") -> None:
    """Clean delimiters, stage as quoted delimited text (replacing the earlier stage),
    then drop and rebuild the daily survey table partitioned by survey_date."""
    from caseflow.functions.text import drop_row_delimiters

    raw = read_table(spark, base_dir, "survey_history")
    cleaned = raw.select(*[drop_row_delimiters(c).alias(c) if c in ("survey_id", "case_no", "survey_timestamp", "q4")
                           else F.col(c) for c in raw.columns])
    sink.write_delimited(cleaned, stage_path)
    staged = delimited.read_delimited(spark, stage_path, SURVEY_HISTORY_SCHEMA)
    sink.replace_table(daily.survey_daily_from_history(staged), table_path, fmt, partition_by="survey_date")


# ------------------------------------------------------------------ dimensions

def _snapshot(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name).withColumn("row_insertion_dttm", F.current_timestamp())


def load_employee_dimension(spark, base_dir):
    """Employee snapshot stamped with the load time."""
    return _snapshot(spark, base_dir, "dim_employee")


def load_product_dimension(spark, base_dir):
    """Product snapshot stamped with the load time."""
    return _snapshot(spark, base_dir, "dim_product")


def load_category_dimension(spark, base_dir):
    """Category-to-priority snapshot stamped with the load time."""
    return _snapshot(spark, base_dir, "dim_category")


def load_priority_dimension(spark, base_dir):
    """Priority snapshot stamped with the load time."""
    return _snapshot(spark, base_dir, "dim_priority")


def load_call_center_dimension(spark, base_dir):
    """Call centre snapshot stamped with the load time."""
    return _snapshot(spark, base_dir, "dim_call_center")


def load_country_dimension(spark, base_dir):
    """Country snapshot stamped with the load time."""
    return _snapshot(spark, base_dir, "dim_country")


def load_calendar_dimension(spark, base_dir):
    """Calendar snapshot stamped with the load time."""
    return _snapshot(spark, base_dir, "dim_calendar")


def load_question_dimension(spark, base_dir):
    """Survey question snapshot stamped with the load time."""
    return _snapshot(spark, base_dir, "dim_question")


def run_load_dimension(source: DataFrame, table_path: str, fmt: str = "orc") -> None:
    """Replace a dimension table's data and schema with a stamped snapshot of ``source``.

    ``source`` may be a partitioned JDBC read (``sources.jdbc.read_jdbc``)."""
    sink.replace_table(source.withColumn("row_insertion_dttm", F.current_timestamp()), table_path, fmt)


# ------------------------------------------------------------------------ fact

def final_case_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each case's deciding status event and its number of events."""
    return case_ops.final_case_status(read_table(spark, base_dir, "case_history"))


FINAL_CASE_STATUS_SQL = """
WITH d AS (
  SELECT * FROM case_history
  QUALIFY row_number() OVER (PARTITION BY case_no ORDER BY status ASC NULLS FIRST,
      last_modified_timestamp DESC NULLS LAST, create_timestamp ASC NULLS FIRST,
      created_employee_key ASC NULLS FIRST, call_center_id ASC NULLS FIRST, category ASC NULLS FIRST,
      sub_category ASC NULLS FIRST, communication_mode ASC NULLS FIRST, country_cd ASC NULLS FIRST,
      product_code ASC NULLS FIRST) = 1),
n AS (SELECT case_no, count(*) AS events FROM case_history GROUP BY case_no)
SELECT d.case_no, d.status, d.create_timestamp, d.last_modified_timestamp, n.events
FROM d JOIN n USING (case_no)"""


def first_survey_per_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each case's first survey response and its number of responses."""
    return case_ops.first_survey_per_case(read_table(spark, base_dir, "survey_history"))


FIRST_SURVEY_PER_CASE_SQL = """
WITH f AS (
  SELECT * FROM survey_history
  QUALIFY row_number() OVER (PARTITION BY case_no ORDER BY survey_timestamp ASC NULLS FIRST,
      survey_id ASC NULLS FIRST, q1 ASC NULLS FIRST, q2 ASC NULLS FIRST, q3 ASC NULLS FIRST,
      q4 ASC NULLS FIRST, q5 ASC NULLS FIRST) = 1),
n AS (SELECT case_no, count(*) AS surveys FROM survey_history GROUP BY case_no)
SELECT f.case_no, f.survey_id, f.survey_timestamp, f.q1, f.q2, f.q3, f.q4, f.q5, n.surveys
FROM f JOIN n USING (case_no)"""


# Session settings naming already-built fact and mart tables (ORC paths).  When set,
# reports read those tables instead of rebuilding the layers from the source tables,
# so a nightly run builds each layer once and every report reuses it.
FACT_PATH_KEY = "spark.caseflow.factPath"
MART_PATH_KEY = "spark.caseflow.martPath"


def _built(spark: SparkSession, key: str, columns: list) -> DataFrame | None:
    path = spark.conf.get(key, None)
    return spark.read.format("orc").load(path).select(*columns) if path else None


def case_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case fact: the table named by ``spark.caseflow.factPath`` when set, else built
    from the backfilled history (see ``operators.cases.build_fact``)."""
    built = _built(spark, FACT_PATH_KEY, FACT_COLUMNS)
    if built is not None:
        return built
    return case_ops.build_fact(backfill_case_history(spark, base_dir), backfill_survey_history(spark, base_dir))


def build_case_survey_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per case: its deciding status event and, if closed, its first survey."""
    return case_ops.build_fact(backfill_case_history(spark, base_dir), backfill_survey_history(spark, base_dir))


BUILD_CASE_SURVEY_FACT_SQL = f"WITH {sqlparts.FACT_CTES}\nSELECT * FROM fact"


def run_build_fact(fact: DataFrame, table_path: str, fmt: str = "orc") -> None:
    """Create the fact table on first use, partitioned by case_create_date, and replace
    the partitions present in ``fact``, keeping all others."""
    sink.overwrite_partitions(fact, table_path, "case_create_date", fmt)


# ------------------------------------------------------------------------ mart

def support_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart: the table named by ``spark.caseflow.martPath`` when set, else built."""
    built = _built(spark, MART_PATH_KEY, MART_COLUMNS)
    if built is not None:
        return built
    return build_mart(spark, case_fact(spark, base_dir), dimensions(spark, base_dir))


def build_support_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 35-column reporting mart over the fact and the eight dimensions."""
    return build_mart(spark, case_fact(spark, base_dir), dimensions(spark, base_dir))


BUILD_SUPPORT_MART_SQL = f"WITH {sqlparts.MART_CTES}\nSELECT * FROM mart"


def run_build_mart(mart: DataFrame, table_path: str, fmt: str = "orc") -> None:
    """Replace the mart table's data and schema."""
    sink.replace_table(mart, table_path, fmt)


# --------------------------------------------------------- columns of the mart

def case_hours_to_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole hours from creation to closure of every exactly-Closed case event."""
    cases = read_table(spark, base_dir, "case_history")
    return cases.where(F.col("status") == F.lit(CLOSED)).select(
        "case_no", "create_timestamp", "last_modified_timestamp",
        hours_between("create_timestamp", "last_modified_timestamp").alias("hours_to_close"),
    )


CASE_HOURS_TO_CLOSE_SQL = f"""SELECT case_no, create_timestamp, last_modified_timestamp,
  {sqlparts.hours_sql('create_timestamp', 'last_modified_timestamp')} AS hours_to_close
FROM case_history WHERE status = 'Closed'"""


def question_score_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer bounds of each scale question's negative, neutral and positive ranges."""
    return question_bounds(read_table(spark, base_dir, "dim_question"))


QUESTION_SCORE_BOUNDS_SQL = sqlparts.BOUNDS_SELECT


def survey_feedback_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative, Neutral or Positive for each answer of every survey."""
    bounds = checked_scale_bounds(read_table(spark, base_dir, "dim_question"))
    surveys = read_table(spark, base_dir, "survey_history")
    labels = feedback_columns(bounds, {q: F.col(f"q{q[1]}") for q in ("Q1", "Q2", "Q3", "Q4", "Q5")})
    return surveys.select("survey_id", "case_no", *labels)


SURVEY_FEEDBACK_LABELS_SQL = f"""WITH bounds AS ({sqlparts.BOUNDS_SELECT})
SELECT survey_id, case_no,
  {sqlparts.label_sql('q1', 'Q1')} AS Support_Process_Feedback,
  {sqlparts.label_sql('q2', 'Q2')} AS Employee_Conversation_Feedback,
  {sqlparts.label_sql('q3', 'Q3')} AS Employee_Technical_Feedback,
  {sqlparts.q4_label_sql('q4')} AS Overall_Feedback,
  {sqlparts.label_sql('q5', 'Q5')} AS Referral_Feedback
FROM survey_history"""
