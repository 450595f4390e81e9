"""Daily tables fed from the live event stores, merged with history, and the incremental fact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import cases as case_ops
from caseflow.operators import daily
from caseflow.plans import sqlparts
from caseflow.plans.messages import topic_to_case_store, topic_to_survey_store
from caseflow.plans.warehouse import backfill_case_history, backfill_survey_history
from caseflow.schemas import CASE_DAILY_COLUMNS, CASE_FIELDS, FACT_COLUMNS
from caseflow.sinks import tables as sink
from caseflow.sources.tables import read_existing


def load_case_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily case rows from the whole case event store (message key dropped)."""
    return daily.case_daily_from_store(topic_to_case_store(spark, base_dir))


def load_survey_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily survey rows from the whole survey event store (message key dropped)."""
    return daily.survey_daily_from_store(topic_to_survey_store(spark, base_dir))


def merge_daily(history: DataFrame, live: DataFrame, date: str = "create_date", fields: list = CASE_FIELDS) -> DataFrame:
    """Every live row, and every history row but those that a live row repeats (all ``fields``
    equal, NULL equal to NULL) on a date the live rows touch.

    A date is touched when some live row has it; no date counts as one.  ``date`` and
    ``fields`` name the partition column and event columns of a daily table.
    """
    # at most one row per calendar day
    touched = F.broadcast(live.select(F.col(date).alias("_day"), F.lit(True).alias("_touched")).distinct())
    flagged = history.join(touched, F.col(date).eqNullSafe(F.col("_day")), "left")
    repeated = F.col("_touched")
    for c in fields:
        repeated = repeated & F.col(c).eqNullSafe(F.col(f"_l_{c}"))
    kept = flagged.join(live.select(*[F.col(c).alias(f"_l_{c}") for c in fields]).distinct(), repeated, "left_anti")
    return live.unionByName(kept.select(*live.columns))


def merge_case_daily_with_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One daily case table holding backfilled history and the live store load, the live
    load replacing only history rows it repeats on the dates it touches."""
    return merge_daily(backfill_case_history(spark, base_dir), load_case_daily(spark, base_dir))


def run_load_survey_daily(live: DataFrame, table_path: str, fmt: str = "orc") -> None:
    """Replace the survey_date partitions present in the live load; other partitions are untouched."""
    sink.overwrite_partitions(live, table_path, "survey_date", fmt)


def run_load_case_daily(spark: SparkSession, live: DataFrame, table_path: str, stage_path: str,
                        fmt: str = "orc", keep_history: bool = True) -> None:
    """Replace the create_date partitions the live load touches; other partitions are untouched.

    With ``keep_history`` (the default) history rows of the touched dates that the
    load does not repeat are carried over, so a live load never erases backfilled
    rows of the same day.  The merged rows of touched dates are staged first, because
    they are computed from the very partitions being replaced.
    """
    if not keep_history:
        sink.overwrite_partitions(live, table_path, "create_date", fmt)
        return
    # named types: a table whose rows all lack a date has no partition to infer one from
    current = read_existing(spark, table_path, fmt, live.schema)
    if current is None:  # first load: nothing to carry over
        sink.overwrite_partitions(live, table_path, "create_date", fmt)
        return
    # one value per calendar day in the load, so bounded by the days spanned, not by rows
    dates = [r[0] for r in live.select("create_date").distinct().collect()]
    known = [d for d in dates if d is not None]
    touched = F.col("create_date").isin(known) if known else F.lit(False)
    if len(known) < len(dates):
        touched = touched | F.col("create_date").isNull()
    # a filter on the partition column prunes the scan to the touched date folders
    at_touched = current.where(touched)
    merged = merge_daily(at_touched.select(*CASE_DAILY_COLUMNS), live)
    merged.write.mode("overwrite").format(fmt).save(stage_path)
    sink.overwrite_partitions(spark.read.format(fmt).load(stage_path), table_path, "create_date", fmt)


def merge_fact_incrementally(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case fact updated with live events and surveys, recomputing only affected cases."""
    cases_h, surveys_h = backfill_case_history(spark, base_dir), backfill_survey_history(spark, base_dir)
    existing = case_ops.build_fact(cases_h, surveys_h)
    return update_fact(existing, cases_h, surveys_h, load_case_daily(spark, base_dir), load_survey_daily(spark, base_dir))


def _matching(rows: DataFrame, cases: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on case_no; events without one are a case of their own."""
    keys = cases.select(F.col("case_no").alias("_case"))
    return rows.join(keys, F.col("case_no").eqNullSafe(F.col("_case")), how)


def rebuild_affected(cases_h: DataFrame, surveys_h: DataFrame, cases_new: DataFrame,
                     surveys_new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact rows of the affected cases rebuilt from all their events, affected case numbers).

    A case is affected when a new case event or survey names it.  Rebuilding reads
    only the affected cases' history (semi-joins on case_no), so the work follows the
    size of the new data, not of the whole history.
    """
    affected = cases_new.select("case_no").unionByName(surveys_new.select("case_no")).distinct()
    cols_c = CASE_FIELDS + ["close_date", "create_date"]
    cols_s = ["survey_id", "case_no", "survey_timestamp", "q1", "q2", "q3", "q4", "q5", "survey_date"]
    all_cases = _matching(cases_h.select(*cols_c), affected, "left_semi").unionByName(cases_new.select(*cols_c))
    all_surveys = _matching(surveys_h.select(*cols_s), affected, "left_semi").unionByName(surveys_new.select(*cols_s))
    rebuilt = case_ops.build_fact(all_cases.withColumn("row_insertion_dttm", F.lit(None)),
                                  all_surveys.withColumn("row_insertion_dttm", F.lit(None)))
    return rebuilt.select(*FACT_COLUMNS), affected


def update_fact(existing: DataFrame, cases_h: DataFrame, surveys_h: DataFrame,
                cases_new: DataFrame, surveys_new: DataFrame) -> DataFrame:
    """Existing fact rows of unaffected cases, plus affected cases rebuilt from all their events."""
    rebuilt, affected = rebuild_affected(cases_h, surveys_h, cases_new, surveys_new)
    kept = _matching(existing, affected, "left_anti")
    return kept.select(*FACT_COLUMNS).unionByName(rebuilt)


def run_merge_fact(spark: SparkSession, fact_path: str, stage_path: str, cases_h: DataFrame, surveys_h: DataFrame,
                   cases_new: DataFrame, surveys_new: DataFrame, fmt: str = "orc") -> None:
    """Upsert the affected cases into the fact table (partitioned by case_create_date),
    rewriting only the partitions that hold an affected case before or after.

    With no new rows nothing is written.  If every row of some touched partition moved
    to another date, a partition write cannot empty it, so the table is rewritten whole.
    """
    rebuilt, affected = rebuild_affected(cases_h, surveys_h, cases_new, surveys_new)
    current = spark.read.format(fmt).load(fact_path).select(*FACT_COLUMNS)
    old_dates = _matching(current, affected, "left_semi").select("case_create_date")
    # one value per day, so bounded by the days spanned
    dates = [r[0] for r in old_dates.unionByName(rebuilt.select("case_create_date")).distinct().collect()]
    if not dates:
        return
    known = [d for d in dates if d is not None]
    touched = F.col("case_create_date").isin(known) if known else F.lit(False)
    if len(known) < len(dates):
        touched = touched | F.col("case_create_date").isNull()
    merged = _matching(current.where(touched), affected, "left_anti").unionByName(rebuilt)
    merged.write.mode("overwrite").format(fmt).save(stage_path)
    staged = spark.read.format(fmt).load(stage_path)
    still = {r[0] for r in staged.select("case_create_date").distinct().collect()}
    if set(dates) - still:
        whole = current.where(~touched).unionByName(staged.select(*FACT_COLUMNS))
        whole.write.mode("overwrite").format(fmt).save(stage_path + "-whole")
        sink.replace_table(spark.read.format(fmt).load(stage_path + "-whole"), fact_path, fmt,
                           partition_by="case_create_date")
        return
    sink.overwrite_partitions(staged, fact_path, "case_create_date", fmt)


def _date_at_start_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '(?s)^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?$') "
            f"THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END")


def _live_ctes() -> str:
    from caseflow.plans.messages import TOPIC_TO_CASE_STORE_SQL, TOPIC_TO_SURVEY_STORE_SQL

    return f"""store_c AS ({TOPIC_TO_CASE_STORE_SQL}),
store_s AS ({TOPIC_TO_SURVEY_STORE_SQL}),
live_cases AS (
  SELECT {sqlparts.CASE_COLS},
         {_date_at_start_sql('last_modified_timestamp')} AS close_date,
         {_date_at_start_sql('create_timestamp')} AS create_date
  FROM store_c),
live_surveys AS (
  SELECT survey_id, case_no, survey_timestamp, CAST(q1 AS VARCHAR) AS q1, CAST(q2 AS VARCHAR) AS q2,
         CAST(q3 AS VARCHAR) AS q3, q4, CAST(q5 AS VARCHAR) AS q5,
         {_date_at_start_sql('survey_timestamp')} AS survey_date
  FROM store_s)"""


LOAD_CASE_DAILY_SQL = f"WITH {_live_ctes()}\nSELECT * FROM live_cases"

LOAD_SURVEY_DAILY_SQL = f"WITH {_live_ctes()}\nSELECT * FROM live_surveys"

MERGE_CASE_DAILY_WITH_HISTORY_SQL = f"""WITH {_live_ctes()},
{sqlparts.CASE_DAILY_CTE},
touched AS (SELECT DISTINCT create_date FROM live_cases)
SELECT * FROM live_cases
UNION ALL SELECT * FROM case_daily h
  WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.create_date IS NOT DISTINCT FROM h.create_date)
  OR NOT EXISTS (SELECT 1 FROM live_cases l WHERE
    {" AND ".join(f"l.{c} IS NOT DISTINCT FROM h.{c}" for c in sqlparts.CASE_COLS.split(", "))})"""


def _history_plus_live_fact_ctes() -> str:
    """The fact CTEs over history rows plus live rows (same picks, same dates)."""
    fact = sqlparts.FACT_CTES
    fact = fact.replace(sqlparts.CASE_DAILY_CTE + ",", sqlparts.CASE_DAILY_CTE.replace("case_daily AS", "case_hist AS") + ",", 1)
    fact = fact.replace(sqlparts.SURVEY_DAILY_CTE + ",", sqlparts.SURVEY_DAILY_CTE.replace("survey_daily AS", "survey_hist AS") + """,
case_daily AS (SELECT * FROM case_hist UNION ALL SELECT * FROM live_cases),
survey_daily AS (SELECT * FROM survey_hist UNION ALL SELECT * FROM live_surveys),""", 1)
    return f"{_live_ctes()},\n{fact}"


MERGE_FACT_INCREMENTALLY_SQL = f"WITH {_history_plus_live_fact_ctes()}\nSELECT * FROM fact"
