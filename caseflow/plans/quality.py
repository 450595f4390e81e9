"""Data-quality reports and layer reconciliation over the source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.timestamps import MICROS_PER_MINUTE, parse_timestamp, whole_units_between
from caseflow.operators import quality as q
from caseflow.operators.lookups import bounded
from caseflow.plans import sqlparts
from caseflow.plans.warehouse import case_fact, support_mart
from caseflow.schemas import CLOSED, DIMENSIONS, OPEN
from caseflow.sources.tables import read_table


def case_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case events that are exactly Open, exactly Closed, and anything else, in one scan."""
    s = F.col("status")
    return read_table(spark, base_dir, "case_history").agg(
        F.count_if(s == F.lit(OPEN)).alias("open_events"),
        F.count_if(s == F.lit(CLOSED)).alias("closed_events"),
        F.count_if(~F.coalesce(s.isin(OPEN, CLOSED), F.lit(False))).alias("other_events"),
    )


CASE_STATUS_COUNTS_SQL = """SELECT
  CAST(count(*) FILTER (WHERE status = 'Open') AS BIGINT) AS open_events,
  CAST(count(*) FILTER (WHERE status = 'Closed') AS BIGINT) AS closed_events,
  CAST(count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Open', 'Closed')) AS BIGINT) AS other_events
FROM case_history"""


def _count_of(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the eight dimensions, both daily tables, the fact and the mart."""
    parts = [_count_of(read_table(spark, base_dir, d), d) for d in DIMENSIONS]
    parts.append(_count_of(read_table(spark, base_dir, "case_history"), "case_daily"))
    parts.append(_count_of(read_table(spark, base_dir, "survey_history"), "survey_daily"))
    parts.append(_count_of(case_fact(spark, base_dir), "case_fact"))
    parts.append(_count_of(support_mart(spark, base_dir), "support_mart"))
    return reduce(DataFrame.unionByName, parts)


TABLE_ROW_COUNTS_SQL = "WITH " + sqlparts.MART_CTES + "\n" + "\nUNION ALL ".join(
    [f"SELECT '{d}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {d}" for d in DIMENSIONS]
    + ["SELECT 'case_daily', CAST(count(*) AS BIGINT) FROM case_history",
       "SELECT 'survey_daily', CAST(count(*) AS BIGINT) FROM survey_history",
       "SELECT 'case_fact', CAST(count(*) AS BIGINT) FROM fact",
       "SELECT 'support_mart', CAST(count(*) AS BIGINT) FROM mart"])


def reconcile_layer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass or fail of the four count invariants between events, fact and mart."""
    events = read_table(spark, base_dir, "case_history")
    s = F.col("status")
    # the three plain counts share one scan of the events; distinct cases need a shuffle
    plain = events.agg(
        F.count_if(s == F.lit(OPEN)).alias("open"), F.count_if(s == F.lit(CLOSED)).alias("closed"),
        F.count(F.lit(1)).alias("events"),
    ).select(F.expr("stack(3, 'open', open, 'closed', closed, 'events', events) AS (m, v)"))
    metrics = reduce(DataFrame.unionByName, [
        plain,
        events.agg(F.lit("cases").alias("m"), F.count_distinct("case_no").alias("v")),
        case_fact(spark, base_dir).agg(F.lit("fact").alias("m"), F.count(F.lit(1)).alias("v")),
        support_mart(spark, base_dir).agg(F.lit("mart").alias("m"), F.count(F.lit(1)).alias("v")),
    ])
    wide = metrics.agg(*[F.max(F.when(F.col("m") == n, F.col("v"))).alias(n)
                         for n in ("open", "closed", "events", "cases", "fact", "mart")])
    rows = q.stack_rows(wide, [
        ("'open_plus_closed_is_all'", "open + closed", "events"),
        ("'fact_is_open_events'", "fact", "open"),
        ("'fact_is_distinct_cases'", "fact", "cases"),
        ("'mart_is_fact'", "mart", "fact"),
    ], ["check_name", "left_count", "right_count"])
    return rows.withColumn("passed", F.col("left_count") == F.col("right_count"))


RECONCILE_LAYER_COUNTS_SQL = f"""WITH {sqlparts.MART_CTES},
e AS (SELECT CAST(count(*) FILTER (WHERE status = 'Open') AS BIGINT) AS o,
             CAST(count(*) FILTER (WHERE status = 'Closed') AS BIGINT) AS c,
             CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT case_no) AS BIGINT) AS d FROM case_history),
fc AS (SELECT CAST(count(*) AS BIGINT) AS f FROM fact),
mc AS (SELECT CAST(count(*) AS BIGINT) AS m FROM mart),
r AS (
  SELECT 'open_plus_closed_is_all' AS check_name, o + c AS left_count, n AS right_count FROM e
  UNION ALL SELECT 'fact_is_open_events', f, o FROM e, fc
  UNION ALL SELECT 'fact_is_distinct_cases', f, d FROM e, fc
  UNION ALL SELECT 'mart_is_fact', m, f FROM fc, mc)
SELECT check_name, left_count, right_count, left_count = right_count AS passed FROM r"""


def reconcile_expected(spark: SparkSession, base_dir: str, expected: dict) -> DataFrame:
    """Expected against actual row counts per layer (names as in ``table_row_counts``),
    with pass or fail; layers without an expectation are left out."""
    exp = spark.createDataFrame([(k, int(v)) for k, v in expected.items()], "table_name string, expected bigint")
    actual = table_row_counts(spark, base_dir)
    return F.broadcast(exp).join(actual, "table_name", "left").select(
        "table_name", "expected", F.col("row_count").alias("actual"),
        F.coalesce(F.col("row_count") == F.col("expected"), F.lit(False)).alias("passed"))


def run_reconcile(spark: SparkSession, base_dir: str, table_path: str, fmt: str = "orc") -> None:
    """Append the reconciliation report, stamped with the run time, to a table."""
    report = reconcile_layer_counts(spark, base_dir).withColumn("run_time", F.current_timestamp())
    report.write.mode("append").format(fmt).save(table_path)


def validate_case_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case events breaking the event rules, with the first rule broken."""
    _, rejected = q.split_case_events(read_table(spark, base_dir, "case_history"))
    return rejected.select("case_no", "status", "create_timestamp", "last_modified_timestamp", "reason")


def _exact_ts_sql(c):
    return (f"(regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
            f"AND TRY_CAST({c} AS TIMESTAMP) IS NOT NULL)")


VALIDATE_CASE_HISTORY_SQL = f"""SELECT case_no, status, create_timestamp, last_modified_timestamp, reason FROM (
  SELECT *, CASE
    WHEN case_no IS NULL OR trim(case_no) = '' THEN 'missing_case_no'
    WHEN status IS NULL OR status NOT IN ('Open', 'Closed') THEN 'bad_status'
    WHEN NOT coalesce({_exact_ts_sql('create_timestamp')}, false) THEN 'bad_create_time'
    WHEN NOT coalesce({_exact_ts_sql('last_modified_timestamp')}, false) THEN 'bad_modified_time'
    WHEN CAST(last_modified_timestamp AS TIMESTAMP) < CAST(create_timestamp AS TIMESTAMP) THEN 'modified_before_create'
  END AS reason FROM case_history) WHERE reason IS NOT NULL"""


def run_validate_cases(spark: SparkSession, base_dir: str, quarantine_path: str, fmt: str = "orc") -> DataFrame:
    """Write rejected case events to a quarantine table; return the passing rows unchanged."""
    passed, rejected = q.split_case_events(read_table(spark, base_dir, "case_history"))
    rejected.withColumn("quarantined_at", F.current_timestamp()).write.mode("append").format(fmt).save(quarantine_path)
    return passed


def validate_survey_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey responses breaking the survey rules, with the first rule broken."""
    tagged = q.survey_reason(read_table(spark, base_dir, "survey_history"), read_table(spark, base_dir, "case_history"))
    return tagged.where(F.col("reason").isNotNull()).select("survey_id", "case_no", "reason")


VALIDATE_SURVEY_HISTORY_SQL = f"""SELECT survey_id, case_no, reason FROM (
  SELECT s.*, CASE
    WHEN NOT coalesce({_exact_ts_sql('survey_timestamp')}, false) THEN 'bad_timestamp'
    WHEN q1 IS NULL OR q1 NOT BETWEEN 1 AND 10 OR q2 IS NULL OR q2 NOT BETWEEN 1 AND 10
      OR q3 IS NULL OR q3 NOT BETWEEN 1 AND 10 OR q5 IS NULL OR q5 NOT BETWEEN 1 AND 10 THEN 'bad_score'
    WHEN q4 IS NULL OR q4 NOT IN ('Y', 'N') THEN 'bad_answer'
    WHEN NOT EXISTS (SELECT 1 FROM case_history c WHERE c.case_no = s.case_no) THEN 'unknown_case'
  END AS reason FROM survey_history s) WHERE reason IS NOT NULL"""


def run_validate_surveys(spark: SparkSession, base_dir: str, quarantine_path: str, fmt: str = "orc") -> DataFrame:
    """Write rejected surveys to a quarantine table; return the passing rows unchanged."""
    passed, rejected = q.split_surveys(read_table(spark, base_dir, "survey_history"),
                                       read_table(spark, base_dir, "case_history"))
    rejected.withColumn("quarantined_at", F.current_timestamp()).write.mode("append").format(fmt).save(quarantine_path)
    return passed


def duplicate_case_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case events delivered more than once with identical content, with their copy count."""
    return q.duplicate_events(read_table(spark, base_dir, "case_history"))


DUPLICATE_CASE_EVENTS_SQL = f"""SELECT {sqlparts.CASE_COLS}, CAST(count(*) AS BIGINT) AS copies
FROM case_history GROUP BY ALL HAVING count(*) > 1"""


def orphan_dimension_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lookup, case events whose non-NULL key matches no dimension row."""
    cases = read_table(spark, base_dir, "case_history")

    def keys(name, cols):
        return bounded(spark, read_table(spark, base_dir, name).selectExpr(*cols).distinct())

    parts = [
        q.orphan_counts(cases, "employee", ["created_employee_key"],
                        keys("dim_employee", ["emp_key AS created_employee_key"])),
        q.orphan_counts(cases, "product", ["product_code"], keys("dim_product", ["product_id AS product_code"])),
        q.orphan_counts(cases, "call_center", ["call_center_id"], keys("dim_call_center", ["call_center_id"])),
        q.orphan_counts(cases, "category", ["category", "sub_category"],
                        keys("dim_category", ["category_key AS category", "sub_category_key AS sub_category"])),
        q.orphan_counts(cases, "country", ["country_cd"], keys("dim_country", ["upper(alpha_2) AS country_cd"])),
    ]
    return reduce(DataFrame.unionByName, parts)


ORPHAN_DIMENSION_KEYS_SQL = """
SELECT 'employee' AS lookup, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT created_employee_key) AS BIGINT) AS distinct_keys
FROM case_history c WHERE created_employee_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_employee d WHERE d.emp_key = c.created_employee_key)
UNION ALL
SELECT 'product', count(*), count(DISTINCT product_code)
FROM case_history c WHERE product_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = c.product_code)
UNION ALL
SELECT 'call_center', count(*), count(DISTINCT call_center_id)
FROM case_history c WHERE call_center_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_call_center d WHERE d.call_center_id = c.call_center_id)
UNION ALL
SELECT 'category', count(*), count(DISTINCT (category, sub_category))
FROM case_history c WHERE category IS NOT NULL AND sub_category IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM dim_category d WHERE d.category_key = c.category AND d.sub_category_key = c.sub_category)
UNION ALL
SELECT 'country', count(*), count(DISTINCT country_cd)
FROM case_history c WHERE country_cd IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_country d WHERE upper(d.alpha_2) = c.country_cd)"""


_DIM_KEYS = {
    "dim_category": "concat(category_key, '|', sub_category_key)",
    "dim_priority": "priority_key",
    "dim_employee": "emp_key",
    "dim_product": "product_id",
    "dim_calendar": "date_format(calendar_date, 'yyyy-MM-dd')",
    "dim_call_center": "call_center_id",
    "dim_country": "upper(alpha_2)",
    "dim_question": "question_id",
}
_PAIRED = {"dim_category": ("category_key", "sub_category_key")}


def duplicate_dimension_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension keys, as the mart looks them up, that occur in more than one row."""
    parts = []
    for dim, key in _DIM_KEYS.items():
        # a key of two columns is joined for display only: a|b + c isn't a + b|c
        d = read_table(spark, base_dir, dim).withColumn("key_value", F.expr(key)).where("key_value IS NOT NULL")
        parts.append(d.groupBy("key_value", *_PAIRED.get(dim, ())).agg(F.count(F.lit(1)).alias("copies"))
                     .where("copies > 1").select(F.lit(dim).alias("dimension"), "key_value", "copies"))
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_DIMENSION_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{dim}' AS dimension, k AS key_value, CAST(count(*) AS BIGINT) AS copies FROM "
    f"(SELECT {key.replace('date_format(calendar_date, ' + chr(39) + 'yyyy-MM-dd' + chr(39) + ')', 'strftime(calendar_date, ' + chr(39) + '%Y-%m-%d' + chr(39) + ')')} AS k, * FROM {dim}) "
    f"WHERE k IS NOT NULL GROUP BY {', '.join(('k', *_PAIRED.get(dim, ())))} HAVING count(*) > 1"
    for dim, key in _DIM_KEYS.items())


def surveys_without_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey responses whose case number matches no case event."""
    return q.surveys_without_case(read_table(spark, base_dir, "survey_history"),
                                  read_table(spark, base_dir, "case_history"))


SURVEYS_WITHOUT_CASE_SQL = """SELECT survey_id, case_no, survey_timestamp FROM survey_history s
WHERE NOT EXISTS (SELECT 1 FROM case_history c WHERE c.case_no = s.case_no)"""


def reopened_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases with an Open event later than one of their Closed events."""
    form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    ev = (read_table(spark, base_dir, "case_history")
          .where(F.col("status").isin(OPEN, CLOSED) & F.col("last_modified_timestamp").rlike(form))
          .select("case_no", "status", F.col("last_modified_timestamp").alias("t")))
    first_close = (ev.where(F.col("status") == CLOSED).groupBy("case_no").agg(F.min("t").alias("first_close")))
    opens = ev.where(F.col("status") == OPEN).select("case_no", "t").distinct()
    later = opens.join(first_close, "case_no").where(F.col("t") > F.col("first_close"))
    return later.groupBy("case_no", "first_close").agg(
        F.max("t").alias("last_open"), F.count(F.lit(1)).alias("reopens")
    ).select("case_no", "first_close", "last_open", "reopens")


REOPENED_CASES_SQL = """WITH ev AS (
  SELECT case_no, status, last_modified_timestamp AS t FROM case_history
  WHERE status IN ('Open', 'Closed')
    AND regexp_matches(last_modified_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')),
fc AS (SELECT case_no, min(t) AS first_close FROM ev WHERE status = 'Closed' GROUP BY case_no)
SELECT e.case_no, fc.first_close, max(e.t) AS last_open, CAST(count(DISTINCT e.t) AS BIGINT) AS reopens
FROM ev e JOIN fc ON e.case_no = fc.case_no
WHERE e.status = 'Open' AND e.t > fc.first_close
GROUP BY e.case_no, fc.first_close"""


def surveys_before_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed cases whose attached first survey was answered before the closure."""
    fact = case_fact(spark, base_dir).where((F.col("status") == CLOSED) & F.col("survey_timestamp").isNotNull())
    s, c = parse_timestamp("survey_timestamp"), parse_timestamp("last_modified_timestamp")
    return fact.where(s < c).select(
        "case_no", "survey_timestamp", "last_modified_timestamp",
        whole_units_between(s, c, MICROS_PER_MINUTE).alias("minutes_early"),
    )


SURVEYS_BEFORE_CLOSE_SQL = f"""WITH {sqlparts.FACT_CTES}
SELECT case_no, survey_timestamp, last_modified_timestamp,
  CAST(trunc(date_diff('microsecond', {sqlparts.ts_sql('survey_timestamp')}, {sqlparts.ts_sql('last_modified_timestamp')}) / 60000000.0) AS BIGINT) AS minutes_early
FROM fact WHERE status = 'Closed' AND survey_timestamp IS NOT NULL
  AND {sqlparts.ts_sql('survey_timestamp')} < {sqlparts.ts_sql('last_modified_timestamp')}"""


def clean_survey_delimiters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey rows carrying row-delimiter characters, before and after cleaning."""
    return q.delimiter_rows(read_table(spark, base_dir, "survey_history"))


CLEAN_SURVEY_DELIMITERS_SQL = f"""SELECT survey_id AS raw_survey_id, {sqlparts.clean_sql('survey_id')} AS survey_id,
  {sqlparts.clean_sql('case_no')} AS case_no, {sqlparts.clean_sql('survey_timestamp')} AS survey_timestamp,
  {sqlparts.clean_sql('q4')} AS q4
FROM survey_history
WHERE regexp_matches(coalesce(survey_id, '') || coalesce(case_no, '') || coalesce(survey_timestamp, '') || coalesce(q4, ''), '[\\n\\r\\x01]')"""
