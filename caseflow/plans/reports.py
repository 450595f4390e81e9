"""Operational reports over the case fact and the reporting mart."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.config import checkpoint_root
from caseflow.functions.feedback import NEGATIVE, NEUTRAL, POSITIVE, band_label, checked_scale_bounds
from caseflow.operators.hierarchy import reporting_chain
from caseflow.operators.lookups import bounded
from caseflow.operators.numbering import running_totals
from caseflow.operators.sequence import with_next
from caseflow.plans import sqlparts
from caseflow.plans.warehouse import case_fact, support_mart
from caseflow.schemas import CLOSED, OPEN
from caseflow.sources.tables import read_table

# Reporting date of the stale-case report and the age that makes a case stale.
STALE_AS_OF = dt.date(2026, 1, 1)
STALE_AFTER_DAYS = 30


def employee_case_load_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees ranked within each call centre by cases created; top three ranks, ties kept."""
    fact = case_fact(spark, base_dir).where(F.col("call_center_id").isNotNull() & F.col("created_employee_key").isNotNull())
    load = fact.groupBy("call_center_id", "created_employee_key").agg(F.count(F.lit(1)).alias("cases"))
    w = Window.partitionBy("call_center_id").orderBy(F.col("cases").desc())
    return load.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= 3)


EMPLOYEE_CASE_LOAD_RANK_SQL = f"""WITH {sqlparts.FACT_CTES},
l AS (SELECT call_center_id, created_employee_key, CAST(count(*) AS BIGINT) AS cases FROM fact
      WHERE call_center_id IS NOT NULL AND created_employee_key IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY call_center_id ORDER BY cases DESC) AS INTEGER) AS rank FROM l)
WHERE rank <= 3"""


def manager_team_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall (Q4) feedback of closed cases per manager of the creating employee."""
    fact = case_fact(spark, base_dir).where(F.col("status") == CLOSED)
    emp = bounded(spark, read_table(spark, base_dir, "dim_employee").select("emp_key", "manager"))
    rows = fact.join(emp, fact["created_employee_key"] == emp["emp_key"]).where(F.col("manager").isNotNull())
    out = rows.groupBy("manager").agg(
        F.count(F.lit(1)).alias("closed_cases"),
        F.count_if(F.col("q4").isin("Y", "N")).alias("answered"),
        F.count_if(F.col("q4") == "Y").alias("satisfied"),
    )
    return out.withColumn(
        "satisfied_share",
        F.when(F.col("answered") > 0, F.col("satisfied").cast("double") / F.col("answered")),
    )


MANAGER_TEAM_FEEDBACK_SQL = f"""WITH {sqlparts.FACT_CTES}
SELECT e.manager, CAST(count(*) AS BIGINT) AS closed_cases,
  CAST(count(*) FILTER (WHERE q4 IN ('Y', 'N')) AS BIGINT) AS answered,
  CAST(count(*) FILTER (WHERE q4 = 'Y') AS BIGINT) AS satisfied,
  CASE WHEN count(*) FILTER (WHERE q4 IN ('Y', 'N')) > 0
       THEN count(*) FILTER (WHERE q4 = 'Y') / count(*) FILTER (WHERE q4 IN ('Y', 'N')) END AS satisfied_share
FROM fact f JOIN dim_employee e ON f.created_employee_key = e.emp_key
WHERE f.status = 'Closed' AND e.manager IS NOT NULL GROUP BY e.manager"""


def country_mismatch_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases raised from a country other than their call centre's (case-insensitive)."""
    fact = case_fact(spark, base_dir)
    cc = bounded(spark, read_table(spark, base_dir, "dim_call_center")
                 .select(F.col("call_center_id").alias("cc_id"), F.col("country").alias("center_country")))
    j = fact.join(cc, fact["call_center_id"] == cc["cc_id"])
    return j.where(
        F.col("country_cd").isNotNull() & F.col("center_country").isNotNull()
        & (F.upper("country_cd") != F.upper("center_country"))
    ).select("case_no", "country_cd", "call_center_id", "center_country")


COUNTRY_MISMATCH_CASES_SQL = f"""WITH {sqlparts.FACT_CTES}
SELECT f.case_no, f.country_cd, f.call_center_id, c.country AS center_country
FROM fact f JOIN dim_call_center c ON f.call_center_id = c.call_center_id
WHERE f.country_cd IS NOT NULL AND c.country IS NOT NULL AND upper(f.country_cd) <> upper(c.country)"""


def case_status_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive status validity intervals per case (a slowly changing status history)."""
    form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    pairs = (read_table(spark, base_dir, "case_history")
             .where(F.col("last_modified_timestamp").rlike(form))
             .select("case_no", "status", F.col("last_modified_timestamp").alias("valid_from"))
             .distinct())
    # next pair of the same case, computed without gathering a whole case in one task
    nxt = with_next(pairs, "case_no", ["valid_from", "status"], "valid_from", "valid_to")
    return nxt.select("case_no", "status", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def run_case_status_intervals(spark: SparkSession, intervals: DataFrame, table_path: str, buckets: int = 64) -> None:
    """Write intervals to a table bucketed by case, replacing every interval of each case
    present in ``intervals`` and leaving other cases untouched, so a rerun is idempotent."""
    from caseflow.sinks.keyed import BucketedTable

    BucketedTable(table_path, "case_no", buckets).replace(spark, intervals)


CASE_STATUS_INTERVALS_SQL = """WITH p AS (
  SELECT DISTINCT case_no, status, last_modified_timestamp AS valid_from FROM case_history
  WHERE regexp_matches(last_modified_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'))
SELECT case_no, status, valid_from,
  lead(valid_from) OVER (PARTITION BY case_no ORDER BY valid_from, status NULLS FIRST) AS valid_to,
  lead(valid_from) OVER (PARTITION BY case_no ORDER BY valid_from, status NULLS FIRST) IS NULL AS is_current
FROM p"""


def cases_by_country_channel_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case counts by country, channel and status with every subtotal level and a grand total."""
    fact = case_fact(spark, base_dir)
    return fact.rollup("country_cd", "communication_mode", "status").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"), F.count(F.lit(1)).alias("cases")
    ).select("country_cd", "communication_mode", "status", "level", "cases")


CASES_BY_COUNTRY_CHANNEL_ROLLUP_SQL = f"""WITH {sqlparts.FACT_CTES}
SELECT country_cd, communication_mode, status,
  CAST(bit_count(CAST(grouping(country_cd, communication_mode, status) AS INTEGER)) AS INTEGER) AS level,
  CAST(count(*) AS BIGINT) AS cases
FROM fact GROUP BY ROLLUP (country_cd, communication_mode, status)"""


def feedback_label_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Referral feedback labels of closed cases against priority label, one column per label."""
    mart = support_mart(spark, base_dir).where(F.col("status") == CLOSED)
    r = F.col("Referral_Feedback")
    return mart.groupBy("priority_details").agg(
        F.count_if(r == NEGATIVE).alias("negative"),
        F.count_if(r == NEUTRAL).alias("neutral"),
        F.count_if(r == POSITIVE).alias("positive"),
        F.count_if(r.isNull()).alias("unlabeled"),
    )


FEEDBACK_LABEL_CROSSTAB_SQL = f"""WITH {sqlparts.MART_CTES}
SELECT priority_details,
  CAST(count(*) FILTER (WHERE Referral_Feedback = 'Negative') AS BIGINT) AS negative,
  CAST(count(*) FILTER (WHERE Referral_Feedback = 'Neutral') AS BIGINT) AS neutral,
  CAST(count(*) FILTER (WHERE Referral_Feedback = 'Positive') AS BIGINT) AS positive,
  CAST(count(*) FILTER (WHERE Referral_Feedback IS NULL) AS BIGINT) AS unlabeled
FROM mart WHERE status = 'Closed' GROUP BY priority_details"""


def stale_open_cases(spark: SparkSession, base_dir: str, as_of: dt.date = STALE_AS_OF,
                     min_age_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Cases still open at least ``min_age_days`` after creation as of ``as_of``."""
    fact = case_fact(spark, base_dir)
    age = F.datediff(F.lit(as_of), F.col("case_create_date"))
    return fact.where((F.col("status") == OPEN) & F.col("case_create_date").isNotNull() & (age >= min_age_days)).select(
        "case_no", "case_create_date", age.cast("int").alias("age_days")
    )


STALE_OPEN_CASES_SQL = f"""WITH {sqlparts.FACT_CTES}
SELECT case_no, case_create_date, CAST(DATE '2026-01-01' - case_create_date AS INTEGER) AS age_days
FROM fact WHERE status = 'Open' AND case_create_date IS NOT NULL AND DATE '2026-01-01' - case_create_date >= 30"""


def hours_to_close_median_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and count of hours to close per priority label.

    ``median`` keeps a map of distinct values to counts per group and merges the maps
    across partitions, so its memory grows with distinct hour values, not with rows."""
    mart = support_mart(spark, base_dir).where(F.col("hours_to_close").isNotNull())
    return mart.groupBy("priority_details").agg(
        F.count(F.lit(1)).alias("closed_cases"), F.median("hours_to_close").cast("double").alias("median_hours")
    )


HOURS_TO_CLOSE_MEDIAN_BY_PRIORITY_SQL = f"""WITH {sqlparts.MART_CTES}
SELECT priority_details, CAST(count(*) AS BIGINT) AS closed_cases, CAST(median(hours_to_close) AS DOUBLE) AS median_hours
FROM mart WHERE hours_to_close IS NOT NULL GROUP BY priority_details"""


def employee_reporting_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's full management chain: links to the top and the top's key."""
    checkpoint_root(spark)
    return reporting_chain(read_table(spark, base_dir, "dim_employee"))


EMPLOYEE_REPORTING_CHAIN_SQL = """WITH RECURSIVE e AS (SELECT emp_key, min(manager) AS manager FROM dim_employee GROUP BY emp_key),
walk(emp_key, cur, depth, path, cyc) AS (
  SELECT emp_key, emp_key, 0, [emp_key], false FROM e
  UNION ALL
  SELECT w.emp_key, m.emp_key, w.depth + 1, list_append(w.path, m.emp_key), list_contains(w.path, m.emp_key)
  FROM walk w JOIN e x ON x.emp_key = w.cur JOIN e m ON m.emp_key = x.manager
  WHERE NOT w.cyc),
last AS (SELECT emp_key, arg_max(cur, depth) AS top_key, max(depth) AS depth, bool_or(cyc) AS cyc
         FROM walk GROUP BY emp_key)
SELECT emp_key, CASE WHEN cyc THEN NULL ELSE CAST(depth AS INTEGER) END AS depth,
       CASE WHEN cyc THEN NULL ELSE top_key END AS top_key FROM last"""


def approx_distinct_cases_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct cases per create date, by one HyperLogLog sketch per day (2**14 registers,
    under 1% relative standard error; a day of few cases is counted almost exactly)."""
    from caseflow.functions.timestamps import date_prefix

    rows = read_table(spark, base_dir, "case_history").select(
        date_prefix("create_timestamp").alias("create_date"), "case_no")
    sketch = F.hll_sketch_agg("case_no", F.lit(14))
    return rows.groupBy("create_date").agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_cases"))


def approx_hours_to_close_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of hours to close per priority label."""
    mart = support_mart(spark, base_dir).where(F.col("hours_to_close").isNotNull())
    p = F.percentile_approx("hours_to_close", [0.5, 0.9, 0.99], 10000)
    return mart.groupBy("priority_details").agg(F.count(F.lit(1)).alias("n"), p.alias("p")).select(
        "priority_details", "n",
        F.col("p")[0].cast("int").alias("p50"), F.col("p")[1].cast("int").alias("p90"), F.col("p")[2].cast("int").alias("p99"),
    )


def sla_breach_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often closed cases exceed their priority's service-level hours."""
    mart = support_mart(spark, base_dir).where(
        (F.col("status") == CLOSED) & F.col("hours_to_close").isNotNull() & F.col("sla_hours").isNotNull()
    )
    out = mart.groupBy("priority_details", "severity").agg(
        F.count(F.lit(1)).alias("closed_cases"),
        F.count_if(F.col("hours_to_close") > F.col("sla_hours")).alias("breached"),
    )
    return out.withColumn("breach_rate", F.col("breached").cast("double") / F.col("closed_cases"))


SLA_BREACH_BY_PRIORITY_SQL = f"""WITH {sqlparts.MART_CTES}
SELECT priority_details, severity, CAST(count(*) AS BIGINT) AS closed_cases,
  CAST(count(*) FILTER (WHERE hours_to_close > sla_hours) AS BIGINT) AS breached,
  count(*) FILTER (WHERE hours_to_close > sla_hours) / count(*) AS breach_rate
FROM mart WHERE status = 'Closed' AND hours_to_close IS NOT NULL AND sla_hours IS NOT NULL
GROUP BY priority_details, severity"""


def feedback_by_call_center(spark: SparkSession, base_dir: str) -> DataFrame:
    """Referral feedback of surveyed closed cases per call centre."""
    bounds = checked_scale_bounds(read_table(spark, base_dir, "dim_question"))
    fact = case_fact(spark, base_dir)
    closed = F.col("status") == CLOSED
    label = band_label(F.col("q5").try_cast("int"), bounds.get("Q5", {}))
    surveyed = F.col("survey_timestamp").isNotNull()
    for c in ("q1", "q2", "q3", "q4", "q5"):
        surveyed = surveyed | F.col(c).isNotNull()
    out = fact.groupBy("call_center_id").agg(
        F.count_if(closed).alias("closed_cases"),
        F.count_if(closed & surveyed).alias("surveyed"),
        F.count_if(closed & (label == POSITIVE)).alias("positive"),
        F.count_if(closed & (label == NEUTRAL)).alias("neutral"),
        F.count_if(closed & (label == NEGATIVE)).alias("negative"),
    )
    return out.where(F.col("closed_cases") > 0)


FEEDBACK_BY_CALL_CENTER_SQL = f"""WITH {sqlparts.FACT_CTES},
bounds AS ({sqlparts.BOUNDS_SELECT}),
l AS (SELECT *, {sqlparts.label_sql('q5', 'Q5')} AS lab FROM fact)
SELECT call_center_id,
  CAST(count(*) FILTER (WHERE status = 'Closed') AS BIGINT) AS closed_cases,
  CAST(count(*) FILTER (WHERE status = 'Closed' AND (survey_timestamp IS NOT NULL OR q1 IS NOT NULL OR q2 IS NOT NULL
       OR q3 IS NOT NULL OR q4 IS NOT NULL OR q5 IS NOT NULL)) AS BIGINT) AS surveyed,
  CAST(count(*) FILTER (WHERE status = 'Closed' AND lab = 'Positive') AS BIGINT) AS positive,
  CAST(count(*) FILTER (WHERE status = 'Closed' AND lab = 'Neutral') AS BIGINT) AS neutral,
  CAST(count(*) FILTER (WHERE status = 'Closed' AND lab = 'Negative') AS BIGINT) AS negative
FROM l GROUP BY call_center_id HAVING count(*) FILTER (WHERE status = 'Closed') > 0"""


def daily_cases_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases opened per day and channel, and how many of them are closed now."""
    return case_fact(spark, base_dir).groupBy("case_create_date", "communication_mode").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.col("status") == CLOSED).alias("closed")
    )


DAILY_CASES_BY_CHANNEL_SQL = f"""WITH {sqlparts.FACT_CTES}
SELECT case_create_date, communication_mode, CAST(count(*) AS BIGINT) AS cases,
  CAST(count(*) FILTER (WHERE status = 'Closed') AS BIGINT) AS closed
FROM fact GROUP BY case_create_date, communication_mode"""


def weekly_open_close_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases opened and closed per calendar week name."""
    fact = case_fact(spark, base_dir)
    cal = bounded(spark, read_table(spark, base_dir, "dim_calendar").select("calendar_date", "week_name"))
    opened = fact.select(F.col("case_create_date").alias("d"), F.lit(1).alias("o"), F.lit(0).alias("c"))
    closed = fact.where(F.col("status") == CLOSED).select(
        F.col("case_close_date").alias("d"), F.lit(0).alias("o"), F.lit(1).alias("c"))
    ev = opened.unionByName(closed).where(F.col("d").isNotNull())
    j = ev.join(cal, ev["d"] == cal["calendar_date"])
    return j.groupBy("week_name").agg(F.sum("o").cast("long").alias("opened"), F.sum("c").cast("long").alias("closed"))


WEEKLY_OPEN_CLOSE_TREND_SQL = f"""WITH {sqlparts.FACT_CTES},
ev AS (SELECT case_create_date AS d, 1 AS o, 0 AS c FROM fact
       UNION ALL SELECT case_close_date, 0, 1 FROM fact WHERE status = 'Closed')
SELECT week_name, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed
FROM ev JOIN dim_calendar ON ev.d = calendar_date GROUP BY week_name"""


def daily_open_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opened-to-date, closed-to-date and backlog for every day between the first and last create date.

    Cases are first aggregated to one row per date; the running sums over dates are
    range-partitioned (see ``operators.numbering``), not gathered in one task.
    """
    fact = case_fact(spark, base_dir)
    opened = fact.where(F.col("case_create_date").isNotNull()).groupBy(F.col("case_create_date").alias("day")).agg(
        F.count(F.lit(1)).alias("o"))
    closed = fact.where((F.col("status") == CLOSED) & F.col("case_close_date").isNotNull()).groupBy(
        F.col("case_close_date").alias("day")).agg(F.count(F.lit(1)).alias("c"))
    span = opened.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"), F.lit(True).alias("in_span"))
    per_day = (days.join(opened, "day", "full").join(closed, "day", "full")
               .select("day", "in_span", F.coalesce("o", F.lit(0)).alias("o"), F.coalesce("c", F.lit(0)).alias("c")))
    running = running_totals(per_day, [F.col("day")], {"opened_to_date": "o", "closed_to_date": "c"})
    running = running.select("day", "in_span", F.col("opened_to_date").cast("long").alias("opened_to_date"),
                             F.col("closed_to_date").cast("long").alias("closed_to_date"))
    return running.where(F.col("in_span")).select(
        "day", "opened_to_date", "closed_to_date", (F.col("opened_to_date") - F.col("closed_to_date")).alias("backlog"))


DAILY_OPEN_BACKLOG_SQL = f"""WITH {sqlparts.FACT_CTES},
span AS (SELECT min(case_create_date) AS lo, max(case_create_date) AS hi FROM fact),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT day,
  CAST((SELECT count(*) FROM fact WHERE case_create_date <= day) AS BIGINT) AS opened_to_date,
  CAST((SELECT count(*) FROM fact WHERE status = 'Closed' AND case_close_date <= day) AS BIGINT) AS closed_to_date,
  CAST((SELECT count(*) FROM fact WHERE case_create_date <= day) - (SELECT count(*) FROM fact WHERE status = 'Closed' AND case_close_date <= day) AS BIGINT) AS backlog
FROM days"""


def survey_response_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of closed cases that received any survey, per category and sub-category."""
    fact = case_fact(spark, base_dir).where(F.col("status") == CLOSED)
    answered = (read_table(spark, base_dir, "survey_history").select(F.col("case_no").alias("s_case_no"))
                .where(F.col("s_case_no").isNotNull()).distinct())
    j = fact.join(answered, fact["case_no"] == answered["s_case_no"], "left")
    out = j.groupBy("category", "sub_category").agg(
        F.count(F.lit(1)).alias("closed_cases"), F.count_if(F.col("s_case_no").isNotNull()).alias("responded"))
    return out.withColumn("response_rate", F.col("responded").cast("double") / F.col("closed_cases"))


SURVEY_RESPONSE_RATE_BY_CATEGORY_SQL = f"""WITH {sqlparts.FACT_CTES}
SELECT category, sub_category, CAST(count(*) AS BIGINT) AS closed_cases,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM survey_history s WHERE s.case_no = fact.case_no)) AS BIGINT) AS responded,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM survey_history s WHERE s.case_no = fact.case_no)) / count(*) AS response_rate
FROM fact WHERE status = 'Closed' GROUP BY category, sub_category"""


def top_products_by_case_count(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most cases, with brand and department.

    ``orderBy().limit()`` runs as a distributed top-k: each partition keeps its own
    k best rows and only those are merged."""
    fact = case_fact(spark, base_dir).where(F.col("product_code").isNotNull())
    counts = fact.groupBy("product_code").agg(F.count(F.lit(1)).alias("cases"))
    top = counts.orderBy(F.col("cases").desc(), F.col("product_code").asc()).limit(k)
    prod = read_table(spark, base_dir, "dim_product").select(F.col("product_id"), "brand", "department")
    # the left side is k rows, so the product lookup never shuffles the dimension
    j = F.broadcast(top).join(prod, top["product_code"] == prod["product_id"], "left")
    w = Window.orderBy(F.col("cases").desc(), F.col("product_code").asc())
    return j.select(F.row_number().over(w).alias("rank"), "product_code", "cases", "brand", "department")


TOP_PRODUCTS_BY_CASE_COUNT_SQL = f"""WITH {sqlparts.FACT_CTES},
c AS (SELECT product_code, CAST(count(*) AS BIGINT) AS cases FROM fact WHERE product_code IS NOT NULL GROUP BY product_code),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY cases DESC, product_code ASC) AS INTEGER) AS rank FROM c)
SELECT t.rank, t.product_code, t.cases, p.brand, p.department FROM t LEFT JOIN dim_product p ON p.product_id = t.product_code
WHERE t.rank <= 10"""


def reopened_case_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of closed cases that were reopened after closing, per category and sub-category.

    A case counts as reopened as in ``quality.reopened_cases``: an exactly-Open event
    later than one of its exactly-Closed events (well-formed times only)."""
    from caseflow.plans.quality import reopened_cases

    fact = case_fact(spark, base_dir).where(F.col("status") == CLOSED)
    reopened = reopened_cases(spark, base_dir).select(F.col("case_no").alias("r_case_no"))
    j = fact.join(reopened, fact["case_no"] == reopened["r_case_no"], "left")
    out = j.groupBy("category", "sub_category").agg(
        F.count(F.lit(1)).alias("closed_cases"), F.count_if(F.col("r_case_no").isNotNull()).alias("reopened"))
    return out.withColumn("reopen_rate", F.col("reopened").cast("double") / F.col("closed_cases"))


REOPENED_CASE_RATE_BY_CATEGORY_SQL = f"""WITH {sqlparts.FACT_CTES},
ev AS (
  SELECT case_no, status, last_modified_timestamp AS t FROM case_history
  WHERE status IN ('Open', 'Closed')
    AND regexp_matches(last_modified_timestamp, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')),
fc AS (SELECT case_no, min(t) AS first_close FROM ev WHERE status = 'Closed' GROUP BY case_no),
reopened AS (SELECT DISTINCT e.case_no FROM ev e JOIN fc ON e.case_no = fc.case_no
             WHERE e.status = 'Open' AND e.t > fc.first_close)
SELECT category, sub_category, CAST(count(*) AS BIGINT) AS closed_cases,
  CAST(count(r.case_no) AS BIGINT) AS reopened, count(r.case_no) / count(*) AS reopen_rate
FROM fact LEFT JOIN reopened r USING (case_no) WHERE status = 'Closed' GROUP BY category, sub_category"""


def agent_resolution_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per creating employee: closed cases, median whole hours to close, and the share of
    answered overall-satisfaction questions (Q4) that were Y, with the employee's manager."""
    from caseflow.functions.timestamps import hours_between

    fact = case_fact(spark, base_dir).where(
        (F.col("status") == CLOSED) & F.col("created_employee_key").isNotNull())
    hours = hours_between("create_timestamp", "last_modified_timestamp")
    per = fact.groupBy("created_employee_key").agg(
        F.count(F.lit(1)).alias("closed_cases"),
        F.median(hours).cast("double").alias("median_hours"),
        F.count_if(F.col("q4").isin("Y", "N")).alias("_answered"),
        F.count_if(F.col("q4") == "Y").alias("_yes"),
    )
    emp = read_table(spark, base_dir, "dim_employee").groupBy("emp_key").agg(F.min("manager").alias("manager"))
    j = per.join(emp, per["created_employee_key"] == emp["emp_key"], "left")
    return j.select(
        "created_employee_key", "closed_cases", "median_hours",
        F.when(F.col("_answered") > 0, F.col("_yes").cast("double") / F.col("_answered")).alias("satisfied_share"),
        "manager",
    )


AGENT_RESOLUTION_SCORECARD_SQL = f"""WITH {sqlparts.FACT_CTES},
e AS (SELECT emp_key, min(manager) AS manager FROM dim_employee GROUP BY emp_key),
p AS (SELECT created_employee_key, CAST(count(*) AS BIGINT) AS closed_cases,
        CAST(median({sqlparts.hours_sql('create_timestamp', 'last_modified_timestamp')}) AS DOUBLE) AS median_hours,
        count(*) FILTER (WHERE q4 IN ('Y', 'N')) AS answered, count(*) FILTER (WHERE q4 = 'Y') AS yes
      FROM fact WHERE status = 'Closed' AND created_employee_key IS NOT NULL GROUP BY created_employee_key)
SELECT p.created_employee_key, p.closed_cases, p.median_hours,
  CASE WHEN answered > 0 THEN yes / answered END AS satisfied_share, e.manager
FROM p LEFT JOIN e ON p.created_employee_key = e.emp_key"""


def agent_resolution_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The agent scorecard rolled up to each employee's top manager: creating employees
    with closed cases, closed cases, median whole hours to close and the share of answered
    Q4 that were Y.  Employees without a resolvable chain (unknown key, cycle) form the
    NULL top.

    Closed cases are first reduced to one row per (employee, hours) with counts, so the
    join with the management chains carries at most one row per distinct hour value of
    an employee; the exact median is taken from those counts (``percentile`` with a
    frequency), not from per-employee medians."""
    from caseflow.functions.timestamps import hours_between

    checkpoint_root(spark)
    fact = case_fact(spark, base_dir).where(
        (F.col("status") == CLOSED) & F.col("created_employee_key").isNotNull())
    per = fact.groupBy("created_employee_key", hours_between("create_timestamp", "last_modified_timestamp").alias("hours")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("q4").isin("Y", "N")).alias("answered"),
        F.count_if(F.col("q4") == "Y").alias("yes"),
    )
    chain = bounded(spark, reporting_chain(read_table(spark, base_dir, "dim_employee")).select("emp_key", "top_key"))
    j = per.join(chain, per["created_employee_key"] == chain["emp_key"], "left")
    out = j.groupBy("top_key").agg(
        F.count_distinct("created_employee_key").alias("employees"),
        F.sum("n").alias("closed_cases"),
        F.percentile("hours", 0.5, F.col("n")).cast("double").alias("median_hours"),
        F.sum("answered").alias("_answered"),
        F.sum("yes").alias("_yes"),
    )
    return out.select(
        "top_key", "employees", "closed_cases", "median_hours",
        F.when(F.col("_answered") > 0, F.col("_yes").cast("double") / F.col("_answered")).alias("satisfied_share"),
    )


AGENT_RESOLUTION_CHAIN_SQL = f"""WITH RECURSIVE {sqlparts.FACT_CTES},
e AS (SELECT emp_key, min(manager) AS manager FROM dim_employee GROUP BY emp_key),
walk(emp_key, cur, depth, path, cyc) AS (
  SELECT emp_key, emp_key, 0, [emp_key], false FROM e
  UNION ALL
  SELECT w.emp_key, m.emp_key, w.depth + 1, list_append(w.path, m.emp_key), list_contains(w.path, m.emp_key)
  FROM walk w JOIN e x ON x.emp_key = w.cur JOIN e m ON m.emp_key = x.manager
  WHERE NOT w.cyc),
chain AS (SELECT emp_key, CASE WHEN bool_or(cyc) THEN NULL ELSE arg_max(cur, depth) END AS top_key
          FROM walk GROUP BY emp_key),
p AS (SELECT created_employee_key, {sqlparts.hours_sql('create_timestamp', 'last_modified_timestamp')} AS hours, q4
      FROM fact WHERE status = 'Closed' AND created_employee_key IS NOT NULL)
SELECT c.top_key, CAST(count(DISTINCT p.created_employee_key) AS BIGINT) AS employees,
  CAST(count(*) AS BIGINT) AS closed_cases, CAST(median(hours) AS DOUBLE) AS median_hours,
  CASE WHEN count(*) FILTER (WHERE q4 IN ('Y', 'N')) > 0
       THEN count(*) FILTER (WHERE q4 = 'Y') / count(*) FILTER (WHERE q4 IN ('Y', 'N')) END AS satisfied_share
FROM p LEFT JOIN chain c ON p.created_employee_key = c.emp_key GROUP BY c.top_key"""


def first_response_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes from case creation to the first status change, per priority label: an
    SLA on response time next to the one on resolution.

    Over all events of a case in ``case_history``: created is the earliest valid
    create_timestamp; the first change is the earliest valid last_modified_timestamp,
    at or after created, of an event whose status is set and is not Open (ignoring
    case and surrounding spaces).  Whole minutes, truncated.  Every mart row counts in
    ``cases``; ``responded`` counts those with a change, and the exact median is over them.

    Both per-case steps are partial aggregations on case_no; the change events meet
    the per-case creation time in a join on case_no, where AQE splits a case with a
    very large share of all events."""
    from caseflow.functions.timestamps import MICROS_PER_MINUTE, parse_timestamp, whole_units_between

    events = read_table(spark, base_dir, "case_history").select(
        "case_no", parse_timestamp("create_timestamp").alias("c"),
        parse_timestamp("last_modified_timestamp").alias("t"), "status")
    created = events.groupBy("case_no").agg(F.min("c").alias("created")).where(F.col("created").isNotNull())
    changes = events.where(
        F.col("status").isNotNull() & (F.lower(F.trim("status")) != "open") & F.col("t").isNotNull()
    ).select(F.col("case_no").alias("e_case_no"), "t")
    first = changes.join(created, changes["e_case_no"] == created["case_no"]).where(
        F.col("t") >= F.col("created")).groupBy("case_no").agg(
        F.min("created").alias("created"), F.min("t").alias("first_change"))
    resp = first.select(
        F.col("case_no").alias("r_case_no"),
        whole_units_between(F.col("created"), F.col("first_change"), MICROS_PER_MINUTE).alias("minutes"))
    mart = support_mart(spark, base_dir).select("case_no", "priority_details")
    j = mart.join(resp, mart["case_no"] == resp["r_case_no"], "left")
    return j.groupBy("priority_details").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count("minutes").alias("responded"),
        F.median("minutes").cast("double").alias("median_minutes"),
    )


FIRST_RESPONSE_MINUTES_SQL = f"""WITH {sqlparts.MART_CTES},
ev AS (SELECT case_no, {sqlparts.ts_sql('create_timestamp')} AS c, {sqlparts.ts_sql('last_modified_timestamp')} AS t, status
       FROM case_history),
cr AS (SELECT case_no, min(c) AS created FROM ev GROUP BY case_no HAVING min(c) IS NOT NULL),
fr AS (SELECT ev.case_no, min(cr.created) AS created, min(ev.t) AS first_change FROM ev JOIN cr ON ev.case_no = cr.case_no
       WHERE ev.status IS NOT NULL AND lower(trim(ev.status)) <> 'open' AND ev.t >= cr.created GROUP BY ev.case_no),
r AS (SELECT case_no, CAST(trunc(date_diff('microsecond', created, first_change) / 60000000.0) AS BIGINT) AS minutes FROM fr)
SELECT m.priority_details, CAST(count(*) AS BIGINT) AS cases, CAST(count(r.minutes) AS BIGINT) AS responded,
  CAST(median(r.minutes) AS DOUBLE) AS median_minutes
FROM mart m LEFT JOIN r ON m.case_no = r.case_no GROUP BY m.priority_details"""


def case_arrivals_by_weekday_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases created per ISO weekday (1 = Monday) and hour of day, with how many of them
    are closed now: the arrival pattern a staffing plan follows.  Cases whose create
    time is not a valid timestamp are left out.  One partial-then-final aggregate over
    at most 168 groups."""
    from caseflow.functions.timestamps import parse_timestamp

    created = parse_timestamp("create_timestamp")
    fact = case_fact(spark, base_dir).select(created.alias("created"), "status").where(F.col("created").isNotNull())
    return fact.groupBy(
        (F.weekday(F.col("created").cast("date")) + 1).alias("weekday"), F.hour("created").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("cases"), F.count_if(F.col("status") == CLOSED).alias("closed"))


CASE_ARRIVALS_BY_WEEKDAY_HOUR_SQL = f"""WITH {sqlparts.FACT_CTES},
c AS (SELECT {sqlparts.ts_sql('create_timestamp')} AS created, status FROM fact)
SELECT CAST(isodow(created) AS INTEGER) AS weekday, CAST(hour(created) AS INTEGER) AS hour,
  CAST(count(*) AS BIGINT) AS cases, CAST(count(*) FILTER (WHERE status = 'Closed') AS BIGINT) AS closed
FROM c WHERE created IS NOT NULL GROUP BY ALL"""


def survey_score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses per scale question (Q1, Q2, Q3, Q5) and score, over every survey row as
    delivered, with whether the score lies on the 1-10 scale; a missing score is its own
    row (score NULL).  Shows how the scale is used and how much of it is out of range.

    The four score columns are unpivoted in place (a generator, no shuffle) and counted
    with a partial-then-final aggregate over at most a few hundred groups."""
    surveys = read_table(spark, base_dir, "survey_history").select("q1", "q2", "q3", "q5")
    long = surveys.unpivot([], ["q1", "q2", "q3", "q5"], "question", "score")
    out = long.groupBy(F.upper("question").alias("question"), "score").agg(F.count(F.lit(1)).alias("responses"))
    return out.withColumn("on_scale", F.col("score").between(1, 10))


SURVEY_SCORE_DISTRIBUTION_SQL = """WITH l AS (
  SELECT 'Q1' AS question, q1 AS score FROM survey_history UNION ALL
  SELECT 'Q2', q2 FROM survey_history UNION ALL
  SELECT 'Q3', q3 FROM survey_history UNION ALL
  SELECT 'Q5', q5 FROM survey_history)
SELECT question, score, CAST(count(*) AS BIGINT) AS responses, score BETWEEN 1 AND 10 AS on_scale
FROM l GROUP BY question, score"""


def channel_resolution_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed cases, exact median and exact 90th percentile (linear interpolation) of
    whole hours to close per communication channel and priority label.

    Both percentiles come from one value-count map per group, merged across partitions,
    so memory follows the distinct hour values of a group, not its rows."""
    mart = support_mart(spark, base_dir).where(F.col("hours_to_close").isNotNull())
    out = mart.groupBy("communication_mode", "priority_details").agg(
        F.count(F.lit(1)).alias("closed_cases"),
        F.percentile("hours_to_close", [0.5, 0.9]).alias("_p"),
    )
    return out.select("communication_mode", "priority_details", "closed_cases",
                      F.col("_p")[0].cast("double").alias("median_hours"),
                      F.col("_p")[1].cast("double").alias("p90_hours"))


CHANNEL_RESOLUTION_HOURS_SQL = f"""WITH {sqlparts.MART_CTES}
SELECT communication_mode, priority_details, CAST(count(*) AS BIGINT) AS closed_cases,
  CAST(quantile_cont(hours_to_close, 0.5) AS DOUBLE) AS median_hours,
  CAST(quantile_cont(hours_to_close, 0.9) AS DOUBLE) AS p90_hours
FROM mart WHERE hours_to_close IS NOT NULL GROUP BY communication_mode, priority_details"""


def monthly_satisfaction_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per close month (its first day and the calendar's month name): closed cases with an
    answered overall-satisfaction question (Q4 labelled Positive or Negative), how many
    were Positive, and that share.  Cases without a close date are left out."""
    mart = support_mart(spark, base_dir).where(
        (F.col("status") == CLOSED) & F.col("case_close_date").isNotNull()
        & F.col("Overall_Feedback").isin(NEGATIVE, POSITIVE))
    out = mart.groupBy(F.trunc("case_close_date", "month").alias("month_start"), "case_close_month").agg(
        F.count(F.lit(1)).alias("answered"), F.count_if(F.col("Overall_Feedback") == POSITIVE).alias("positive"))
    return out.withColumn("positive_share", F.col("positive").cast("double") / F.col("answered"))


MONTHLY_SATISFACTION_TREND_SQL = f"""WITH {sqlparts.MART_CTES}
SELECT CAST(date_trunc('month', case_close_date) AS DATE) AS month_start, case_close_month,
  CAST(count(*) AS BIGINT) AS answered, CAST(count(*) FILTER (WHERE Overall_Feedback = 'Positive') AS BIGINT) AS positive,
  count(*) FILTER (WHERE Overall_Feedback = 'Positive') / count(*) AS positive_share
FROM mart WHERE status = 'Closed' AND case_close_date IS NOT NULL AND Overall_Feedback IN ('Negative', 'Positive')
GROUP BY ALL"""
