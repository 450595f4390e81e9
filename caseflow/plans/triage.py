"""Reports for triage: what is open, how long cases take, when customers answer, and what suddenly rises."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions.timestamps import MICROS_PER_HOUR, hours_between, micros_between, parse_timestamp, whole_units_between
from caseflow.operators.lookups import bounded, category_priority
from caseflow.plans import sqlparts
from caseflow.plans.warehouse import case_fact
from caseflow.schemas import CLOSED, OPEN
from caseflow.sources.tables import read_table

# Reporting time of the backlog and of the curve, as wall-clock time.
REPORT_TIME = dt.datetime(2026, 1, 1)


def labelled_cases(spark: SparkSession, base_dir: str, at: dt.datetime) -> DataFrame:
    """Cases not created after ``at``, once per priority label: created, closed (NULL while open) and is_open, as of ``at``."""
    category = category_priority(read_table(spark, base_dir, "dim_category"), read_table(spark, base_dir, "dim_priority"))
    keys = ["category", "sub_category"]
    labels = category.select(F.col("category_key").alias("category"), F.col("sub_category_key").alias("sub_category"), "priority_details").distinct()
    now = F.lit(at.isoformat(" ")).cast("timestamp_ntz")
    cases = case_fact(spark, base_dir).select(
        "case_no", "status", *keys, parse_timestamp("create_timestamp").alias("created"), parse_timestamp("last_modified_timestamp").alias("modified"))
    cases = cases.where(F.col("created").isNull() | (F.col("created") <= now)).join(bounded(spark, labels), keys, "left")
    closed = F.col("status") == CLOSED
    is_open = F.coalesce((F.col("status") == OPEN) | (closed & (F.col("modified") > now)), F.lit(False))
    return cases.select("priority_details", "created", F.when(closed & (F.col("modified") <= now), F.col("modified")).alias("closed"),
                        is_open.alias("is_open"), now.alias("now"))


_LABELLED_SQL = f"""{sqlparts.FACT_CTES},
labels AS (SELECT DISTINCT c.category_key, c.sub_category_key, p.priority AS priority_details
  FROM dim_category c LEFT JOIN dim_priority p ON c.priority = p.priority_key),
timed AS (SELECT l.priority_details, status, {sqlparts.ts_sql('create_timestamp')} AS created, {sqlparts.ts_sql('last_modified_timestamp')} AS modified,
    TIMESTAMP '{REPORT_TIME}' AS now
  FROM fact f LEFT JOIN labels l ON f.category = l.category_key AND f.sub_category = l.sub_category_key),
labelled AS (SELECT priority_details, created, now, CASE WHEN status = 'Closed' AND modified <= now THEN modified END AS closed,
    status = 'Open' OR (status = 'Closed' AND coalesce(modified > now, false)) AS is_open
  FROM timed WHERE created IS NULL OR created <= now)"""


def backlog_age_bands(spark: SparkSession, base_dir: str, at: dt.datetime = REPORT_TIME) -> DataFrame:
    """Open cases per priority label and age; an age of exactly 1, 7 or 30 days belongs to the older band."""
    days = micros_between(F.col("created"), F.col("now")) / (24 * MICROS_PER_HOUR)
    band = (F.when(days.isNull(), None).when(days < 1, "under 1 day").when(days < 7, "1-7 days").when(days < 30, "7-30 days")
            .otherwise("over 30 days"))
    cases = labelled_cases(spark, base_dir, at).where("is_open")
    return cases.groupBy("priority_details", band.alias("age_band")).agg(F.count(F.lit(1)).alias("open_cases"))


BACKLOG_AGE_BANDS_SQL = f"""WITH {_LABELLED_SQL}
SELECT priority_details, CASE WHEN created > now - INTERVAL 1 DAY THEN 'under 1 day' WHEN created > now - INTERVAL 7 DAY THEN '1-7 days'
    WHEN created > now - INTERVAL 30 DAY THEN '7-30 days' WHEN created IS NOT NULL THEN 'over 30 days' END AS age_band, count(*) AS open_cases
FROM labelled WHERE is_open GROUP BY ALL"""


def time_to_close_curve(spark: SparkSession, base_dir: str, at: dt.datetime = REPORT_TIME) -> DataFrame:
    """Share of cases still open after each number of hours, per priority label (Kaplan-Meier estimate).

    A case that is still open counts as at risk up to its age.  Cases of other statuses, without a valid time, or
    closed before their creation are left out.
    """
    cases = labelled_cases(spark, base_dir, at).where("is_open or closed >= created").where("created is not null")
    hours = whole_units_between(F.col("created"), F.coalesce("closed", "now"), MICROS_PER_HOUR).cast("int").alias("hours")
    # one row per label and hour from here on
    ends = cases.groupBy("priority_details", hours).agg(F.count(F.lit(1)).alias("ended"), F.count_if(~F.col("is_open")).alias("closed_cases"))
    later = Window.partitionBy("priority_details").orderBy(F.desc("hours"))
    earlier = Window.partitionBy("priority_details").orderBy("hours")
    at_risk = ends.withColumn("at_risk", F.sum("ended").over(later)).where("closed_cases > 0")
    share = F.product(1 - F.col("closed_cases") / F.col("at_risk")).over(earlier)
    return at_risk.select("priority_details", "hours", "at_risk", "closed_cases", share.alias("still_open_share"))


TIME_TO_CLOSE_CURVE_SQL = f"""WITH {_LABELLED_SQL},
lasting AS (SELECT priority_details, is_open, CAST(floor(date_diff('microsecond', created, coalesce(closed, now)) / 3600000000.0) AS INTEGER) AS hours
  FROM labelled WHERE created IS NOT NULL AND (is_open OR closed >= created)),
ends AS (SELECT priority_details, hours, count(*) AS ended, count(*) FILTER (WHERE NOT is_open) AS closed_cases FROM lasting GROUP BY ALL),
risk AS (SELECT *, CAST(sum(ended) OVER (PARTITION BY priority_details ORDER BY hours DESC) AS BIGINT) AS at_risk FROM ends)
SELECT priority_details, hours, at_risk, closed_cases,
  product(1 - closed_cases / at_risk) OVER (PARTITION BY priority_details ORDER BY hours) AS still_open_share
FROM risk WHERE closed_cases > 0"""


def survey_response_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median whole hours from closing a case to its first survey, per communication channel."""
    lag = hours_between("last_modified_timestamp", "survey_timestamp").alias("lag")
    # only exactly closed cases carry a survey in the fact
    lags = case_fact(spark, base_dir).where(F.col("status") == CLOSED).select("communication_mode", lag).where("lag is not null")
    return lags.groupBy("communication_mode").agg(F.count(F.lit(1)).alias("surveyed_cases"), F.percentile("lag", F.lit(0.5)).alias("median_lag_hours"))


SURVEY_RESPONSE_LAG_SQL = f"""WITH {sqlparts.FACT_CTES},
lags AS (SELECT communication_mode, {sqlparts.hours_sql('last_modified_timestamp', 'survey_timestamp')} AS lag FROM fact WHERE status = 'Closed')
SELECT communication_mode, count(*) AS surveyed_cases, CAST(median(lag) AS DOUBLE) AS median_lag_hours FROM lags WHERE lag IS NOT NULL GROUP BY ALL"""


def new_case_spikes(created: DataFrame, weeks: int = 8, min_cases: int = 5, factor: float = 4.0) -> DataFrame:
    """Days on which a series (kind, item, day: one row per new case) rises far above its usual level.

    A day is compared with the same weekday of the ``weeks`` before it, so a weekly pattern is usual; days without a
    case count as 0, and days before the first day of the table not at all (at least half of the weeks must be there).
    The usual level is their median.  The spread is their median distance from it, scaled to a standard deviation, and
    at least that of a random count (its square root, or 1).  A spike is ``factor`` spreads above the usual level and
    has ``min_cases`` or more.
    """
    counts = created.where("day is not null").groupBy("kind", "item", "day").agg(F.count(F.lit(1)).alias("new_cases"))
    first = created.agg(F.min("day").alias("first_day"))
    weeks_back = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("back")
    # only days that can be a spike look back, so no series is filled up day by day
    asked = counts.where(F.col("new_cases") >= min_cases).select("*", weeks_back).withColumn("before", F.expr("date_sub(day, 7 * back)"))
    asked = asked.join(F.broadcast(first), F.col("before") >= F.col("first_day"))
    earlier = counts.select("kind", "item", F.col("day").alias("before"), F.col("new_cases").alias("then"))
    levels = asked.join(earlier, ["kind", "item", "before"], "left").groupBy("kind", "item", "day", "new_cases").agg(
        F.sort_array(F.collect_list(F.coalesce("then", F.lit(0)))).alias("levels")).where(F.size("levels") * 2 >= weeks)
    usual = _median(F.col("levels"))
    apart = _median(F.sort_array(F.transform("levels", lambda n: F.abs(n - F.col("usual_cases")))))
    spread = F.greatest(1.4826 * apart, F.sqrt("usual_cases"), F.lit(1.0))
    found = levels.withColumn("usual_cases", usual).withColumn("spread", spread)
    score = (F.col("new_cases") - F.col("usual_cases")) / F.col("spread")
    return found.select("kind", "item", "day", "new_cases", "usual_cases", score.alias("spreads_above")).where(F.col("spreads_above") >= factor)


def _median(ordered):
    n = F.size(ordered)
    return (F.get(ordered, ((n - 1) / 2).cast("int")) + F.get(ordered, (n / 2).cast("int"))) / F.lit(2.0)


def detect_case_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products and categories with a sudden rise in new cases, with what the dimensions say about them."""
    cases = case_fact(spark, base_dir).select("product_code", "category", F.col("case_create_date").alias("day"))
    series = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).alias("item")) for kind, c in (("product", "product_code"), ("category", "category")))))
    spikes = new_case_spikes(cases.select(series.alias("s"), "day").select("s.*", "day").where("item is not null"))
    products = read_table(spark, base_dir, "dim_product").select(
        F.lit("product").alias("kind"), F.col("product_id").alias("item"), F.concat_ws(", ", "brand", "commodity_desc").alias("description"))
    categories = read_table(spark, base_dir, "dim_category").groupBy(F.lit("category").alias("kind"), F.col("category_key").alias("item")).agg(
        F.array_join(F.array_sort(F.collect_set("sub_category_key")), ", ").alias("description"))
    return spikes.join(products.unionByName(categories), ["kind", "item"], "left").select(
        "kind", "item", "description", "day", "new_cases", "usual_cases", "spreads_above")
