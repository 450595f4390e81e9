"""Dimension lookups for the reporting mart.

A dimension is broadcast only after a bounded row count proves it small
(``spark.caseflow.broadcastMaxRows``); a larger one is joined by shuffle, where
AQE may still switch strategy at run time or split a hot key.  Lookups are left
joins, so a missing key gives NULLs and a duplicated key multiplies rows, as a
relational left join does.

Dimensions that are looked up as a chain (category then priority, employee then
manager, call centre then country) are joined to each other first, while they are
small, so the event-sized side passes through each join once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.config import broadcast_max_rows
from caseflow.functions.feedback import checked_scale_bounds, feedback_columns
from caseflow.functions.timestamps import hours_between
from caseflow.schemas import CLOSED, MART_COLUMNS


def bounded(spark: SparkSession, dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim`` unchanged.

    The check reads at most max_rows + 1 rows, so it costs little even when the
    dimension turns out to be large.
    """
    return bounded_all(spark, {"dim": dim}, max_rows)["dim"]


def bounded_all(spark: SparkSession, dims: dict, max_rows: int | None = None) -> dict:
    """``bounded`` for several dimensions, with all the row-count checks in one Spark job."""
    limit = broadcast_max_rows(spark) if max_rows is None else max_rows
    names = list(dims)
    counts = [dims[n].limit(limit + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
              for i, n in enumerate(names)]
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    sizes = {names[r["i"]]: r["n"] for r in union.collect()}
    return {n: (F.broadcast(d) if sizes[n] <= limit else d) for n, d in dims.items()}


def category_priority(category: DataFrame, priority: DataFrame) -> DataFrame:
    """(category_key, sub_category_key) -> priority key, label, severity and SLA hours."""
    p = priority.select(
        F.col("priority_key"),
        F.col("priority").alias("priority_details"),
        F.col("severity"),
        F.col("sla").cast("int").alias("sla_hours"),
    )
    c = category.select("category_key", "sub_category_key", "priority")
    return c.join(p, c["priority"] == p["priority_key"], "left").drop("priority_key")


def employee_with_manager(employee: DataFrame) -> DataFrame:
    """emp_key -> own names and the names of the manager one level up."""
    e = employee.select("emp_key", F.col("first_name").alias("employe_first_name"),
                        F.col("last_name").alias("employe_last_name"), "manager")
    m = employee.select(F.col("emp_key").alias("m_key"), F.col("first_name").alias("manager_first_name"),
                        F.col("last_name").alias("manager_last_name"))
    return e.join(m, e["manager"] == m["m_key"], "left").drop("m_key", "manager")


def call_center_with_country(call_center: DataFrame, country: DataFrame) -> DataFrame:
    """call_center_id -> vendor and the name of the centre's country (upper-cased alpha_2 match)."""
    cc = call_center.select("call_center_id", "call_center_vendor", F.col("country").alias("cc_country"))
    k = country.select(F.upper("alpha_2").alias("cc_alpha_2"), F.col("name").alias("call_center_country"))
    return cc.join(k, cc["cc_country"] == k["cc_alpha_2"], "left").drop("cc_alpha_2", "cc_country")


def prepare_lookups(spark: SparkSession, dims: dict) -> dict:
    """The mart's lookup tables, each broadcast if its size check allows, and the
    question bounds.  Prepare once and pass to ``build_mart`` when building repeatedly
    (for example once per micro-batch) over the same dimensions."""
    small = bounded_all(spark, {
        "cat": category_priority(dims["dim_category"], dims["dim_priority"]),
        "emp": employee_with_manager(dims["dim_employee"]),
        "prod": dims["dim_product"].select("product_id", "department", "brand", "commodity_desc", "sub_commodity_desc"),
        "cal": dims["dim_calendar"].select("calendar_date", "week_name", "month_name", "quarter_name"),
        "center": call_center_with_country(dims["dim_call_center"], dims["dim_country"]),
        "country": dims["dim_country"].select(F.upper("alpha_2").alias("alpha_2_uc"), F.col("name").alias("case_country")),
    })
    small["bounds"] = checked_scale_bounds(dims["dim_question"])
    return small


def build_mart(spark: SparkSession, fact: DataFrame, dims: dict, lookups: dict | None = None) -> DataFrame:
    """The 35-column reporting mart: each fact row with its dimension attributes,
    hours to close and five feedback labels.

    ``dims`` maps dim_category, dim_priority, dim_employee, dim_product,
    dim_calendar, dim_call_center, dim_country and dim_question to DataFrames.
    Fails when a question id appears twice.
    """
    lookups = lookups or prepare_lookups(spark, dims)
    bounds = lookups["bounds"]
    cat, emp, prod, cal, center, country = (lookups[k] for k in ("cat", "emp", "prod", "cal", "center", "country"))

    f = fact.alias("f")
    # employee and product are the lookups that may be too large to broadcast; joining
    # them first keeps the rows they shuffle free of the other lookups' columns
    df = f.join(emp, F.col("f.created_employee_key") == emp["emp_key"], "left")
    df = df.join(prod, F.col("f.product_code") == prod["product_id"], "left")
    df = df.join(cat, (F.col("f.category") == cat["category_key"]) & (F.col("f.sub_category") == cat["sub_category_key"]), "left")
    open_cal = cal.select(F.col("calendar_date").alias("open_date"), F.col("week_name").alias("case_open_week"),
                          F.col("month_name").alias("case_open_month"), F.col("quarter_name").alias("case_open_quarter"))
    close_cal = cal.select(F.col("calendar_date").alias("close_date_k"), F.col("week_name").alias("case_close_week"),
                           F.col("month_name").alias("case_close_month"), F.col("quarter_name").alias("case_close_quarter"))
    df = df.join(open_cal, F.col("f.case_create_date") == open_cal["open_date"], "left")
    df = df.join(close_cal, F.col("f.case_close_date") == close_cal["close_date_k"], "left")
    df = df.join(center, F.col("f.call_center_id") == center["call_center_id"], "left")
    df = df.join(country, F.col("f.country_cd") == country["alpha_2_uc"], "left")

    hours = F.when(F.col("f.status") == F.lit(CLOSED),
                   hours_between(F.col("f.create_timestamp"), F.col("f.last_modified_timestamp")))
    labels = feedback_columns(bounds, {q: F.col(f"f.q{q[1]}") for q in ("Q1", "Q2", "Q3", "Q4", "Q5")})
    out = df.select(
        F.col("f.case_no"), F.col("f.create_timestamp"), F.col("f.last_modified_timestamp"), F.col("f.status"),
        F.col("f.communication_mode"), F.col("f.case_close_date"), F.col("f.survey_date"), F.col("f.case_create_date"),
        F.col("priority"), F.col("priority_details"), F.col("severity"), F.col("sla_hours"),
        hours.cast("int").alias("hours_to_close"),
        "employe_first_name", "employe_last_name", "manager_first_name", "manager_last_name",
        "department", "brand", "commodity_desc", "sub_commodity_desc",
        *labels,
        "case_open_week", "case_open_month", "case_open_quarter",
        "case_close_week", "case_close_month", "case_close_quarter",
        "call_center_vendor", "call_center_country", "case_country",
    )
    return out.select(*MART_COLUMNS)
