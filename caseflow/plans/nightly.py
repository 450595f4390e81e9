"""The nightly load: every warehouse layer is written, and the next one reads what was written.

    sources -> eight dimensions
    history, live event stores -> case_daily, survey_daily -> case_fact -> support_mart

The daily tables are filled from history once; from then on a night rewrites only the dates that its live
events touch.  A stopped load is run again: it first ends what it had begun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.config import scratch_path
from caseflow.operators import cases as case_ops
from caseflow.operators.lookups import build_mart
from caseflow.plans import daily, warehouse
from caseflow.plans.live import LIVE_MART_REFRESH_SQL
from caseflow.schemas import CASE_FIELDS, DIMENSIONS, FACT_COLUMNS, SURVEY_FIELDS
from caseflow.sinks.loads import LOADED, Warehouse
from caseflow.sinks.tables import settings
from caseflow.sources.tables import read_table

# Daily table -> partition column and the columns that make an event.
DAILY = {"case_daily": ("create_date", CASE_FIELDS), "survey_daily": ("survey_date", SURVEY_FIELDS)}
TABLES = [*DIMENSIONS, *DAILY, "case_fact", "support_mart"]


def load_dimensions(tables: Warehouse, sources: dict[str, DataFrame]) -> None:
    """Stamped snapshots of the dimensions."""
    tables.replace({name: source.withColumn("row_insertion_dttm", F.current_timestamp()) for name, source in sources.items()})


def load_daily(tables: Warehouse, name: str, live: DataFrame, history: DataFrame | None = None) -> None:
    """Merges live rows into a daily table; history rows of the dates they touch stay.

    ``history`` fills the table before its first live load and isn't read later.
    """
    date, fields = DAILY[name]
    tables.finish(name, live.schema, date)
    first = tables.last(name) is None
    if first and history is None:
        tables.replace({name: live}, date)
        return
    if first:
        tables.replace({name: history.select(*live.columns)}, date)
    # one value per calendar day; a filter on them reads only their partitions
    days = [r[0] for r in live.select(date).distinct().collect()]
    if not days:
        return
    touched = F.col(date).isin([d for d in days if d is not None])
    if None in days:
        touched = F.coalesce(touched, F.lit(False)) | F.col(date).isNull()
    current = tables.read(name, live.schema).where(touched).select(*live.columns)
    tables.replace_partitions(name, date, current, lambda old: daily.merge_daily(old, live, date, fields))


def load_fact(tables: Warehouse) -> None:
    """The case fact from both daily tables."""
    cases, surveys = (tables.read(name) for name in DAILY)
    tables.replace({"case_fact": case_ops.build_fact(cases, surveys)}, "case_create_date")


def load_mart(tables: Warehouse) -> None:
    """The mart from the written fact and dimensions."""
    fact = tables.read("case_fact").select(*FACT_COLUMNS)
    tables.replace({"support_mart": build_mart(tables.spark, fact, {name: tables.read(name) for name in DIMENSIONS})})


def run_nightly(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """The whole load from the source tables into the warehouse at ``root``; returns each table's row count."""
    tables = Warehouse(spark, root)
    load_dimensions(tables, {name: read_table(spark, base_dir, name) for name in DIMENSIONS})
    load_daily(tables, "case_daily", daily.load_case_daily(spark, base_dir), warehouse.backfill_case_history(spark, base_dir))
    load_daily(tables, "survey_daily", daily.load_survey_daily(spark, base_dir), warehouse.backfill_survey_history(spark, base_dir))
    load_fact(tables)
    load_mart(tables)
    return loaded_counts(tables)


def loaded_counts(tables: Warehouse) -> DataFrame:
    """(table_name, expected_rows): the rows that each table's last load left in it."""
    loads = tables.log().where(F.col("step") == LOADED)
    return loads.groupBy("table_name").agg(F.max_by("row_count", "noted_at").alias("expected_rows"))


def verify_layers(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, expected_rows, stored_rows, passed): whether each stored table holds what its last load left.

    Rows are counted from the files' footers, so no column is read.  A table that is missing or can't be read has no
    stored_rows and doesn't pass; nor does one that was never loaded.
    """
    tables = Warehouse(spark, root)
    stored = spark.createDataFrame([(name, _stored_rows(tables, name)) for name in TABLES], "table_name string, stored_rows bigint")
    passed = F.coalesce(F.col("expected_rows") == F.col("stored_rows"), F.lit(False))
    return stored.join(loaded_counts(tables), "table_name", "left").select("table_name", "expected_rows", "stored_rows", passed.alias("passed"))


def count_from_footers(tables: Warehouse, name: str) -> DataFrame:
    """A table's row count as the files' footers give it."""
    return tables.read(name).agg(F.count(F.lit(1)).alias("n"))


def _stored_rows(tables: Warehouse, name: str) -> int | None:
    # only the newer file readers answer a count from footers
    with settings(tables.spark, {"spark.sql.sources.useV1SourceList": "", f"spark.sql.{tables.fmt}.aggregatePushdown": "true"}):
        try:
            return count_from_footers(tables, name).first()["n"]
        except Exception as error:  # whatever keeps a table from being read is what this check is for
            print(f"{name} can't be counted: {error}")
            return None


def run_nightly_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reporting mart as a first nightly load into a new warehouse leaves it."""
    root = scratch_path(spark, "warehouse")
    run_nightly(spark, base_dir, root)
    return Warehouse(spark, root).read("support_mart")


# the mart over history and live rows together
RUN_NIGHTLY_WAREHOUSE_SQL = LIVE_MART_REFRESH_SQL
