"""Jobs that write tables: replacement, partition survival, staging and feed state."""

import datetime as dt
import os

from pyspark.sql import functions as F

from caseflow.plans import daily, quality, warehouse
from caseflow.schemas import CASE_DAILY_COLUMNS, SURVEY_HISTORY_SCHEMA
from caseflow.sinks import tables as sink
from caseflow.sources import delimited
from caseflow.sources.tables import read_table


def test_overwrite_partitions_keeps_other_partitions(spark, scratch):
    path = os.path.join(scratch, "t")
    a = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02"), (3, None)], "v int, d string") \
        .withColumn("d", F.col("d").cast("date"))
    sink.overwrite_partitions(a, path, "d")
    b = spark.createDataFrame([(9, "2024-01-02")], "v int, d string").withColumn("d", F.col("d").cast("date"))
    sink.overwrite_partitions(b, path, "d")
    got = sorted((r["v"], r["d"]) for r in spark.read.orc(path).collect())
    assert got == [(1, dt.date(2024, 1, 1)), (3, None), (9, dt.date(2024, 1, 2))]


def test_backfill_jobs_round_trip(spark, odd, scratch):
    warehouse.run_backfill_cases(spark, odd, os.path.join(scratch, "stage_c"), os.path.join(scratch, "case_daily"))
    warehouse.run_backfill_surveys(spark, odd, os.path.join(scratch, "stage_s"), os.path.join(scratch, "survey_daily"))
    cases = spark.read.orc(os.path.join(scratch, "case_daily")).drop("row_insertion_dttm")
    want = warehouse.backfill_case_history(spark, odd).drop("row_insertion_dttm")
    assert cases.select(*want.columns).exceptAll(want).count() == 0 and cases.count() == want.count()
    surveys = spark.read.orc(os.path.join(scratch, "survey_daily")).drop("row_insertion_dttm")
    want_s = warehouse.backfill_survey_history(spark, odd).drop("row_insertion_dttm")
    assert surveys.count() == want_s.count()
    assert surveys.select(*want_s.columns).exceptAll(want_s).count() == 0


def test_delimited_staging_survives_commas_quotes_breaks_and_nulls(spark, scratch):
    # made-up survey rows with separators and quotes inside values
    rows = [("S-1,2", "c\"1", "2024-01-01 00:00:00", 1, None, 3, "", 5), (None, "c2", None, None, 2, None, " Y ", None)]
    df = spark.createDataFrame(rows, SURVEY_HISTORY_SCHEMA)
    path = os.path.join(scratch, "stage")
    sink.write_delimited(df, path)
    back = delimited.read_delimited(spark, path, SURVEY_HISTORY_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_fact_partitions_replace_and_survive(spark, sf0001, scratch):
    path = os.path.join(scratch, "fact")
    fact = warehouse.build_case_survey_fact(spark, sf0001)
    warehouse.run_build_fact(fact, path)
    some = fact.where(F.col("case_create_date") == F.lit("2023-06-01").cast("date"))
    warehouse.run_build_fact(some, path)
    back = spark.read.orc(path)
    assert back.count() == fact.count()
    assert back.select(*fact.columns).exceptAll(fact).count() == 0


def test_live_load_does_not_erase_history_of_the_same_dates(spark, sf0001, scratch):
    table, stage = os.path.join(scratch, "case_daily"), os.path.join(scratch, "merge_stage")
    history = warehouse.backfill_case_history(spark, sf0001)
    sink.replace_table(history, table, partition_by="create_date")
    live = daily.load_case_daily(spark, sf0001)
    daily.run_load_case_daily(spark, live, table, stage)
    daily.run_load_case_daily(spark, live, table, os.path.join(scratch, "merge_stage2"))  # a repeated run
    got = spark.read.orc(table).select(*CASE_DAILY_COLUMNS).drop("row_insertion_dttm")
    want = daily.merge_daily(history, live).drop("row_insertion_dttm")
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_validation_jobs_split_rows(spark, odd, scratch):
    passed = quality.run_validate_cases(spark, odd, os.path.join(scratch, "q_cases"))
    rejected = spark.read.orc(os.path.join(scratch, "q_cases"))
    assert passed.count() + rejected.count() == read_table(spark, odd, "case_history").count()
    passed_s = quality.run_validate_surveys(spark, odd, os.path.join(scratch, "q_surveys"))
    rejected_s = spark.read.orc(os.path.join(scratch, "q_surveys"))
    assert passed_s.count() + rejected_s.count() == read_table(spark, odd, "survey_history").count()


def test_reconcile_report_is_written_with_run_time(spark, sf0001, scratch):
    path = os.path.join(scratch, "recon")
    quality.run_reconcile(spark, sf0001, path)
    rows = spark.read.orc(path).collect()
    assert len(rows) == 4 and all(r["run_time"] is not None for r in rows)


def test_dimension_snapshot_replaces_table(spark, sf0001, scratch):
    path = os.path.join(scratch, "dim")
    warehouse.run_load_dimension(read_table(spark, sf0001, "dim_country"), path)
    warehouse.run_load_dimension(read_table(spark, sf0001, "dim_country"), path)
    back = spark.read.orc(path)
    assert back.count() == read_table(spark, sf0001, "dim_country").count()
    assert back.select("row_insertion_dttm").distinct().count() == 1


def test_catalog_partition_overwrite_keeps_other_partitions(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("d", T.StringType())])
    sink.ensure_table(spark, "part_check", schema, partition_by="d", recreate=True)
    sink.overwrite_table_partitions(spark.createDataFrame([(1, "a"), (2, "b")], schema), "part_check")
    sink.overwrite_table_partitions(spark.createDataFrame([(3, "b")], schema), "part_check")
    assert sorted(tuple(r) for r in spark.table("part_check").collect()) == [(1, "a"), (3, "b")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"
    sink.ensure_table(spark, "part_check", schema, partition_by="d")  # present: left alone
    assert spark.table("part_check").count() == 2


def test_reconcile_against_expected_counts(spark, sf0001):
    counts = {r["table_name"]: r["row_count"] for r in quality.table_row_counts(spark, sf0001).collect()}
    expected = {"case_fact": counts["case_fact"], "support_mart": counts["support_mart"] + 1}
    got = {r["table_name"]: r["passed"] for r in quality.reconcile_expected(spark, sf0001, expected).collect()}
    assert got == {"case_fact": True, "support_mart": False}


def test_interval_table_rerun_replaces_touched_cases(spark, sf0001, scratch):
    from caseflow.plans import reports

    path = os.path.join(scratch, "intervals")
    full = reports.case_status_intervals(spark, sf0001)
    reports.run_case_status_intervals(spark, full, path, buckets=8)
    some = full.where(F.col("case_no").endswith("7"))
    reports.run_case_status_intervals(spark, some, path, buckets=8)
    reports.run_case_status_intervals(spark, some, path, buckets=8)
    back = spark.read.parquet(path).drop("bucket")
    assert back.count() == full.count() and back.exceptAll(full).count() == 0


def test_incremental_fact_upsert_equals_full_rebuild(spark, sf0001, scratch):
    from caseflow.operators import cases as case_ops

    path, stage = os.path.join(scratch, "fact"), os.path.join(scratch, "stage")
    cases_h = warehouse.backfill_case_history(spark, sf0001)
    surveys_h = warehouse.backfill_survey_history(spark, sf0001)
    warehouse.run_build_fact(case_ops.build_fact(cases_h, surveys_h), path)
    cases_new, surveys_new = daily.load_case_daily(spark, sf0001), daily.load_survey_daily(spark, sf0001)
    daily.run_merge_fact(spark, path, stage, cases_h, surveys_h, cases_new, surveys_new)
    want = daily.merge_fact_incrementally(spark, sf0001)
    got = spark.read.orc(path).select(*want.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    # a rerun with no new data changes nothing
    daily.run_merge_fact(spark, path, stage + "2", cases_h, surveys_h, cases_new.limit(0), surveys_new.limit(0))
    again = spark.read.orc(path).select(*want.columns)
    assert again.count() == want.count() and again.exceptAll(want).count() == 0


def test_survey_daily_load_replaces_only_present_dates(spark, sf0001, scratch):
    path = os.path.join(scratch, "survey_daily")
    history = warehouse.backfill_survey_history(spark, sf0001)
    sink.replace_table(history, path, partition_by="survey_date")
    live = daily.load_survey_daily(spark, sf0001)
    daily.run_load_survey_daily(live, path)
    cols = [c for c in history.columns if c != "row_insertion_dttm"]
    live_dates = live.select(F.col("survey_date").alias("d")).distinct()
    kept = history.join(live_dates, history["survey_date"].eqNullSafe(live_dates["d"]), "left_anti")
    want = kept.select(*cols).unionByName(live.select(*cols))
    got = spark.read.orc(path).select(*cols)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_reports_read_built_layers_when_named(spark, sf0001, scratch):
    from caseflow.plans import reports

    fact_path, mart_path = os.path.join(scratch, "fact"), os.path.join(scratch, "mart")
    warehouse.run_build_fact(warehouse.build_case_survey_fact(spark, sf0001), fact_path)
    warehouse.run_build_mart(warehouse.build_support_mart(spark, sf0001), mart_path)
    want_daily = reports.daily_cases_by_channel(spark, sf0001).collect()
    want_sla = reports.sla_breach_by_priority(spark, sf0001).collect()
    spark.conf.set(warehouse.FACT_PATH_KEY, fact_path)
    spark.conf.set(warehouse.MART_PATH_KEY, mart_path)
    try:
        assert sorted(reports.daily_cases_by_channel(spark, sf0001).collect(), key=str) == sorted(want_daily, key=str)
        assert sorted(reports.sla_breach_by_priority(spark, sf0001).collect(), key=str) == sorted(want_sla, key=str)
        assert "orc" in reports.daily_cases_by_channel(spark, sf0001)._jdf.queryExecution().toString().lower()
    finally:
        spark.conf.unset(warehouse.FACT_PATH_KEY)
        spark.conf.unset(warehouse.MART_PATH_KEY)


def test_command_line_runs_a_job_and_a_report(spark, sf0001, scratch):
    from caseflow.__main__ import main

    main(["fact", "--base", sf0001, "--warehouse", scratch])
    main(["report", "case_status_counts", "--base", sf0001, "--out", os.path.join(scratch, "counts")])
    assert spark.read.orc(os.path.join(scratch, "case_fact")).count() == warehouse.build_case_survey_fact(
        spark, sf0001).count()
    assert spark.read.parquet(os.path.join(scratch, "counts")).count() == 1


def test_command_line_loads_every_dimension(spark, sf0001, scratch):
    from caseflow.__main__ import main
    from caseflow.plans.warehouse import dimensions

    main(["dimensions", "--base", sf0001, "--warehouse", scratch])
    for name, source in dimensions(spark, sf0001).items():
        loaded = spark.read.orc(f"{scratch}/{name}")
        assert loaded.columns == [*source.columns, "row_insertion_dttm"]
        assert loaded.count() == source.count()
