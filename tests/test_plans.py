"""Physical-plan properties that matter at scale."""

from pyspark.sql import functions as F

from caseflow.operators.numbering import assign_start_keys
from caseflow.plans import  warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top_one_per_case_limits_before_the_shuffle(spark, sf0001):
    text = formatted(warehouse.build_case_survey_fact(spark, sf0001))
    assert text.count("WindowGroupLimit") >= 4  # partial and final, for both picks
    assert "Partial" in text


def test_small_dimensions_are_broadcast(spark, sf0001):
    text = formatted(warehouse.build_support_mart(spark, sf0001))
    assert text.count("BroadcastHashJoin") >= 9
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_oversized_dimension_is_not_broadcast(spark, sf0001):
    from caseflow.operators.lookups import bounded

    dim = warehouse.dimensions(spark, sf0001)["dim_employee"]
    cases = spark.read.parquet(f"{sf0001}/case_history.parquet")
    with_bound = cases.join(bounded(spark, dim, max_rows=10), cases["created_employee_key"] == dim["emp_key"], "left")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = formatted(with_bound)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    text = formatted(warehouse.case_hours_to_close(spark, sf0001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Closed)]" in text
    assert "ReadSchema: struct<case_no:string,create_timestamp:string,last_modified_timestamp:string,status:string>" in text


def test_numbering_spreads_the_files_over_ranges(spark, monkeypatch):
    sizes = []

    def counted(frame, *args, **kwargs):
        if "_range" in frame.columns:
            sizes.extend(r["count"] for r in frame.groupBy("_range").count().collect())
        return checkpoint(frame, *args, **kwargs)

    checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", counted)
    got = assign_start_keys(spark.range(4000).withColumn("n", F.lit(2)), [F.col("id")], "n", num_ranges=8)
    assert got.where("first_key = 2 * id").count() == 4000
    assert len(sizes) == 8 and max(sizes) < 1000


def test_case_kpis_aggregate_partially_before_the_shuffle(spark, sf0001):
    from caseflow.operators import kpis

    text = formatted(kpis.case_kpis(spark.read.parquet(f"{sf0001}/case_history.parquet")))
    assert text.count("HashAggregate") >= 2
