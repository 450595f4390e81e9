"""Approximate reports against exact answers."""

import math

from pyspark.sql import functions as F

from caseflow.functions.timestamps import date_prefix
from caseflow.plans import reports, warehouse


def test_distinct_cases_per_day_within_five_percent(spark, odd, sf001):
    for base in (odd, sf001):
        approx = reports.approx_distinct_cases_per_day(spark, base)
        exact = spark.read.parquet(f"{base}/case_history.parquet").groupBy(
            date_prefix("create_timestamp").alias("d")).agg(F.count_distinct("case_no").alias("exact"))
        j = approx.join(exact, approx["create_date"].eqNullSafe(exact["d"]), "full")
        assert j.where(F.col("create_date").isNull() & F.col("d").isNotNull()).count() == 0
        worst = j.agg(F.max(F.abs(F.col("approx_cases") - F.col("exact")) / F.greatest("exact", F.lit(1)))).collect()[0][0]
        assert worst <= 0.05


def test_sketch_path_within_five_percent(spark, sf001):
    approx = reports.approx_distinct_cases_per_day(spark, sf001)
    exact = spark.read.parquet(f"{sf001}/case_history.parquet").groupBy(
        date_prefix("create_timestamp").alias("d")).agg(F.count_distinct("case_no").alias("exact"))
    j = approx.join(exact, approx["create_date"].eqNullSafe(exact["d"]))
    big = j.where(F.col("exact") >= 50)
    if big.count():
        assert big.agg(F.max(F.abs(F.col("approx_cases") - F.col("exact")) / F.col("exact"))).collect()[0][0] <= 0.05


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r["priority_details"]: r for r in reports.approx_hours_to_close_quantiles(spark, sf001).collect()}
    mart = warehouse.build_support_mart(spark, sf001).where(F.col("hours_to_close").isNotNull())
    groups = {}
    for r in mart.select("priority_details", "hours_to_close").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            allowed = set(values[max(0, target - 1 - slack): min(n, target + slack)])
            assert got[key][col] in allowed, (key, col)
