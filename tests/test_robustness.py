"""Results that don't depend on size or layout, and tables that survive errors."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from caseflow.functions import json_codec
from caseflow.operators.numbering import running_totals
from caseflow.plans import daily, quality
from caseflow.schemas import FACT_COLUMNS


def test_running_totals_over_many_ranges_with_an_unused_column(spark):
    rows = spark.range(300_000).select((F.col("id") * 7919 % 300_007).alias("t"), F.lit(1).alias("x"), F.uuid().alias("extra"))
    got = running_totals(rows, [F.col("t")], {"upto": "x"}, num_ranges=200)
    ranks = got.select("t", "upto").toPandas().sort_values("t")
    assert len(ranks) == 300_000 and (ranks["upto"].to_numpy() == range(1, 300_001)).all()


def test_single_quoted_text_is_no_json(spark):
    texts = ["{'status':'Open'}", "[{'status':'Open'}]", '{"a": "it\'s"}', '{"a\\"": "\'\\\\"}', "{\"a\": 'x'}", '[{"a": "\'"}]']
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, v string")
    got = frame.orderBy("i").select(json_codec.single_json_object("v"), json_codec.object_fields("v").isNotNull(), json_codec.array_of_objects("v").isNotNull()).collect()
    assert [tuple(r) for r in got] == [(False,) * 3, (False,) * 3, (True, True, False), (True, True, False), (False,) * 3, (False, False, True)]


def test_key_pairs_are_joined_for_display_only(spark, sf0001, scratch):
    for name in os.listdir(sf0001):
        if name.startswith("dim_") and name != "dim_category.parquet":
            shutil.copy(f"{sf0001}/{name}", scratch)
    rows = [("a|b", "c", "P"), ("a", "b|c", "P"), ("d", "e", "P"), ("d", "e", "Q")]
    spark.createDataFrame(rows, "category_key string, sub_category_key string, priority string").write.parquet(f"{scratch}/dim_category.parquet")
    got = quality.duplicate_dimension_keys(spark, scratch).where("dimension = 'dim_category'").collect()
    assert [(r["key_value"], r["copies"]) for r in got] == [("d|e", 2)]


def test_merging_an_event_without_case_number_again_adds_no_row(spark, sf0001, scratch):
    cases, surveys = daily.backfill_case_history(spark, sf0001), daily.backfill_survey_history(spark, sf0001)
    fact = daily.case_ops.build_fact(cases, surveys).select(*FACT_COLUMNS)
    fact.write.format("orc").partitionBy("case_create_date").save(f"{scratch}/fact")
    new = cases.limit(1).withColumn("case_no", F.lit(None).cast("string"))
    for run in range(2):
        daily.run_merge_fact(spark, f"{scratch}/fact", f"{scratch}/stage{run}", cases, surveys, new, surveys.limit(0))
        assert spark.read.orc(f"{scratch}/fact").where("case_no is null").count() == 1
    assert spark.read.orc(f"{scratch}/fact").count() == fact.where("case_no is not null").count() + 1
