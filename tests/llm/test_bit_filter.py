from pyspark.sql import functions as F

from caseflow.llm.bit_filter import marked


def test_marks_every_value_that_is_there(spark):
    rows = spark.range(1000).selectExpr("if(id = 7, null, id) id", "'x' bits", "'x' word")
    values = spark.sql("select explode(array(3L, 3L, 500L, 999L, 5000L, null)) v")
    got = marked(rows, "found", F.col("id"), values)
    assert got.columns == ["id", "bits", "word", "found"] and got.count() == 1000
    assert {r["id"] for r in got.where("found").collect()} == {3, 500, 999}
    few = marked(rows, "found", F.col("id"), values, bits=64)  # most values fall on a bit of few
    wanted = {r["id"] for r in few.where("found").collect()}
    assert {3, 500, 999} < wanted and None not in wanted and few.count() == 1000
    assert marked(rows, "found", F.col("id"), values.limit(0)).where("found").count() == 0
