"""Small per-feed state (ingest mark and next message key), kept as an append-only table.

Every run appends one row per feed; the latest row wins.  Appending never rewrites
earlier state, so a failed run leaves the previous state intact.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.sources.tables import read_existing

STATE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("mark", T.LongType()),
    T.StructField("next_key", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])


def read_feed_state(spark: SparkSession, path: str, feed: str) -> tuple[int, int]:
    """(mark, next_key) of a feed; (0, 0) before its first run."""
    df = read_existing(spark, path, schema=STATE_SCHEMA)
    if df is None:
        return 0, 0
    row = (df.where(F.col("feed") == feed).orderBy(F.col("written_at").desc(), F.col("mark").desc()).limit(1).collect())
    return (int(row[0]["mark"]), int(row[0]["next_key"])) if row else (0, 0)


def write_feed_state(spark: SparkSession, path: str, feed: str, mark: int, next_key: int) -> None:
    spark.createDataFrame([(feed, int(mark), int(next_key))], "feed string, mark bigint, next_key bigint").withColumn(
        "written_at", F.current_timestamp()).write.mode("append").parquet(path)
