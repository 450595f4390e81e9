"""Landing files: whole JSON-array files dropped by producers."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landing_dir(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """One row per file under ``root``: ``file_path`` (starting at root's own folder
    name, e.g. ``landing/<node>/<kind>/<name>``), ``modified_time`` and ``body``
    (whole text).  Works as a batch read or as a file stream; the stream also takes
    files whose modification time is long past when they arrive."""
    reader = spark.readStream.option("maxFileAge", "36500d") if streaming else spark.read
    df = reader.option("wholetext", "true").option("recursiveFileLookup", "true").text(root)
    name = root.rstrip("/").rsplit("/", 1)[-1]
    return df.select(
        F.regexp_extract(F.col("_metadata.file_path"), "^.*?/(" + re.escape(name) + "/.*)$", 1).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_time"),
        F.col("value").alias("body"),
    )
