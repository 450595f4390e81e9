"""Delimited text staging, read by position under a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Marker written for NULL in delimited staging, so NULL and empty text stay apart.
NULL_MARKER = "\\N"


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read quoted delimited text written by ``sinks.tables.write_delimited``."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
