"""Table writers: whole replacement, partition replacement and delimited staging.

Tables are addressed by path so the jobs run with or without a metastore.
Partition replacement uses the writer's ``partitionOverwriteMode=dynamic`` option,
which only replaces the partitions present in the data being written.
"""

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caseflow.sources.delimited import NULL_MARKER


def compact(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Few, large files per table or partition without funnelling a load through one task.

    The rebalance hint lets AQE coalesce small partitions and split a hot one, where
    ``coalesce(1)`` would serialise the whole write.
    """
    return df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Session settings that hold for one action."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# A partitioned write spends its time on opening a file per partition, not on bytes: few bytes
# still deserve several tasks.
_SEVERAL_TASKS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}


def counted(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """The rows, and a function that tells how many of them were written.

    Only for rows that are written as they are: Spark may drop a step further down, and its count with it,
    once it sees that no rows come from there.
    """
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("n")), lambda: seen.get["n"]


def replace_table(df: DataFrame, path: str, fmt: str = "orc", partition_by: str | None = None) -> int:
    """Replace a table's data and schema; returns the number of rows written."""
    rows, count = counted(compact(df, partition_by))
    w = rows.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(partition_by)
    with settings(df.sparkSession, _SEVERAL_TASKS if partition_by else {}):
        w.save(path)
    return count()


def overwrite_partitions(df: DataFrame, path: str, partition_by: str, fmt: str = "orc") -> None:
    """Replace only the partitions present in ``df``; every other partition survives.

    The target is created on first use.  Rows with a NULL partition value go to
    Spark's default NULL partition.
    """
    writer = compact(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with settings(df.sparkSession, _SEVERAL_TASKS):
        writer.format(fmt).partitionBy(partition_by).save(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Stage as quoted delimited text that survives separators, quotes, line breaks, NULLs
    and surrounding white space (which Spark's CSV writer would otherwise trim)."""
    (
        df.select([F.col(c).cast("string") for c in df.columns])
        .write.mode("overwrite")
        .option("sep", sep)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "true")
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def ensure_table(spark, name: str, schema, partition_by: str | None = None, fmt: str = "orc",
                 recreate: bool = False) -> None:
    """Create a catalog table if it is absent (or drop and recreate it), optionally partitioned."""
    if recreate:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt}{part}")


def overwrite_table_partitions(df: DataFrame, name: str) -> None:
    """Replace only the partitions of catalog table ``name`` present in ``df``; columns match by position.

    ``insertInto`` honours dynamic partition overwrite only through the session
    setting (the writer option is ignored for catalog tables and would erase every
    other partition), so the setting is applied for this write and then restored.
    """
    with settings(df.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        df.write.insertInto(name, overwrite=True)


def replace_catalog_table(df: DataFrame, name: str, fmt: str = "orc") -> None:
    """Replace a catalog table's data and schema."""
    compact(df).write.mode("overwrite").format(fmt).saveAsTable(name)
