"""Source tables stored as one Parquet dataset per table under a base folder."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table.  Parquet keeps its schema, so nothing is inferred; filters and
    column selections made later are pushed into this scan by Catalyst."""
    return spark.read.parquet(table_path(base_dir, name))


def read_existing(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The table at a path, or None if there is nothing at that path yet.  Any other error is raised:
    a table that cannot be read must not be taken for a new one."""
    reader = spark.read.format(fmt)
    try:
        return (reader.schema(schema) if schema is not None else reader).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a table registered in the session catalog."""
    return spark.read.table(name)


def read_event_store(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                     options: dict | None = None, columns: list | None = None) -> DataFrame:
    """Full scan of an event store through any data source (for example the keyed Parquet
    store kept by ``streaming.jobs.start_store``, or a connector such as Cassandra's with
    its keyspace and table options).  No date filter is applied: the daily loads need
    every stored event."""
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path) if path else reader.load()
    return df.select(*columns) if columns else df
