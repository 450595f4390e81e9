"""Intermediate tables in the shared folder that the session names in spark.checkpoint.dir."""

from pyspark.sql import DataFrame

from caseflow.config import checkpoint_root, scratch_path


def checkpointed(frame: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder."""
    checkpoint_root(frame.sparkSession)  # applies a folder that was named after the context began
    return frame.checkpoint()


def staged(frame: DataFrame, name: str) -> DataFrame:
    """The rows, written once and read back: short lineage, and a known size for the next join's plan."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
