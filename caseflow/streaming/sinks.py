"""Micro-batch sinks for ``foreachBatch`` that tolerate replays."""

from pyspark.sql import DataFrame


def replace_with_batch(path: str, fmt: str = "parquet"):
    """Sink for complete-mode results: each micro-batch replaces the table at ``path``.

    Replaying a batch writes the same complete result again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(path)

    return write


def append_snapshots(path: str, fmt: str = "parquet"):
    """Sink that keeps every micro-batch's complete result, partitioned by batch id.

    A replayed batch overwrites its own partition only.
    """
    from pyspark.sql import functions as F

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .withColumn("emitted_at", F.current_timestamp())
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").format(fmt).save(path))

    return write


def console():
    """Print the complete result, untruncated (the operator's view); a KPI result has few groups."""
    def write(batch: DataFrame, batch_id: int) -> None:
        print(f"-------- KPI batch {batch_id} --------")
        batch.show(max(1, batch.count()), truncate=False)

    return write
