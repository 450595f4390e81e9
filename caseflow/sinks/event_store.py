"""An event store that a stop can't damage: every micro-batch has a folder of its own.

A batch that is written again, since it was stopped or its stream restarted, replaces its own folder and no other.
Reading takes the last message of each key, so messages that came more than once change nothing.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.messages import latest_per_key


@dataclass(frozen=True)
class EventStore:
    path: str

    def save_batch(self, spark: SparkSession, rows: DataFrame, batch_id: int, consumer: str) -> None:
        """Keeps a batch of accepted messages; ``consumer`` tells apart streams that count their batches anew."""
        batch = f"{hashlib.sha256(consumer.encode()).hexdigest()[:16]}-{batch_id}"
        (latest_per_key(rows).withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        """The last accepted message of every key."""
        return latest_per_key(spark.read.parquet(self.path)).drop("batch")

    def compact_into(self, spark: SparkSession, path: str) -> EventStore:
        """A new store with the same rows in few files, to go on with once many small batches have gathered."""
        new = EventStore(path)
        new.save_batch(spark, self.read(spark), 0, self.path)
        return new
