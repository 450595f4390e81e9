"""A log of the warehouse's loads, which makes them safe to interrupt.

Replacing partitions that the new rows were computed from can't simply be repeated after a stop: some of the old
rows may be gone.  So the new rows are written beside the table and noted first.  A load that finds such a note
without its end puts those rows in place before it does anything else.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from caseflow.sinks import tables as sink
from caseflow.sources.tables import read_existing

LOG_SCHEMA = "table_name string, step string, path string, row_count bigint, noted_at timestamp"
STAGED, LOADED = "staged", "loaded"


@dataclass(frozen=True)
class Warehouse:
    """Tables in folders of one root, and the log of what was loaded into them."""

    spark: SparkSession
    root: str
    fmt: str = "orc"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, table: str, schema=None) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        return (reader.schema(schema) if schema is not None else reader).load(self.path(table))

    def log(self) -> DataFrame:
        found = read_existing(self.spark, self.path("load_log"), schema=LOG_SCHEMA)
        return self.spark.createDataFrame([], LOG_SCHEMA) if found is None else found

    def last(self, table: str) -> Row | None:
        """The table's last note."""
        return self.log().where(F.col("table_name") == table).orderBy(F.desc("noted_at")).first()

    def note(self, *notes: tuple) -> None:
        """Appends notes of (table, step, path, row count)."""
        rows = self.spark.createDataFrame(notes, "table_name string, step string, path string, row_count bigint")
        rows.withColumn("noted_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.path("load_log"))

    def replace(self, tables: dict[str, DataFrame], partition_by: str | None = None) -> None:
        """Replaces tables with rows that don't depend on them."""
        self.note(*[(table, LOADED, None, sink.replace_table(rows, self.path(table), self.fmt, partition_by)) for table, rows in tables.items()])

    def replace_partitions(self, table: str, partition_by: str, old: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Replaces the partitions that the rows ``old`` of the table fill by what ``merge`` makes of these rows."""
        path = self.path(f"stage/{table}-{uuid.uuid4().hex}")
        new, count_new = sink.counted(merge(old))
        new.write.format(self.fmt).save(path)
        self.note((table, STAGED, path, self.last(table)["row_count"] - old.count() + count_new()))
        self.finish(table, new.schema, partition_by)

    def finish(self, table: str, schema, partition_by: str) -> None:
        """Puts rows in place that were staged, also by a load that was stopped since."""
        last = self.last(table)
        if last is not None and last["step"] == STAGED:
            staged = self.spark.read.schema(schema).format(self.fmt).load(last["path"])
            sink.overwrite_partitions(staged, self.path(table), partition_by, self.fmt)
            self.note((table, LOADED, None, last["row_count"]))
