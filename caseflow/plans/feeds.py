"""Landing files all the way to the case fact: topics, event stores, daily tables, fact.

Which files a run takes, and which keys their events get, is written down before anything is published.  A run that
was stopped is ended with the same files and keys; what it published twice is one event in the stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.config import checkpoint_root, scratch_path
from caseflow.operators import daily, ingest
from caseflow.operators.numbering import assign_start_keys
from caseflow.plans import nightly
from caseflow.schemas import CASE_TOPIC, SURVEY_TOPIC
from caseflow.sinks import tables as sink
from caseflow.sinks.event_store import EventStore
from caseflow.sinks.loads import LOADED, STAGED, Warehouse
from caseflow.sinks.state import read_feed_state, write_feed_state
from caseflow.sinks.topics import publish_to_files
from caseflow.sources.tables import read_table
from caseflow.sources.topics import TopicSource
from caseflow.streaming import jobs

TOPICS = {"case": CASE_TOPIC, "survey": SURVEY_TOPIC}
TAKEN_SCHEMA = "file_path string, kind string, epoch bigint, reason string, events int, first_key bigint"


def take_files(tables: Warehouse, files: DataFrame, kind: str) -> tuple[str, DataFrame]:
    """(run, files): the new files of a feed, rejected ones with a reason, accepted ones with their first key.

    A run whose messages aren't known to be out is returned again.
    """
    last = tables.last(f"{kind}_feed")
    path = last["path"] if last is not None and last["step"] == STAGED else None
    if path is None:
        mark, next_key = read_feed_state(tables.spark, tables.path("feed_state"), kind)
        checkpoint_root(tables.spark)
        new = ingest.take_files(files, kind, mark).select("file_path", "kind", "epoch", "reason", F.col("events").cast("int").alias("events")).checkpoint()
        keyed = assign_start_keys(new.where("reason is null"), [F.col("epoch"), F.col("file_path")], "events", next_key)
        path = tables.path(f"taken_files/{kind}-{uuid.uuid4().hex}")
        keyed.unionByName(new.where("reason is not null"), allowMissingColumns=True).write.parquet(path)
        tables.note((f"{kind}_feed", STAGED, path, None))
    return path.rsplit("-", 1)[-1], tables.spark.read.schema(TAKEN_SCHEMA).parquet(path)


def publish_files(tables: Warehouse, files: DataFrame, kind: str, topic_sink) -> None:
    """Publishes the events of new files through ``topic_sink(messages)``, and keeps rejected files with their reason."""
    run, taken = take_files(tables, files, kind)
    topic_sink(ingest.events_of(files, taken.where("reason is null"), kind).select("msg_key", "msg_value"))
    rejected = taken.where("reason is not null").select("file_path", "kind", "epoch", "reason", F.lit(run).alias("run"))
    sink.overwrite_partitions(rejected, tables.path("rejected_files"), "run", "parquet")
    mark, next_key = read_feed_state(tables.spark, tables.path("feed_state"), kind)
    ends = taken.agg(F.max("epoch"), F.max(F.col("first_key") + F.col("events")), F.count(F.lit(1))).first()
    write_feed_state(tables.spark, tables.path("feed_state"), kind, max(mark, ends[0] or 0), max(next_key, ends[1] or 0))
    tables.note((f"{kind}_feed", LOADED, None, ends[2]))


def run_landing_load(files: DataFrame, root: str) -> None:
    """Carries new landing files (file_path, modified_time, body) into the warehouse at ``root``."""
    spark = files.sparkSession
    tables = Warehouse(spark, root)
    for kind, topic in TOPICS.items():
        folder = tables.path(f"topics/{kind}")
        publish_files(tables, files, kind, lambda messages: publish_to_files(messages, folder, topic))
        store = EventStore(tables.path(f"{kind}_store"))
        jobs.start_store(spark, TopicSource("files", folder), kind, store, tables.path(f"{kind}_rejected"), tables.path(f"checkpoints/{kind}"),
                         {"availableNow": True}).awaitTermination()
        as_daily = daily.case_daily_from_store if kind == "case" else daily.survey_daily_from_store
        nightly.load_daily(tables, f"{kind}_daily", as_daily(jobs.store_rows(spark, store, kind)))
    nightly.load_fact(tables)


def load_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case fact after a first load of all landing files."""
    root = scratch_path(spark, "landing")
    run_landing_load(read_table(spark, base_dir, "landing_file"), root)
    return Warehouse(spark, root).read("case_fact")
