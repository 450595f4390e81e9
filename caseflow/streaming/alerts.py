"""Alerts on cases that pass their priority's service-level hours without being closed.

The stream's state keeps the deadlines of every case, with a timer on the next one.  The topic's time, the latest
publish time of any of its messages, fires the timer, so an alert needs no further message of its case.
Cases share state in groups: a call into Python costs about a millisecond, which is too much for each of millions of cases.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from caseflow.config import checkpoint_root
from caseflow.functions.timestamps import MICROS_PER_HOUR, epoch_micros_utc, parse_timestamp
from caseflow.operators.lookups import bounded
from caseflow.operators.messages import decode_cases

# How far a message may be behind the topic's time and still count.  Spark's watermark is that far behind, too.
LATENESS_DAYS = 3650
_LATENESS_MS = LATENESS_DAYS * 86_400_000

# Groups that the cases are dealt to.  A checkpoint holds for one number only.
_GROUPS = 1024

_CHANGES = "case_no string, priority_key string, opened bigint, due bigint, closed bigint, overdue boolean, version bigint"


def _levels(category: DataFrame, priority: DataFrame) -> DataFrame:
    """Per category pair, the service levels (priority key and hours) that its cases are held to."""
    hours = priority.groupBy("priority_key").agg(F.min(F.col("sla").cast("long")).alias("hours"))
    pairs = category.select("category_key", "sub_category_key", F.col("priority").alias("priority_key")).join(hours, "priority_key")
    return pairs.groupBy("category_key", "sub_category_key").agg(F.collect_set(F.struct("priority_key", "hours")).alias("levels"))


def _judge(key, chunks, state):
    """Takes in the messages of a group of cases, or a timer's call without any, and tells what changed about their alerts."""
    kept = json.loads(state.get[0]) if state.exists else {"version": 0, "cases": {}}
    cases, version = kept["cases"], kept["version"] + 1
    for rows in chunks:
        for case, level, opened, due, closed in zip(*(rows[name] for name in ("case_no", "priority_key", "opened", "due", "closed"))):
            held = cases.setdefault(case, {"closed": None, "opened": {}, "told": {}})
            if not pd.isna(closed):
                held["closed"] = int(closed) if held["closed"] is None else min(int(closed), held["closed"])
            if not (pd.isna(level) or pd.isna(opened) or pd.isna(due)):
                held["opened"][level] = min([int(opened), int(due)], held["opened"].get(level, [int(opened), int(due)]))
    now, timers, changes = state.getCurrentWatermarkMs(), [], []
    for case, held in cases.items():
        closed, told, overdue = held["closed"], held["told"], {}
        for level, (opened, due) in held["opened"].items():
            if closed is not None and closed <= due:
                continue
            timer = due // 1000 - _LATENESS_MS
            if timer >= now:  # this deadline hasn't passed
                timers.append(timer)
            else:
                overdue[level] = [opened, due, closed]
        if overdue != told:
            changes += [(case, level, *overdue.get(level, [None] * 3), level in overdue, version)
                        for level in {**overdue, **told} if overdue.get(level) != told.get(level)]
            held["told"] = overdue
    if timers:
        state.setTimeoutTimestamp(max(min(timers), 1))
    state.update((json.dumps({"version": version, "cases": cases}),))
    if changes:
        names = [field.split()[0] for field in _CHANGES.split(", ")]
        yield pd.DataFrame(changes, columns=names).astype({name: "Int64" for name in ("opened", "due", "closed")})


def start_sla_alerts(messages: DataFrame, category: DataFrame, priority: DataFrame, out_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Appends every raised, changed or withdrawn alert of a stream of case messages to ``out_path``.

    A case is opened by its earliest message with status Open, per priority that its categories lead to, and closed by
    its earliest with status Closed.  Late messages count too, up to `LATENESS_DAYS`: one that shows a timely close withdraws the alert.
    The lookups are copied when the job starts, so their tables may be replaced while it runs; a restart reads them anew.
    Deadlines are kept to the millisecond.
    """
    checkpoint_root(messages.sparkSession)
    levels = bounded(messages.sparkSession, _levels(category, priority).checkpoint())
    # rounded up to the watermark's milliseconds, so that a deadline in the same second as the last message has passed
    clock = F.timestamp_micros(F.ceil(F.unix_micros("publish_time") / 1000).cast("long") * 1000)
    events = decode_cases(messages, keep=("publish_time",)).withColumn("clock", clock).withWatermark("clock", f"{LATENESS_DAYS} days")
    # asks for the clock, so that Spark doesn't filter first: messages that are no use here still move the topic's time
    used = F.col("clock").isNotNull() & F.col("case_no").isNotNull() & F.col("status").isin("Open", "Closed")
    events = events.where(F.when(F.col("clock").isNotNull(), used))
    opens = (F.col("status") == "Open") & (F.col("category") == F.col("category_key")) & (F.col("sub_category") == F.col("sub_category_key"))
    held = events.join(levels, opens, "left").select(
        "case_no", "status", "clock", epoch_micros_utc(parse_timestamp("create_timestamp")).alias("opened"),
        epoch_micros_utc(parse_timestamp("last_modified_timestamp")).alias("modified"), F.explode_outer("levels").alias("level"))
    held = held.select("case_no", "clock", "level.priority_key", "opened", (F.col("opened") + F.col("level.hours") * MICROS_PER_HOUR).alias("due"),
                       F.when(F.col("status") == "Closed", F.col("modified")).alias("closed"))
    held = held.withColumn("case_group", F.pmod(F.xxhash64("case_no"), F.lit(_GROUPS)))
    changes = held.groupBy("case_group").applyInPandasWithState(_judge, _CHANGES, "kept string", "append", GroupStateTimeout.EventTimeTimeout)
    return (changes.writeStream.queryName("sla_alerts").outputMode("append").format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "20 seconds"})).start())


def sla_alerts(spark: SparkSession, out_path: str, priority: DataFrame) -> DataFrame:
    """The alerts that stand now, with their priority's label and severity."""
    last = spark.read.schema(_CHANGES).parquet(out_path).groupBy("case_no", "priority_key").agg(
        F.max_by(F.struct("opened", "due", "closed", "overdue"), "version").alias("last")).where("last.overdue")
    labels = priority.groupBy("priority_key").agg(F.min(F.struct("priority", "severity")).alias("label"))

    def time(name: str):  # wall-clock time, whatever the session's time zone
        return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast(last.{name} as decimal(20, 0)) / 1000000)")

    return last.join(bounded(spark, labels), "priority_key").select(
        "case_no", "priority_key", "label.priority", "label.severity", time("opened").alias("opened_at"), time("due").alias("due_at"),
        time("closed").alias("closed_at"))
