"""Message-level operators shared by batch reports and streaming jobs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions import json_codec as J
from caseflow.functions.timestamps import MICROS_PER_HOUR, epoch_micros_utc, parse_timestamp
from caseflow.operators.lookups import bounded
from caseflow.schemas import CASE_FIELDS


def decode_cases(messages: DataFrame, keep=("topic_partition", "msg_offset", "msg_key")) -> DataFrame:
    """The eleven case fields read leniently from each message; the row stays when the value is bad."""
    ev = J.decode_case_lenient(F.col("msg_value"))
    return messages.select(*keep, *[ev[f].alias(f) for f in CASE_FIELDS])


def case_status_only(messages: DataFrame) -> DataFrame:
    """Just the leniently read status of each message (what the running KPIs need)."""
    ev = J.decode_case_lenient(F.col("msg_value"))
    return messages.select(ev["status"].alias("status"))


def enrich_with_priority(events: DataFrame, category: DataFrame, priority: DataFrame) -> DataFrame:
    """Inner lookups: (category, sub_category) -> priority key -> label and severity.

    Unmatched events drop out; a duplicated category pair yields one row per match.
    Works on batch and streaming DataFrames (stream-static joins).
    """
    cat = category.select(F.col("category_key"), F.col("sub_category_key"), F.col("priority").alias("priority_key"))
    pri = priority.select(F.col("priority_key").alias("p_key"), F.col("priority"), F.col("severity"))
    lookup = bounded(category.sparkSession, cat.join(pri, cat["priority_key"] == pri["p_key"]).drop("p_key"))
    return events.join(
        lookup,
        (events["category"] == lookup["category_key"]) & (events["sub_category"] == lookup["sub_category_key"]),
    ).drop("category_key", "sub_category_key")


def latest_per_key(df: DataFrame) -> DataFrame:
    """The row of each msg_key that is last by publish_time, topic_partition, msg_offset."""
    w = Window.partitionBy("msg_key").orderBy(F.col("publish_time").desc(), F.col("topic_partition").desc(),
                                              F.col("msg_offset").desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def checked_cases(messages: DataFrame) -> DataFrame:
    """Case messages decoded strictly, with the reason for a rejection (NULL when accepted)."""
    return _checked(messages, J.case_fields_reason, J.case_columns_from_fields)


def checked_surveys(messages: DataFrame) -> DataFrame:
    """Survey messages decoded strictly, with the reason for a rejection (NULL when accepted)."""
    return _checked(messages, J.survey_fields_reason, J.survey_columns_from_fields)


def _checked(messages: DataFrame, reason_of, columns_of) -> DataFrame:
    def decoded(fields: Column) -> Column:
        reason = reason_of(F.col("msg_value"), fields)
        return J.parsed_once(reason, lambda r: F.struct(r.alias("reason"), F.when(r.isNull(), F.struct(*columns_of(fields))).alias("event")))

    # a generator's output is computed once, where filters on a plain column would parse the message again
    found = F.inline_outer(F.array(J.parsed_once(J.object_fields(F.col("msg_value")), decoded)))
    return messages.select("topic", "topic_partition", "msg_offset", "msg_key", "publish_time", found)


def accepted_and_rejected(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted messages with their event's columns, rejected messages with a reason)."""
    accepted = checked.where(F.col("reason").isNull()).select("msg_key", "event.*", "publish_time", "topic_partition", "msg_offset")
    rejected = checked.where(F.col("reason").isNotNull()).select("topic", "topic_partition", "msg_offset", "msg_key", "reason")
    return accepted, rejected


def case_store_rows(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted case messages decoded strictly, rejected messages with a reason)."""
    return accepted_and_rejected(checked_cases(messages))


def survey_store_rows(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    return accepted_and_rejected(checked_surveys(messages))


def message_lag(messages: DataFrame, min_lag_hours: int = 24) -> DataFrame:
    """Case messages whose event time (UTC) is more than ``min_lag_hours`` before publication."""
    ev = decode_cases(messages, keep=("topic_partition", "msg_offset", "publish_time"))
    event_us = epoch_micros_utc(parse_timestamp("last_modified_timestamp"))
    lag_us = F.unix_micros(F.col("publish_time")) - event_us
    return ev.where(lag_us > F.lit(min_lag_hours * MICROS_PER_HOUR)).select(
        "topic_partition", "msg_offset", "case_no", "status",
        F.floor(lag_us / F.lit(MICROS_PER_HOUR)).cast("long").alias("lag_hours"),
    )
