"""Reports over the message topics: decoding, strict validation, encoding and the keyed event stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import json_codec as J
from caseflow.operators import messages as M
from caseflow.schemas import CASE_FIELDS, CASE_TOPIC, SURVEY_TOPIC, SURVEY_WIRE_FIELDS
from caseflow.sources.tables import read_table


def topic_messages(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """All messages of one topic from the consumed-message table."""
    return read_table(spark, base_dir, "event_message").where(F.col("topic") == F.lit(topic))


def decode_case_messages_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every case message decoded leniently into the eleven case fields."""
    return M.decode_cases(topic_messages(spark, base_dir, CASE_TOPIC))


# The message text when it is one JSON object, else NULL (JSON functions then see NULL, not bad text).
_JV = ("CASE WHEN json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) = 'OBJECT' "
       "THEN msg_value END")


def _lenient_sql():
    fields = ",\n  ".join(
        f"json_extract_string(jv, '$.\"{f}\"') AS {f}" for f in CASE_FIELDS)
    return f"""SELECT topic_partition, msg_offset, msg_key,
  {fields}
FROM (SELECT *, {_JV} AS jv FROM event_message WHERE topic = '{CASE_TOPIC}')"""


DECODE_CASE_MESSAGES_LENIENT_SQL = _lenient_sql()


def validate_case_messages_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each case message checked against the strict case schema, with the reason for a rejection."""
    reason = J.case_message_reason(F.col("msg_value"))
    return topic_messages(spark, base_dir, CASE_TOPIC).select(
        "topic_partition", "msg_offset", "msg_key", reason.isNull().alias("accepted"), reason.alias("reason"))


def _quoted(names):
    return ", ".join(f"'{n}'" for n in names)


def _type_of(k):
    return f"json_type(jv, '$.\"' || {k} || '\"')"


def _score_ok_sql(k):
    t = _type_of(k)
    s = f"json_extract_string(jv, '$.\"' || {k} || '\"')"
    return (f"({t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({s} AS INTEGER) IS NOT NULL) OR "
            f"({t} = 'VARCHAR' AND regexp_matches({s}, '^-?[0-9]+$') AND TRY_CAST({s} AS INTEGER) IS NOT NULL))")


VALIDATE_CASE_MESSAGES_STRICT_SQL = f"""SELECT topic_partition, msg_offset, msg_key, reason IS NULL AS accepted, reason FROM (
  SELECT *, CASE
    WHEN msg_value IS NULL THEN 'null_value'
    WHEN jv IS NULL THEN 'bad_json'
    WHEN len(list_filter(json_keys(jv), lambda k: k NOT IN ({_quoted(CASE_FIELDS)}))) > 0 THEN 'unknown_field'
    WHEN len(list_filter(json_keys(jv), lambda k: {_type_of('k')} NOT IN ('VARCHAR', 'NULL'))) > 0 THEN 'wrong_type'
  END AS reason FROM (SELECT *, {_JV} AS jv FROM event_message WHERE topic = '{CASE_TOPIC}'))"""


def validate_survey_messages_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each survey message checked against the strict survey schema, with the reason for a rejection."""
    reason = J.survey_message_reason(F.col("msg_value"))
    return topic_messages(spark, base_dir, SURVEY_TOPIC).select(
        "topic_partition", "msg_offset", "msg_key", reason.isNull().alias("accepted"), reason.alias("reason"))


_SURVEY_WIRE = ["Q1", "Q2", "Q3", "Q4", "Q5", "case_no", "survey_timestamp", "survey_id"]

VALIDATE_SURVEY_MESSAGES_STRICT_SQL = f"""SELECT topic_partition, msg_offset, msg_key, reason IS NULL AS accepted, reason FROM (
  SELECT *, CASE
    WHEN msg_value IS NULL THEN 'null_value'
    WHEN jv IS NULL THEN 'bad_json'
    WHEN len(list_filter(json_keys(jv), lambda k: k NOT IN ({_quoted(_SURVEY_WIRE)}))) > 0 THEN 'unknown_field'
    WHEN len(list_filter(json_keys(jv), lambda k: CASE WHEN k IN ('Q1', 'Q2', 'Q3', 'Q5') THEN NOT {_score_ok_sql('k')}
         ELSE {_type_of('k')} NOT IN ('VARCHAR', 'NULL') END)) > 0 THEN 'wrong_type'
  END AS reason FROM (SELECT *, {_JV} AS jv FROM event_message WHERE topic = '{SURVEY_TOPIC}'))"""


def encode_case_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case history rows as the producer's compact JSON message bodies."""
    return read_table(spark, base_dir, "case_history").select(J.encode_case().alias("msg_value"))


def encode_survey_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey history rows as the producer's compact JSON message bodies, in its field order."""
    return read_table(spark, base_dir, "survey_history").select(J.encode_survey().alias("msg_value"))


def topic_to_case_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case event store: per message key, the last accepted message's fields."""
    accepted, _ = M.case_store_rows(topic_messages(spark, base_dir, CASE_TOPIC))
    return M.latest_per_key(accepted).select("msg_key", *CASE_FIELDS)


def _store_sql(topic, validate_sql, cols):
    return f"""WITH v AS ({validate_sql}),
m AS (SELECT e.* FROM event_message e JOIN v USING (topic_partition, msg_offset)
      WHERE e.topic = '{topic}' AND v.accepted)
SELECT msg_key, {cols} FROM m
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY publish_time DESC, topic_partition DESC, msg_offset DESC) = 1"""


TOPIC_TO_CASE_STORE_SQL = _store_sql(
    CASE_TOPIC, VALIDATE_CASE_MESSAGES_STRICT_SQL,
    ", ".join(f"json_extract_string(msg_value, '$.\"{f}\"') AS {f}" for f in CASE_FIELDS))


def topic_to_survey_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The survey event store: per message key, the last accepted message's fields."""
    accepted, _ = M.survey_store_rows(topic_messages(spark, base_dir, SURVEY_TOPIC))
    return M.latest_per_key(accepted).select(
        "msg_key", "survey_id", "case_no", "survey_timestamp", "q1", "q2", "q3", "q4", "q5")


def _survey_store_cols():
    def text(f):
        return f"json_extract_string(msg_value, '$.\"{f}\"')"

    return ", ".join([f"{text('survey_id')} AS survey_id", f"{text('case_no')} AS case_no",
                      f"{text('survey_timestamp')} AS survey_timestamp",
                      f"TRY_CAST({text('Q1')} AS INTEGER) AS q1", f"TRY_CAST({text('Q2')} AS INTEGER) AS q2",
                      f"TRY_CAST({text('Q3')} AS INTEGER) AS q3", f"{text('Q4')} AS q4",
                      f"TRY_CAST({text('Q5')} AS INTEGER) AS q5"])


TOPIC_TO_SURVEY_STORE_SQL = _store_sql(SURVEY_TOPIC, VALIDATE_SURVEY_MESSAGES_STRICT_SQL, _survey_store_cols())


def late_case_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case messages published more than 24 hours after their event time."""
    return M.message_lag(topic_messages(spark, base_dir, CASE_TOPIC))


LATE_CASE_MESSAGES_SQL = f"""WITH d AS ({_lenient_sql().replace('SELECT topic_partition, msg_offset, msg_key,', 'SELECT topic_partition, msg_offset, msg_key, publish_time,', 1)}),
t AS (SELECT *, epoch_us(publish_time) - epoch_us(CASE WHEN regexp_matches(last_modified_timestamp,
        '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?$')
        THEN TRY_CAST(replace(last_modified_timestamp, 'T', ' ') AS TIMESTAMP) END) AS lag_us FROM d)
SELECT topic_partition, msg_offset, case_no, status, CAST(floor(lag_us / 3600000000) AS BIGINT) AS lag_hours
FROM t WHERE lag_us > CAST(24 AS BIGINT) * 3600000000"""


def enrich_case_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case messages with priority key, label and severity, as the priority KPI sees them."""
    ev = M.decode_cases(topic_messages(spark, base_dir, CASE_TOPIC), keep=("topic_partition", "msg_offset"))
    enriched = M.enrich_with_priority(ev, read_table(spark, base_dir, "dim_category"),
                                      read_table(spark, base_dir, "dim_priority"))
    return enriched.select("topic_partition", "msg_offset", "status", "category", "sub_category",
                           "priority_key", "priority", "severity")


ENRICH_CASE_STREAM_SQL = f"""WITH d AS ({_lenient_sql()})
SELECT d.topic_partition, d.msg_offset, d.status, d.category, d.sub_category, c.priority AS priority_key,
       p.priority, p.severity
FROM d JOIN dim_category c ON d.category = c.category_key AND d.sub_category = c.sub_category_key
JOIN dim_priority p ON c.priority = p.priority_key"""


def message_field_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every top-level field of both topics' messages, with its JSON type, count and time span, and whether it is expected."""
    messages = read_table(spark, base_dir, "event_message").where(F.col("topic").isin(CASE_TOPIC, SURVEY_TOPIC))
    fields = J.field_types(F.col("msg_value"))
    known = F.when(F.col("topic") == CASE_TOPIC, F.col("field").isin(CASE_FIELDS)).otherwise(F.col("field").isin(SURVEY_WIRE_FIELDS))
    # of a plain inline Spark first checks that there are fields, and parses each message twice
    found = messages.select("topic", "publish_time", F.inline_outer(fields)).where("field is not null")
    return found.groupBy("topic", "field", "json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("publish_time").alias("first_published"), F.max("publish_time").alias("last_published"),
    ).withColumn("known", known)


MESSAGE_FIELD_INVENTORY_SQL = f"""WITH m AS (SELECT topic, publish_time, {_JV} AS jv FROM event_message WHERE topic IN ('{CASE_TOPIC}', '{SURVEY_TOPIC}')),
f AS (SELECT topic, publish_time, jv, unnest(list_distinct(json_keys(jv))) AS field FROM m),
t AS (SELECT *, {_type_of('field')} AS t FROM f)
SELECT topic, field, CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' ELSE lower(t) END AS json_type,
  count(*) AS messages, min(publish_time) AS first_published, max(publish_time) AS last_published,
  CASE WHEN topic = '{CASE_TOPIC}' THEN field IN ({_quoted(CASE_FIELDS)}) ELSE field IN ({_quoted(_SURVEY_WIRE)}) END AS known
FROM t GROUP BY ALL"""
