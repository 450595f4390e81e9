"""Publishing keyed JSON messages to a topic.

``publish_to_kafka`` writes through Spark's Kafka sink (the producer's 4-byte
big-endian integer key for keys that fit, 8 bytes otherwise).
``publish_to_files`` appends the messages, with the consumer-side columns, to a
folder that ``sources.topics.read_topic`` reads as a file-backed topic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_key(key_col: str = "msg_key"):
    """Key bytes: 4 big-endian bytes when the key fits an int, else 8."""
    k = F.col(key_col)
    fits = (k >= F.lit(-(2 ** 31))) & (k < F.lit(2 ** 31))
    return F.unhex(F.when(fits, F.lpad(F.hex(k.cast("int")), 8, "0")).otherwise(F.lpad(F.hex(k), 16, "0")))


def publish_to_kafka(messages: DataFrame, servers: str, topic: str, options: dict | None = None) -> None:
    """Write ``msg_key, msg_value`` rows to a Kafka topic."""
    w = (messages.select(kafka_key().alias("key"), F.col("msg_value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()


def publish_to_files(messages: DataFrame, folder: str, topic: str, partition: int = 0) -> None:
    """Append ``msg_key, msg_value`` rows to a file-backed topic.

    Offsets continue from the keys, which the producer numbers consecutively, so a
    re-published batch gets the same offsets as before.
    """
    (messages.select(
        F.lit(topic).alias("topic"),
        F.lit(partition).cast("int").alias("topic_partition"),
        F.col("msg_key").cast("long").alias("msg_offset"),
        F.col("msg_key").cast("long").alias("msg_key"),
        F.col("msg_value"),
        F.current_timestamp().alias("publish_time"),
    ).write.mode("append").parquet(folder))
