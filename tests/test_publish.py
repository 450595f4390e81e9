"""Landing files to a file-backed topic and back, in batch and as a stream."""

import os

from pyspark.sql import functions as F

from caseflow.operators import messages as M
from caseflow.schemas import CASE_TOPIC, MESSAGE_SCHEMA
from caseflow.sinks.topics import kafka_key
from caseflow.sources.tables import read_table


def _write_landing(spark, base, root):
    """Materialise the landing-file table as real files under ``root``."""
    rows = read_table(spark, base, "landing_file").select("file_path", "body").collect()
    for r in rows:
        path = os.path.join(root, r["file_path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(r["body"])
    return len(rows)


def test_kafka_keys_are_big_endian(spark):
    df = spark.createDataFrame([(1,), (256,), (2 ** 40,)], "msg_key long")
    got = [bytes(r[0]) for r in df.select(kafka_key()).collect()]
    assert got == [b"\x00\x00\x00\x01", b"\x00\x00\x01\x00", (2 ** 40).to_bytes(8, "big")]
    back = spark.createDataFrame([(bytearray(b),) for b in got], "key binary").select(
        F.conv(F.hex("key"), 16, 10).cast("long").alias("k"))
    assert [r["k"] for r in back.collect()] == [1, 256, 2 ** 40]


def test_accepted_messages_are_parsed_once(spark):
    # a made-up message
    row = (CASE_TOPIC, 0, 0, 0, '{"status":"Open","case_no":"1"}', None)
    accepted, rejected = M.case_store_rows(spark.createDataFrame([row], MESSAGE_SCHEMA))
    assert accepted.first()["case_no"] == "1" and rejected.count() == 0
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
