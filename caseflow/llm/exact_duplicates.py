"""Groups of identical texts by progressive refinement: length, then a hash of the beginning, then one of the whole.

A step looks only at texts that shared their value with another text in the step before, so only these are
hashed whole.  Texts are never shuffled: the next scan learns what a step left from a bit filter of fixed size.
Two values that fall on one bit cost a needless hash and never change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.staging import checkpointed, staged

# The filter is broadcast as words of 64 bits: at most 2**20 rows of two numbers.
FILTER_BITS = 1 << 26


def identical_texts(documents: DataFrame, carry: dict[str, Column] | None = None, prefix_chars: int = 256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, and the columns of `carry`, made from the document.

    Of identical texts the row with the largest doc_id stays; of rows that repeat that id, one of them.  A null text
    counts as empty, and empty texts are identical.  A row without a doc_id stays only if no row of its group has one.
    """
    carry = carry or {}
    rows = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("shared"),
        *(value.alias(f"carried_{at}") for at, value in enumerate(carry.values())))
    length = F.octet_length("text")
    for value in (F.xxhash64(length), F.xxhash64(length, F.left("text", F.lit(prefix_chars)))):
        rows = _sharing(rows, value)
    digest = F.when(F.col("shared"), F.sha2("text", 256)).alias("digest")
    rows = staged(rows.withColumns({"digest": digest, "row": F.monotonically_increasing_id()}).drop("text", "shared"), "digests")
    rows = rows.withColumn("this", F.struct("doc_id", "row"))
    groups = rows.where("digest is not null").groupBy("digest").agg(F.max("this").alias("keep"), F.count("*").alias("n"))
    # rows without a digest would meet in one task of the join
    # (groups are written first: Spark splits a hot key only in a join that no grouping feeds)
    groups = staged(groups.where("n > 1"), "groups")
    joined = rows.where("digest is not null").join(groups, "digest", "left").select(*rows.columns, "keep", "n")
    alone = rows.where("digest is null").withColumns({"keep": F.col("this"), "n": F.lit(1)})
    return joined.unionByName(alone).select(
        "doc_id", F.coalesce("keep", "this")["doc_id"].alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep", "this")["row"] == F.col("row")).alias("kept"),
        *(F.col(f"carried_{at}").alias(name) for at, name in enumerate(carry)))


def _sharing(rows: DataFrame, value: Column) -> DataFrame:
    """Keeps `shared` only where another such row may have the same value."""
    values = rows.where("shared").select(F.pmod(value, F.lit(FILTER_BITS)).cast("int").alias("bit"), value.alias("value"))
    twice = values.groupBy("bit", "value").count().where("count > 1")
    words = twice.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits"))
    bit = F.pmod(value, F.lit(FILTER_BITS)).cast("int")
    marked = rows.join(F.broadcast(checkpointed(words)), F.shiftright(bit, 6) == F.col("word"), "left")
    return marked.withColumn("shared", F.col("shared") & F.coalesce(F.getbit("bits", bit % 64) == 1, F.lit(False))).drop("word", "bits")
