"""Marks rows that may have one of many values, by a bit filter of fixed size that is broadcast.

Rows are looked up where they are, so that long texts needn't be shuffled with them.  Two values may fall on one bit:
a marked row needs an exact check, one without a mark doesn't.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.staging import checkpointed

# The filter is broadcast as words of 64 bits: at most 2**20 rows of two numbers.
FILTER_BITS = 1 << 26


def marked(rows: DataFrame, name: str, value: Column, values: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Adds the boolean column `name`: whether `value` may be in the only column, of the same type, of `values`.

    A null value is never marked.
    """
    def bit(of: Column) -> Column:
        return F.when(of.isNotNull(), F.pmod(F.xxhash64(of), F.lit(bits)).cast("int"))

    word, held = f"{name}_word", f"{name}_bits"
    words = values.select(bit(F.col(values.columns[0])).alias("bit")).where("bit is not null").groupBy(
        F.shiftright("bit", 6).alias(word)).agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias(held))
    found = rows.join(F.broadcast(checkpointed(words)), F.shiftright(bit(value), 6) == F.col(word), "left")
    return found.withColumn(name, F.coalesce(F.getbit(held, bit(value) % 64) == 1, F.lit(False))).drop(word, held)
