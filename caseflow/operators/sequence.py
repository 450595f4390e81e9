"""The next row of an ordered group, without putting a whole group in one task.

``lead()`` over ``Window.partitionBy(key)`` sorts and scans every row of a key in
a single task, so one key holding a large share of the data serialises the job.
Here rows are range-partitioned on (key, order), so a large key is spread over
several consecutive ranges.  ``lead()`` then runs per (range, key), and the last
row of a key in one range takes its successor from the first row of the same key
in the next range: a join against one row per (range, key).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.config import checkpoint_root


def with_next(df: DataFrame, key: str, order: list[str], value: str, out: str,
              num_ranges: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``key`` in ``order`` (ascending,
    NULL first), or NULL for the key's last row.  ``order`` must be a total order."""
    cols = [F.col(key), *[F.col(c).asc_nulls_first() for c in order]]
    ranged = df.repartitionByRange(num_ranges, *cols) if num_ranges else df.repartitionByRange(*cols)
    # both readers below must see the same ranges, which a second sampling would not give
    checkpoint_root(df.sparkSession)
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_range", key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = ranged.withColumn(out, F.lead(value).over(w)).withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
    # min over (order..., value) picks each (range, key)'s first row; struct order is NULL first
    first = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value).alias("_v"))
    firsts = ranged.groupBy("_range", key).agg(F.min(first).alias("_f"))
    firsts = firsts.select((F.col("_range") - 1).alias("_before"), F.col(key).alias("_key"), F.col("_f._v").alias("_next"))
    # the successor of a key's last row in one range is the first row of the key in the next range
    # (NULL is a key like any other)
    following = (F.col("_range") == F.col("_before")) & F.col(key).eqNullSafe(F.col("_key"))
    edge = local.where("_last").join(firsts, following, "left").withColumn(out, F.col("_next")).drop("_before", "_key", "_next")
    return local.where(~F.col("_last")).unionByName(edge).drop("_range", "_last")
