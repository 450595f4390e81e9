"""Running totals and consecutive numbering without a global window.

A window ``sum(...) OVER (ORDER BY ...)`` with no partition moves every row to one
task, and ``PARTITION BY g`` does the same for a large group ``g``.  Here the rows
are range-partitioned on (group, order), so a large group spans several ranges.
Each range sums its own rows; the per-(range, group) totals, one row per range and
group, give every range the total of the same group in earlier ranges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.config import checkpoint_root


def running_totals(df: DataFrame, order: list[Column], sums: dict, group: list[str] | None = None,
                   num_ranges: int | None = None) -> DataFrame:
    """Add inclusive running totals: ``sums`` maps an output column to the column it sums,
    within each ``group`` (or over all rows) in ``order``, which must be a total order
    within a group."""
    group = group or []
    keys = [F.col(g) for g in group] + list(order)
    ranged = df.repartitionByRange(num_ranges, *keys) if num_ranges else df.repartitionByRange(*keys)
    # both readers below must see the same ranges, which a second sampling would not give
    checkpoint_root(df.sparkSession)
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
    local = ranged.select("*", *[F.sum(src).over(local_w).alias(f"_l_{out}") for out, src in sums.items()])
    totals = ranged.groupBy("_range", *group).agg(*[F.sum(src).alias(f"_t_{out}") for out, src in sums.items()])
    # one row per (range, group): earlier ranges of the same group give the offset
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("_range").alias("_or"), *[F.col(g).alias(f"_og_{g}") for g in group],
                            *[F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_o_{out}") for out in sums])
    if group:
        # NULL is a group of its own, so group keys match null-safely
        cond = F.col("_range") == F.col("_or")
        for g in group:
            cond = cond & F.col(g).eqNullSafe(F.col(f"_og_{g}"))
        joined = local.join(offsets, cond)
    else:
        # one row per range: a handful of rows
        joined = local.join(F.broadcast(offsets), F.col("_range") == F.col("_or"))
    out = joined.select("*", *[(F.col(f"_o_{o}") + F.col(f"_l_{o}")).alias(o) for o in sums])
    return out.drop("_range", "_or", *[f"_og_{g}" for g in group], *[f"_{p}_{o}" for o in sums for p in ("l", "o")])


def assign_start_keys(df: DataFrame, order: list[Column], size: str, start: int = 0,
                      out: str = "first_key", num_ranges: int | None = None) -> DataFrame:
    """Add ``out``: ``start`` plus the total ``size`` of all rows before this one in ``order``.

    ``order`` must be a total order (ties would number arbitrarily).
    """
    totals = running_totals(df, order, {"_upto": size}, num_ranges=num_ranges)
    return totals.withColumn(out, (F.lit(start) + F.col("_upto") - F.col(size)).cast("long")).drop("_upto")
