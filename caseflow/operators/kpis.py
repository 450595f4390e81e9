"""Running case KPIs.  The same aggregates serve batch DataFrames and streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.schemas import CLOSED, OPEN


def _flag(status: str):
    return F.when(F.col("status") == F.lit(status), F.lit(1)).otherwise(F.lit(0))


def case_kpis(events: DataFrame) -> DataFrame:
    """One row keyed 'Case_KPIs': Open events, Closed events and their difference.

    Every event counts, repeats included; no input gives no row.  The constant key
    means each task sends one partial row to the final aggregate.
    """
    agg = events.groupBy(F.lit("Case_KPIs").alias("case")).agg(
        F.sum(_flag(OPEN)).cast("long").alias("total_cases"),
        F.sum(_flag(CLOSED)).cast("long").alias("total_closed_cases"),
    )
    return agg.withColumn("total_open_case", F.col("total_cases") - F.col("total_closed_cases"))


def priority_kpis(enriched: DataFrame) -> DataFrame:
    """Open events per priority label and severity; a group reached only by other statuses shows 0."""
    return enriched.groupBy("priority", "severity").agg(F.sum(_flag(OPEN)).cast("long").alias("total_cases"))
