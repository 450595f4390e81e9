"""Management chains resolved by pointer jumping.

Each round joins the employee-sized state with itself once, so every unfinished
employee doubles the number of links it has followed: a chain of length L needs
about log2(L) rounds, never one round per level.  A round in which no employee
finishes can only leave employees whose chain revisits an employee (a cycle or a
path into one); those get NULL depth and top.  State is checkpointed after each
round so lineage stays flat.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reporting_chain(employees: DataFrame) -> DataFrame:
    """emp_key, depth (links followed to the top) and top_key for every employee."""
    emp = employees.groupBy("emp_key").agg(F.min("manager").alias("manager"))
    keys = emp.select(F.col("emp_key").alias("m_key"), F.lit(True).alias("m_exists"))
    # A link exists only when the manager key names an employee.
    start = emp.join(keys, emp["manager"] == keys["m_key"], "left").select(
        "emp_key",
        F.when(F.col("m_exists"), F.col("manager")).alias("anc"),
        F.when(F.col("m_exists"), F.lit(1)).otherwise(F.lit(0)).alias("depth"),
    )
    # done: anc is NULL (no link) or anc's own chain is finished at depth 0.
    state = start.select(
        "emp_key",
        F.coalesce("anc", "emp_key").alias("top"),
        "depth",
        F.col("anc").isNull().alias("done"),
    ).checkpoint()
    remaining = state.where(~F.col("done")).count()
    rounds = 0
    while remaining > 0:
        rounds += 1
        other = state.select(
            F.col("emp_key").alias("o_key"), F.col("top").alias("o_top"),
            F.col("depth").alias("o_depth"), F.col("done").alias("o_done"),
        )
        todo = state.where(~F.col("done"))
        stepped = todo.join(other, todo["top"] == other["o_key"], "left").select(
            "emp_key",
            F.col("o_top").alias("top"),
            (F.col("depth") + F.col("o_depth")).alias("depth"),
            F.col("o_done").alias("done"),
        )
        state = state.where(F.col("done")).unionByName(stepped).checkpoint()
        now = state.where(~F.col("done")).count()
        if now == remaining:
            break
        remaining = now
    return state.select(
        "emp_key",
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("top")).alias("top_key"),
    )
