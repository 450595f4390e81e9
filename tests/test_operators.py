"""Distributed helpers against brute-force versions on made-up rows."""

import random

from pyspark.sql import functions as F

from caseflow.operators.hierarchy import reporting_chain
from caseflow.operators.numbering import assign_start_keys


def test_start_keys_are_prefix_sums(spark):
    rnd = random.Random(3)
    rows = [(i, f"f{rnd.randint(0, 10**6):07d}", rnd.randint(0, 6)) for i in range(500)]
    df = spark.createDataFrame(rows, "epoch long, path string, n long")
    got = {(r["epoch"], r["path"]): r["first_key"]
           for r in assign_start_keys(df, [F.col("epoch"), F.col("path")], "n", 10, num_ranges=7).collect()}
    acc, want = 10, {}
    for e, p, n in sorted(rows):
        want[(e, p)] = acc
        acc += n
    assert got == want


def brute_chain(managers):
    out = {}
    for e in managers:
        seen, cur, depth = {e}, e, 0
        while True:
            m = managers.get(cur)
            if m is None or m not in managers:
                out[e] = (depth, cur)
                break
            if m in seen:
                out[e] = (None, None)
                break
            seen.add(m)
            cur, depth = m, depth + 1
    return out


def test_reporting_chain_matches_brute_force(spark):
    rnd = random.Random(5)
    # made-up hierarchy: a deep chain, a forest, missing managers, a cycle, a self-loop and a path into the cycle
    managers = {f"E{i}": (f"E{i - 1}" if i > 0 else None) for i in range(40)}
    for i in range(40, 200):
        managers[f"E{i}"] = rnd.choice([None, "X404", f"E{rnd.randint(0, i - 1)}"])
    managers.update({"C1": "C2", "C2": "C3", "C3": "C1", "S": "S", "T": "C2"})
    df = spark.createDataFrame(list(managers.items()), "emp_key string, manager string")
    got = {r["emp_key"]: (r["depth"], r["top_key"]) for r in reporting_chain(df).collect()}
    assert got == brute_chain(managers)


def test_next_row_matches_lead_on_a_hot_key(spark):
    from pyspark.sql import Window

    from caseflow.operators.sequence import with_next

    rnd = random.Random(11)
    # made-up events: one case holds most rows, so it spans several ranges
    rows = [("hot", f"t{i:05d}", rnd.choice(["Open", "Closed", None])) for i in range(3000)]
    rows += [(f"c{rnd.randint(0, 50)}", f"t{rnd.randint(0, 9999):05d}", rnd.choice(["Open", None])) for _ in range(800)]
    df = spark.createDataFrame(rows, "k string, t string, s string").distinct()
    got = with_next(df, "k", ["t", "s"], "t", "nxt", num_ranges=9)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), F.col("s").asc_nulls_first())
    want = df.withColumn("nxt", F.lead("t").over(w))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_grouped_running_totals_match_windows(spark):
    from pyspark.sql import Window

    from caseflow.operators.numbering import running_totals

    rnd = random.Random(17)
    # made-up series: one group much larger than the rest, NULL group included
    rows = [("big", i, rnd.randint(0, 5), rnd.randint(0, 3)) for i in range(2000)]
    rows += [(rnd.choice(["a", "b", None]), 10_000 + i, rnd.randint(0, 5), rnd.randint(0, 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t long, x long, y long")
    got = running_totals(df, [F.col("t")], {"sx": "x", "sy": "y"}, group=["g"], num_ranges=7)
    w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("*", F.sum("x").over(w).alias("sx"), F.sum("y").over(w).alias("sy"))
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
    flat = running_totals(df, [F.col("t")], {"sx": "x"}, num_ranges=5)
    wf = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    assert flat.select("t", "sx").exceptAll(df.select("t", F.sum("x").over(wf).alias("sx"))).count() == 0


def test_latest_message_per_key_breaks_ties_by_partition_then_offset(spark):
    import datetime as dt

    from caseflow.operators.messages import latest_per_key

    t0, t1 = dt.datetime(2026, 1, 1, 0, 0, 0), dt.datetime(2026, 1, 1, 0, 0, 1)
    # made-up deliveries of key 1 and key 2 on two partitions
    rows = [(1, 0, 5, t1, "a"), (1, 1, 2, t1, "b"), (1, 1, 9, t0, "c"),
            (2, 0, 7, t0, "d"), (2, 0, 8, t0, "e"), (2, 1, 1, None, "f")]
    df = spark.createDataFrame(rows, "msg_key long, topic_partition int, msg_offset long, publish_time timestamp, v string")
    got = {r["msg_key"]: r["v"] for r in latest_per_key(df).collect()}
    assert got == {1: "b", 2: "e"}
