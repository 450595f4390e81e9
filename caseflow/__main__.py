"""Command-line entry for the batch and streaming jobs.

    python -m caseflow backfill   --base BASE --warehouse WH
    python -m caseflow dimensions --base BASE --warehouse WH
    python -m caseflow fact       --base BASE --warehouse WH
    python -m caseflow mart       --base BASE --warehouse WH
    python -m caseflow reconcile  --base BASE --warehouse WH
    python -m caseflow nightly    --base BASE --warehouse WH
    python -m caseflow landing    --landing-dir DIR --warehouse WH
    python -m caseflow verify     --warehouse WH
    python -m caseflow live-kpis  --topic-dir DIR --base BASE --warehouse WH
    python -m caseflow report NAME --base BASE --out PATH

BASE holds the source tables as <table>.parquet; WH is the warehouse root where
tables are written (one folder per table).  Run under spark-submit on a cluster,
with spark.checkpoint.dir naming a shared folder.
"""

import argparse
import importlib
from functools import partial

from pyspark.sql import SparkSession


def _path(wh: str, name: str) -> str:
    return f"{wh.rstrip('/')}/{name}"


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="caseflow")
    ap.add_argument("job", choices=["backfill", "dimensions", "fact", "mart", "reconcile", "nightly", "landing", "verify", "live-kpis", "report"])
    ap.add_argument("name", nargs="?", help="report function name (plans.* module attribute) for 'report'")
    ap.add_argument("--base")
    ap.add_argument("--warehouse")
    ap.add_argument("--out")
    ap.add_argument("--landing-dir", help="folder of landing files")
    ap.add_argument("--topic-dir")
    ap.add_argument("--kafka", help="bootstrap servers of the topics, instead of --topic-dir")
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName(f"caseflow-{args.job}").getOrCreate()
    from caseflow.plans import feeds, nightly, quality, warehouse
    from caseflow.sources.landing import read_landing_dir

    wh = args.warehouse
    if args.job == "backfill":
        warehouse.run_backfill_cases(spark, args.base, _path(wh, "stage_case"), _path(wh, "case_daily"))
        warehouse.run_backfill_surveys(spark, args.base, _path(wh, "stage_survey"), _path(wh, "survey_daily"))
    elif args.job == "dimensions":
        for name, source in warehouse.dimensions(spark, args.base).items():
            warehouse.run_load_dimension(source, _path(wh, name))
    elif args.job == "fact":
        warehouse.run_build_fact(warehouse.build_case_survey_fact(spark, args.base), _path(wh, "case_fact"))
    elif args.job == "mart":
        warehouse.run_build_mart(warehouse.build_support_mart(spark, args.base), _path(wh, "support_mart"))
    elif args.job == "reconcile":
        quality.run_reconcile(spark, args.base, _path(wh, "reconciliation"))
    elif args.job == "nightly":
        nightly.run_nightly(spark, args.base, wh).show()
    elif args.job == "landing":
        feeds.run_landing_load(read_landing_dir(spark, args.landing_dir), wh)
    elif args.job == "verify":
        checked = nightly.verify_layers(spark, wh)
        checked.show()
        if checked.where("not passed").count():
            raise SystemExit("a table doesn't hold the rows of its last load")
    elif args.job == "live-kpis":
        from caseflow.sources.tables import read_table
        from caseflow.sources.topics import TopicSource
        from caseflow.streaming import jobs

        src = TopicSource("kafka", args.kafka) if args.kafka else TopicSource("files", args.topic_dir)
        # read anew for every micro-batch, so that a load of the dimensions doesn't stop the job
        category, priority = (partial(read_table, spark, args.base, name) for name in ("dim_category", "dim_priority"))
        jobs.start_live_kpis(spark, src, category, priority, _path(wh, "checkpoints"), _path(wh, "kpis"))
        spark.streams.awaitAnyTermination()
    elif args.job == "report":
        for module in ("warehouse", "quality", "reports", "landing", "messages", "daily", "learning", "live", "triage"):
            mod = importlib.import_module(f"caseflow.plans.{module}")
            if hasattr(mod, args.name or ""):
                getattr(mod, args.name)(spark, args.base).write.mode("overwrite").parquet(args.out)
                break
        else:
            raise SystemExit(f"unknown report {args.name!r}")


if __name__ == "__main__":
    main()
