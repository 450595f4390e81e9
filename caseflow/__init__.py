"""caseflow: customer-support analytics on Spark.

Support cases move through status events and customers answer satisfaction
surveys.  caseflow loads those events (from relational history, landing files
or message topics) into date-partitioned daily tables, builds a one-row-per-case
fact and a wide reporting mart, keeps running KPIs with Structured Streaming and
reconciles row counts across the layers.  Every job is a DataFrame plan built
from Spark's own operators, so Catalyst and AQE decide the physical strategy.

Layout:
    caseflow.functions  column expressions (timestamps, JSON codecs, labels)
    caseflow.sources    readers (tables, JDBC, delimited text, topics, landing files)
    caseflow.sinks      writers (table replace, partition overwrite, keyed upsert)
    caseflow.operators  DataFrame-to-DataFrame building blocks
    caseflow.plans      end-to-end jobs and reports, each f(spark, base_dir)
    caseflow.streaming  Structured Streaming jobs
"""

__version__ = "0.1.0"
