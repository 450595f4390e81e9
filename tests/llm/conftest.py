import pytest

TEXTS = "doc_id long, text string"


@pytest.fixture()
def texts(spark):
    """Makes a documents table of (doc_id, text) rows, with columns whose names clash with the operators' own."""
    from pyspark.sql import functions as F

    def make(rows):
        frame = spark.createDataFrame(rows, TEXTS)
        return frame.withColumns({c: F.lit("x") for c in ("score", "spans", "key", "hub", "n", "bands", "token_ids")})

    return make
