from pyspark.sql import functions as F

from caseflow.llm import decontamination, queries

ITEM = "A train leaves Paris at 9 and drives 120 km in 2 hours. How fast does it go if Anna waits 120 minutes?"


def find(spark, texts, rows, items):
    got = decontamination.contaminated(texts(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    return {(r["doc_id"], r["item_id"]): r["changed"] for r in got}


def test_every_passage_of_the_tables_is_found(spark, sf001):
    documents = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = {r["item_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    want = {(d, i) for d, text in documents.items() for i, item in items.items() if item in text}
    assert want and {(r["doc_id"], r["item_id"]) for r in queries.leaked_benchmark_items(spark, sf001).collect()} == want


def test_other_values_are_caught_if_consistent(spark, texts):
    asked = ITEM.replace("120", "90").replace("9 and", "7 and").replace("Paris", "Rome").replace("Anna", "Otto").replace("2 h", "3 h")
    rows = [(1, f"so it begins {ITEM} and ends"), (2, f"intro: {asked}"), (3, asked.replace("waits 90", "waits 91")), (4, ITEM[:45]), (5, ITEM.upper().lower()[:0]), (6, "clean words only " * 50)]
    assert find(spark, texts, rows, [(7, ITEM)]) == {(1, 7): False, (2, 7): True}


def test_a_copy_counts_though_one_value_of_it_differs(spark, texts):
    item = f"{ITEM} {'It then stands still for a while and nobody on board knows why. ' * 3}"
    assert find(spark, texts, [(1, item.replace("waits 120", "waits 121"))], [(7, item)]) == {(1, 7): False}


def test_names_short_items_and_letter_case(spark, texts):
    item, short = "What is the capital of France?", " Who wrote Hamlet? "
    rows = [(1, f"he asked {item}"), (2, item.upper()), (3, ITEM.lower()), (4, f"so, {short.lower()} he said"), (5, "Who wrote Emma?"), (6, "Hamlet")]
    assert find(spark, texts, rows, [(7, item), (8, ITEM), (9, short)]) == {(1, 7): False, (2, 7): False, (3, 8): False, (4, 9): False}


def test_odd_rows(spark, texts):
    short = "five little words stand here"
    rows = [(1, None), (2, ""), (None, ITEM), (3, f"we say {short} again"), (3, ITEM), (4, f"{short} " * 3000), (5, "two words")]
    items = [(1, short), (2, None), (3, ""), (4, "two words"), (None, short), (5, ITEM), (1, short)]
    assert find(spark, texts, rows, items) == {(3, 1): False, (4, 1): False, (3, 5): False, (5, 4): False}
    assert not find(spark, texts, [], items) and not find(spark, texts, rows, [])


def test_words_and_template_stay_aligned(spark):
    frame = spark.createDataFrame([(" Ünit ... 5km, 3.5 kg (of) \x01 Mr Smith's 1,000 -- x\n!",), (ITEM,)], "text string")
    for r in frame.select(decontamination.words(F.col("text")).alias("w"), decontamination.template(F.col("text")).alias("t")).collect():
        assert len(r["w"]) == len(r["t"])
