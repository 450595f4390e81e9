"""Benchmark items in documents, found by their templates.

Numbers, units and names become typed placeholders, so that a question asked again with other values has the same
template.  Windows of words and of template words are hash-joined between items and documents.  A window with the
item's own words always counts.  One with other values counts only if the slots are consistent: within one occurrence,
a value of the item has one counterpart in the document wherever it appears.
All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.staging import staged

# Units of measure and currencies that become a placeholder behind a number.
UNITS = (
    "km|m|cm|mm|kg|g|mg|lb|oz|l|ml|h|hours?|min|minutes?|s|seconds?|days?|weeks?|months?|years?|miles?|feet|inch(?:es)?"
    "|dollars?|euros?|cents?|percent|usd|eur|gbp"
)
NUMBER, UNIT, NAME = "\x01", "\x02", "\x03"
_PUNCTUATION = ".,;:!?\"'()[]{}"
# A document's windows begin at every so many words at first; its candidates are then read window by window.
_STRIDE = 4


def words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation."""
    return _split(F.translate(text, NUMBER + UNIT + NAME, "***"))


def template(text: Column) -> Column:
    """The same words, with placeholders for numbers, units behind a number and names inside a sentence."""
    marked = F.regexp_replace(F.translate(text, NUMBER + UNIT + NAME, "***"), r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER)
    marked = F.regexp_replace(marked, rf"({NUMBER}\s?)(?i:{UNITS})(?![\p{{L}}\p{{N}}])", f"$1{UNIT}")
    return _split(F.regexp_replace(marked, rf"\p{{Lu}}(?<=[\p{{Ll}}{NUMBER}{UNIT},;]\s.)[\p{{L}}'-]*", NAME))


def _split(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.translate(text, _PUNCTUATION, "")), r"\s+"), "")


def _windows(width: int | Column, stride: int = 1, typed: bool = True) -> Column:
    """Position (from 1), width and hash of each window of `plain` and, if `typed`, of `template` where that differs."""
    last = F.size("plain") - width + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(stride))).otherwise(F.array().cast("array<int>"))
    size = width if isinstance(width, Column) else F.lit(width)

    def hashed(places: Column, side: str) -> Column:
        return F.transform(places, lambda at: F.struct(at.alias("at"), size.alias("width"), F.xxhash64(F.slice(side, at, size)).alias("key")))

    differ = F.filter(starts, lambda at: F.slice("plain", at, size) != F.slice("template", at, size))
    return F.concat(hashed(starts, "plain"), hashed(differ, "template")) if typed else hashed(starts, "plain")


def contaminated(documents: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """doc_id, item_id, n_windows, n_found and changed, for each document that holds `share` of an item's windows or more.

    `changed` says that the document gives the item's slots other values.  An item of fewer than `width` words is one
    window of its own length and found by its own words only, as so short a template fits unrelated text.  Items
    without words, and rows with a null id or text, are never reported.  Rows that repeat a doc_id count as one document.
    """
    both = template(F.col("text")).alias("template"), words(F.col("text")).alias("plain")
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    items = benchmark.where("item_id is not null and text is not null").select("item_id", *both).where(F.size("plain") > 0)
    long = F.size("plain") >= width
    windows = F.explode(F.when(long, _windows(width)).otherwise(_windows(F.size("plain"), typed=False))).alias("w")
    item_windows = staged(items.select("item_id", F.greatest(F.size("plain") - width + 1, F.lit(1)).alias("n_windows"), "plain", "template", windows).select(
        "item_id", "n_windows", F.col("w")["width"].alias("width"), F.col("w")["at"].alias("item_at"), F.col("w")["key"].alias("key"),
        _slice("plain").alias("item_plain"), _slice("template").alias("item_template")), "item-windows")

    # What an item may lack cuts the windows found into runs; the longest of them is at least as long as the stride.
    needed = F.ceil(F.lit(share) * F.col("n_windows"))
    run = F.ceil(needed / (F.col("n_windows") - needed + 1))
    strides = {r["width"]: max(1, min(_STRIDE, r["run"])) for r in item_windows.groupBy("width").agg(F.min(run).alias("run")).collect()} or {width: 1}
    seeds = texts.select("doc_id", *both).select("doc_id", F.explode(F.concat(
        *(F.transform(_windows(w, stride, typed=w == width), lambda x: x["key"]) for w, stride in strides.items()))).alias("key"))
    candidates = staged(seeds.join(item_windows.select("key").distinct(), "key", "left_semi").select("doc_id").distinct(), "candidates")

    read = texts.join(candidates, "doc_id", "left_semi").select("doc_id", *both)
    read = read.select("doc_id", "plain", F.explode(F.concat(*(_windows(w, typed=w == width) for w in strides))).alias("w")).select(
        "doc_id", F.col("w")["at"].alias("at"), F.col("w")["key"].alias("key"), _slice("plain").alias("doc_plain"))
    slot = F.zip_with("item_plain", "doc_plain", lambda a, b: F.struct(a.alias("asked"), b.alias("given")))
    slots = F.filter(slot, lambda pair, k: F.get("item_template", k).rlike(f"[{NUMBER}{UNIT}{NAME}]"))
    # one occurrence of an item: matches at the same distance
    occurrences = read.join(item_windows, "key").groupBy("doc_id", "item_id", "n_windows", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("found"), F.collect_set(F.when(F.col("item_plain") == F.col("doc_plain"), F.col("item_at"))).alias("same"),
        F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"))
    asked = F.array_distinct(F.transform("slots", lambda s: s["asked"]))
    consistent = F.size("slots") == F.size(asked)
    return occurrences.select(
        "doc_id", "item_id", "n_windows", (consistent & F.exists("slots", lambda s: s["asked"] != s["given"])).alias("changed"),
        F.explode(F.when(consistent, F.col("found")).otherwise(F.col("same"))).alias("item_at"),
    ).groupBy("doc_id", "item_id", "n_windows").agg(
        F.count_distinct("item_at").cast("int").alias("n_found"), F.max("changed").alias("changed"),
    ).where(F.col("n_found") >= share * F.col("n_windows"))


def _slice(side: str) -> Column:
    """The words of a text, or of its template, in the window `w`."""
    return F.slice(side, F.col("w")["at"], F.col("w")["width"])
