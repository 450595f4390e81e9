"""Survey question score bounds and feedback labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEGATIVE, NEUTRAL, POSITIVE = "Negative", "Neutral", "Positive"
SCALE = "Scale"
BANDS = ("negative", "neutral", "positive")
SCALE_QUESTIONS = ("Q1", "Q2", "Q3", "Q5")
BOUND_COLUMNS = [f"{b}_{end}" for b in BANDS for end in ("lo", "hi")]


def _range_ends(range_text: Column):
    """lo and hi of 'lo-hi': the first two pieces between hyphens, as integers."""
    pieces = F.split(range_text, "-")
    return F.get(pieces, F.lit(0)).try_cast("int"), F.get(pieces, F.lit(1)).try_cast("int")


def question_bounds(questions: DataFrame) -> DataFrame:
    """One row per question with six integer bounds; NULL unless response_type is exactly Scale."""
    scale = F.col("response_type") == F.lit(SCALE)
    cols = [F.col("question_id")]
    for band in BANDS:
        lo, hi = _range_ends(F.col(f"{band}_response_range"))
        cols.append(F.when(scale, lo).alias(f"{band}_lo"))
        cols.append(F.when(scale, hi).alias(f"{band}_hi"))
    return questions.select(*cols)


def band_label(score: Column, bounds: dict) -> Column:
    """First inclusive range containing the score, in the order Negative, Neutral, Positive.

    ``bounds`` maps each of BOUND_COLUMNS to an int or None.  A NULL score, a NULL bound
    or a score in no range gives NULL.
    """
    expr = None
    for band, label in zip(BANDS, (NEGATIVE, NEUTRAL, POSITIVE)):
        lo, hi = bounds.get(f"{band}_lo"), bounds.get(f"{band}_hi")
        if lo is None or hi is None:
            continue
        cond = (score >= F.lit(lo)) & (score <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def yes_no_label(answer: Column) -> Column:
    """Exactly N is Negative, exactly Y is Positive, anything else NULL."""
    return F.when(answer == F.lit("N"), F.lit(NEGATIVE)).when(answer == F.lit("Y"), F.lit(POSITIVE))


def checked_scale_bounds(questions: DataFrame) -> dict:
    """Bounds of the scale questions Q1, Q2, Q3 and Q5 as plain values, keyed by question id.

    Fails when any question id appears twice, since it would multiply every labelled
    row.  One small job answers both: per question id, its row count and bounds; only
    duplicated ids and the four scale ids come back (at most five rows), and the
    bounds become literals in the label expressions, so labelling needs no join.
    """
    per_id = question_bounds(questions).groupBy("question_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in BOUND_COLUMNS])
    rows = (per_id.where((F.col("_n") > 1) | F.col("question_id").isin(*SCALE_QUESTIONS))
            .orderBy(F.col("_n").desc()).limit(len(SCALE_QUESTIONS) + 1).collect())
    for r in rows:
        if r["_n"] > 1:
            raise ValueError(f"question id {r['question_id']} appears more than once in the question dimension")
    return {r["question_id"]: {c: r[c] for c in BOUND_COLUMNS} for r in rows}


def feedback_columns(bounds: dict, scores: dict) -> list:
    """The five feedback label columns.  ``scores`` maps Q1..Q5 to the answer columns."""
    from caseflow.schemas import FEEDBACK_COLUMNS

    cols = []
    for q, name in FEEDBACK_COLUMNS.items():
        answer = scores[q]
        if q == "Q4":
            cols.append(yes_no_label(answer).alias(name))
        else:
            b = bounds.get(q, {})
            cols.append(band_label(answer.try_cast("int"), b).alias(name))
    return cols
