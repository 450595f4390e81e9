"""Timestamp and date text handling.

Event timestamps travel as text ``yyyy-MM-dd HH:mm:ss`` with no zone.  They are
kept as text (lossless, sorts like time) and parsed to ``timestamp_ntz`` only for
arithmetic, so no session time zone ever shifts a result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATE_THEN_TIME = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?\z"
_EXACT_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_LENIENT_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_prefix(c) -> Column:
    """Date written in the first ten characters, NULL unless they form a real yyyy-MM-dd date."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(_DATE_ONLY), head.try_cast("date"))


def date_at_start(c) -> Column:
    """Date at the start of the text when it is yyyy-MM-dd alone or followed by a space or T."""
    c = _col(c)
    return F.when(c.rlike(_DATE_THEN_TIME), F.substring(c, 1, 10).try_cast("date"))


def parse_timestamp(c) -> Column:
    """yyyy-MM-dd HH:mm:ss (T allowed for the space, optional fraction) as timestamp_ntz, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_LENIENT_TS), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def parse_exact_timestamp(c) -> Column:
    """Exactly yyyy-MM-dd HH:mm:ss naming a real wall-clock time, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_EXACT_TS), c.try_cast("timestamp_ntz"))


def is_exact_timestamp(c) -> Column:
    return F.coalesce(parse_exact_timestamp(c).isNotNull(), F.lit(False))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from start to end of two timestamp_ntz values, with no zone applied."""
    return epoch_micros_utc(end) - epoch_micros_utc(start)


def whole_units_between(start: Column, end: Column, micros_per_unit: int) -> Column:
    """Whole units from start to end, truncated toward zero (negative when end precedes start)."""
    return F.call_function("div", micros_between(start, end), F.lit(micros_per_unit))


def hours_between(start_text, end_text) -> Column:
    """Whole hours between two timestamp texts as int, truncated toward zero; NULL if either is invalid."""
    return whole_units_between(parse_timestamp(start_text), parse_timestamp(end_text), MICROS_PER_HOUR).cast("int")


def epoch_micros_utc(ntz: Column) -> Column:
    """Epoch microseconds of a wall-clock timestamp_ntz read as UTC.

    The difference of two wall-clock values has no zone, whereas Spark's timestamp_diff passes
    through the session time zone even for timestamp_ntz, which shifts times that fall in a
    daylight-saving gap.  ``ntz`` is named only once, as Spark parses its text again for every mention.
    """
    since = ntz - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("decimal(20,6)") * MICROS_PER_SECOND).cast("long")
