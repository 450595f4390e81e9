"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a row in delimited staging: line feed, carriage return, \u0001.
ROW_DELIMITERS = "\n\r\u0001"


def drop_row_delimiters(c) -> Column:
    """Remove every line feed, carriage return and \\u0001; nothing else changes."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, ROW_DELIMITERS, "")


def has_row_delimiter(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike("[\n\r\u0001]")
