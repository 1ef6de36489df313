"""Words and sizes of texts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than the space and the ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text, 0 where it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def byte_count(text: str | Column) -> Column:
    """Length of a text in UTF-8 bytes, 0 where it is null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
