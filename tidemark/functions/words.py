"""Splitting product names into words.

A word is a maximal run of Unicode letters or digits; every other character
separates (spaces, full-width spaces, brackets, '+').  Case and repeats are
kept and a run of Chinese characters stays one word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Array of the words of a text; NULL text gives NULL (no rows when
    exploded)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def explode_words(
    df: DataFrame,
    text: str,
    word: str = "word",
    pos: str | None = None,
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """One row per word of ``text`` with the other columns kept (a lateral
    table-function join).  ``pos`` names an optional 1-based position."""
    if pos is None:
        return df.select("*", F.explode(words(text, pattern)).alias(word))
    return df.select(
        "*", F.posexplode(words(text, pattern)).alias("_pos0", word)
    ).withColumn(pos, (F.col("_pos0") + 1).cast("int")).drop("_pos0")
