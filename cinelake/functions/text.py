"""Word and shingle expressions for free text such as film overviews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything that is not a Unicode letter separates words.
NON_LETTERS = r"[^\p{L}]+"


def words(c: Column | str) -> Column:
    """Maximal runs of Unicode letters, each lower-cased, in text order.

    Digits, apostrophes, quotes and other marks separate words; NULL text gives
    NULL.  Splitting happens before lower-casing, so a letter whose lower case
    adds a combining mark still stays inside its word.
    """
    c = F.col(c) if isinstance(c, str) else c
    parts = F.filter(F.split(c, NON_LETTERS), lambda w: w != "")
    return F.transform(parts, lambda w: F.lower(w))


def shingles(word_array: Column, n: int = 3) -> Column:
    """The distinct runs of ``n`` consecutive words, each joined by one space."""
    count = F.size(word_array) - (n - 1)
    idx = F.sequence(F.lit(0), count - 1)
    runs = F.transform(
        idx, lambda i: F.array_join(F.slice(word_array, i + 1, F.lit(n)), " "))
    return F.array_distinct(F.when(count > 0, runs).otherwise(F.array().cast("array<string>")))
