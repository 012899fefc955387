"""Column helpers for whole texts, built from Spark functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACES = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda function a plain reference to a computed column is worked
    out again for every element; binding it as a lambda argument avoids that.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """The words of a text in order; a null has none."""
    return F.array_remove(F.split(text_or_empty(text), SPACES), "")


def positions(n: Column) -> Column:
    """0 to n - 1; empty for n < 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def shingle_hashes(text: str | Column, size: int) -> Column:
    """The 64-bit hash of every run of ``size`` words, in order, repeats included.
    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none."""
    def runs(w: Column) -> Column:
        whole = F.transform(F.slice(F.array(F.array_join(w, " ")), 1, F.least(F.size(w), F.lit(1))),
                            lambda x: F.xxhash64(x))
        hashed = F.transform(positions(F.size(w) - (size - 1)),
                             lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        return F.when(F.size(w) >= size, hashed).otherwise(whole)

    return let(words(text), runs)
