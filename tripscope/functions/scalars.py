"""Scalar column expressions used across the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.config import LB_PER_KG, MILES_PER_METRE

# English weekday names, Monday first (index 0), as in the trips' weekday field.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: str | Column, places: int) -> Column:
    """Half-to-even rounding on the scaled value, as NumPy's ``round`` does.

    ``rint(x * 10^n) / 10^n``: for 0.25 to one place this gives 0.2, where
    Spark's ``round`` gives 0.3.
    """
    scale = float(10 ** places)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def to_miles(metres: str | Column) -> Column:
    return col_(metres) * F.lit(MILES_PER_METRE)


def kg_to_lb(kg: str | Column) -> Column:
    return col_(kg) * F.lit(LB_PER_KG)


def program_of(token: str | Column) -> Column:
    """Text before the first underscore, or the whole token without one."""
    return F.substring_index(col_(token), "_", 1)


def is_tester(token: str | Column) -> Column:
    """Testers carry the literal substring ``_test_`` (underscores are literal)."""
    return col_(token).contains("_test_")


def period_of(year: str | Column = "year", month: str | Column = "month") -> Column:
    """'YYYY-MM' of a local year and month."""
    return F.format_string("%04d-%02d", col_(year), col_(month))


def local_date(year="year", month="month", day="day") -> Column:
    """The calendar date, NULL for one that does not exist (30 February)."""
    return F.format_string("%04d-%02d-%02d", col_(year), col_(month), col_(day)).try_cast("date")


def weekday_name(index: str | Column) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.try_element_at(names, col_(index) + F.lit(1))


def canonical_uuid(text: str | Column) -> Column:
    """Lower-case hyphenated UUID of a free-text user reference, else NULL.

    Removes 'urn:' and 'uuid:', strips braces from both ends and removes
    hyphens; exactly 32 hex digits must remain.  Blanks are not trimmed.
    """
    t = F.regexp_replace(F.regexp_replace(col_(text), "urn:", ""), "uuid:", "")
    t = F.regexp_replace(t, r"^[{}]+|[{}]+$", "")
    t = F.regexp_replace(t, "-", "")
    t = F.lower(t)
    hyphenated = F.concat_ws(
        "-", F.substring(t, 1, 8), F.substring(t, 9, 4), F.substring(t, 13, 4),
        F.substring(t, 17, 4), F.substring(t, 21, 12))
    return F.when(t.rlike("^[0-9a-f]{32}$") & (F.length(t) == 32), hyphenated)


def map_value(m: str | Column, key: str) -> Column:
    """Value of ``key`` in a map column, NULL when the map or key is missing."""
    return F.try_element_at(col_(m), F.lit(key))


def non_empty(c: str | Column) -> Column:
    """True when a map or array column holds at least one element (NULL is empty)."""
    return F.coalesce(F.size(col_(c)) > 0, F.lit(False))
