"""Daily series over the labeled view.

The series are defined on a per-period grid: the users with a labeled trip in
the period, the local dates on which some labeled trip starts in the period
(not every calendar day) and, where a mode dimension applies, the modes seen
in the period.  Smoothing is a trailing mean over up to 7 grid dates,
restarting in each period.

Two rewrites keep the work proportional to the trips instead of to the dense
users x dates x modes grid:

* A rolling mean is linear and every user shares the period's date axis, so
  the sum over users of smoothed values equals the smoothed sum over users.
  Share series therefore need only a dates x modes grid.
* Per-user ratios (emission rate, individual mode share) are non-zero or
  defined only near a user's trip days, so each user-day is spread to the
  (at most 7) grid dates whose window contains it, instead of filling zeros.
  Windows are partitioned by (period, user) and hold at most one row per grid
  date, so a traveller with many trips does not make a large partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.scalars import local_date
from tripscope.operators.periods import explode_periods

WINDOW_ROWS = 7


def with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", local_date()).filter("date IS NOT NULL")  # no day for 30 February


def grid_dates(rows: DataFrame, calendar: bool = False) -> DataFrame:
    """Per period: the dates of ``rows`` (with period and date columns, e.g.
    an exploded per-day aggregate), their 0-based index on the period's date
    axis and the period's number of dates.  With ``calendar`` the axis is
    every calendar day from the period's first to its last date, so seven
    rows are seven days.  One row per period and date, so the window over a
    period holds at most the calendar days it spans."""
    dates = rows.select("period", "date").distinct()
    if calendar:
        dates = (dates.groupBy("period").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
                 .select("period", F.explode(F.sequence("_lo", "_hi")).alias("date")))
    w = Window.partitionBy("period").orderBy("date")
    return (dates.withColumn("idx", F.row_number().over(w) - 1)
            .withColumn("n_dates", F.count("*").over(Window.partitionBy("period"))))


def smoothed(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Trailing mean of ``value`` over the current and 6 preceding rows of
    each (period, *keys), ordered by date."""
    w = Window.partitionBy("period", *keys).orderBy("date").rowsBetween(-(WINDOW_ROWS - 1), 0)
    return df.withColumn(out, F.avg(value).over(w))


def daily_by_category(rows: DataFrame, category: str, measures: dict[str, Column],
                      calendar: bool = False) -> DataFrame:
    """Zero-filled (period, date, category) totals on the period's grid of
    dates and categories seen in the period.  ``rows`` need year, month, day
    and the category; ``measures`` are additive.  The rows are aggregated per
    day once; the grid's dates and categories come from that aggregate."""
    per_day = with_date(rows).groupBy("year", "month", "date", category).agg(
        *[e.alias(n) for n, e in measures.items()])
    per_period = explode_periods(per_day).groupBy("period", "date", category).agg(
        *[F.sum(n).alias(n) for n in measures])
    dates = grid_dates(per_period, calendar)
    cats = per_period.select("period", category).distinct()
    filled = dates.join(cats, "period").join(per_period, ["period", "date", category], "left")
    return filled.na.fill(0, list(measures))


def daily_totals(rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Per period and date with rows: additive totals and distinct users.

    A date belongs to exactly one month, so the 'all' rows of a date repeat its
    month's rows; the totals are computed once per date.
    """
    per_day = (with_date(rows).groupBy("year", "month", "date")
               .agg(*[e.alias(n) for n, e in measures.items()],
                    F.count_distinct("user_id").alias("active_users")))
    return explode_periods(per_day).drop("year", "month")


def spread_to_windows(user_days: DataFrame, dates: DataFrame, values: list[str]) -> DataFrame:
    """Per (period, user, grid date j): window sums of ``values`` over the
    user's days on grid dates j-6 .. j.  Only grid dates whose window holds at
    least one of the user's days get a row."""
    indexed = user_days.join(dates.select("period", "date", "idx", "n_dates"), ["period", "date"])
    spread = indexed.withColumn(
        "j", F.explode(F.sequence(F.col("idx"), F.least(F.col("idx") + WINDOW_ROWS - 1, F.col("n_dates") - 1))))
    sums = spread.groupBy("period", "user_id", "j").agg(*[F.sum(v).alias(v) for v in values])
    return sums.join(dates.select("period", F.col("idx").alias("j"), "date"), ["period", "j"])


def window_length(idx: Column) -> Column:
    """Rows in the trailing window of the grid date with index ``idx``."""
    return F.least(idx + 1, F.lit(WINDOW_ROWS)).cast("double")


def period_users(user_days: DataFrame) -> DataFrame:
    """Per period: the number of distinct users of an exploded per-user,
    per-day table."""
    return user_days.groupBy("period").agg(F.count_distinct("user_id").alias("users"))
