"""Report periods: every calendar month, and all time, in one pass.

Instead of re-running a report once per month, each trip is given one row
per period it belongs to (its month 'YYYY-MM' and 'all') right before the
aggregate, so one grouped aggregation computes every period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.scalars import period_of

ALL = "all"


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("period", period_of("year", "month"))


def filter_period(df: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Trips of one month, one year, or all time, by local start date.  A
    month without a year is an error.  On a table partitioned by year and
    month the filter prunes partitions."""
    if month is not None and year is None:
        raise ValueError("a month needs a year")
    if year is not None:
        df = df.filter(F.col("year") == year)
    if month is not None:
        df = df.filter(F.col("month") == month)
    return df


def explode_periods(df: DataFrame) -> DataFrame:
    """One row per trip and period: its month and 'all'."""
    return df.withColumn("period", F.explode(F.array(period_of("year", "month"), F.lit(ALL))))


def period_sums(df: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Additive measures per (period, *keys) for every month and for 'all'.

    ``measures`` maps an output name to a count or sum expression.  Each row
    is counted in its month and in 'all' by one aggregate (the doubling
    happens before the map-side partial aggregation, so the shuffle carries
    only partial sums), and the trips are scanned and shuffled once.
    """
    return (explode_periods(df).groupBy("period", *keys)
            .agg(*[expr.alias(name) for name, expr in measures.items()]))


def month_list(spark: SparkSession, start: tuple[int, int], end: tuple[int, int]) -> DataFrame:
    """Calendar months from ``start`` to ``end`` inclusive, as (year, month)."""
    (y0, m0), (y1, m1) = start, end
    if (y1, m1) < (y0, m0):
        raise ValueError(f"end month {y1}-{m1:02d} precedes start month {y0}-{m0:02d}")
    n = (y1 * 12 + m1) - (y0 * 12 + m0) + 1
    idx = spark.range(n).select((F.col("id") + F.lit(y0 * 12 + m0 - 1)).alias("_i"))
    return idx.select((F.floor(F.col("_i") / 12)).cast("int").alias("year"),
                      (F.col("_i") % 12 + 1).cast("int").alias("month"))


def _months_between_bounds(monthly: DataFrame) -> DataFrame:
    """Every month between the first and last month of ``monthly`` (lazy)."""
    first_day = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    bounds = monthly.agg(F.min(first_day).alias("lo"), F.max(first_day).alias("hi"))
    return (bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("d"))
            .select(F.year("d").alias("year"), F.month("d").alias("month")))


def report_months(trips: DataFrame, start: tuple[int, int] | None = None,
                  end: tuple[int, int] | None = None) -> DataFrame:
    """Every month from start to end inclusive (defaults: the trips' first and
    last local month), plus 'all', with the number of distinct trips in each.
    Months without trips are listed with 0."""
    spark = trips.sparkSession
    monthly = (trips.select("trip_id", "year", "month").dropDuplicates(["trip_id"])
               .groupBy("year", "month").agg(F.count("*").alias("trips")))
    if start is not None and end is not None:
        months = month_list(spark, start, end)
    else:
        months = _months_between_bounds(monthly)
        if start is not None:
            months = months.filter(F.col("year") * 12 + F.col("month") >= start[0] * 12 + start[1])
        if end is not None:
            months = months.filter(F.col("year") * 12 + F.col("month") <= end[0] * 12 + end[1])
    listed = (months.join(monthly, ["year", "month"], "left")
              .select(period_of("year", "month").alias("period"), "year", "month",
                      F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))
    overall = monthly.agg(F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("trips")).select(
        F.lit(ALL).alias("period"), F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("month"), "trips")
    return listed.unionByName(overall)
