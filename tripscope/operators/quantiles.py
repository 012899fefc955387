"""Exact quantiles of large groups.

Spark's exact ``percentile`` keeps every value of a group in one task's memory, and the
all-time group holds every trip.  ``exact_quantiles`` selects by repeated narrowing instead:

1. a mergeable sketch of each group (``percentile_approx``, whose rank error is at most
   n / ACCURACY) gives a narrow range of values around each wanted quantile;
2. values below the range are only counted; those inside it are stored, each distinct one once;
3. while a range holds more than MOST_RANKED distinct values, it is cut into CELLS cells of
   about equal size, and only those cells stay that the quantile lies in;
4. the values that are left, a bounded number for each quantile, are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.scalars import round_even, to_miles
from tripscope.operators.periods import explode_periods

ACCURACY = 10_000
MOST_RANKED = 1_000_000
CELLS = 200


def period_values(df: DataFrame, value: str = "distance") -> DataFrame:
    """(period, x) for every trip and period it belongs to."""
    return (explode_periods(df.select("year", "month", value))
            .select("period", F.col(value).alias("x")))


def _position() -> Column:
    """Where a quantile lies in its ordered group, from 0."""
    return F.col("q") * (F.col("trips") - 1)


def exact_quantiles(values: DataFrame, qs: Sequence[float], keys: Sequence[str] = ("period",)) -> DataFrame:
    """Per group of ``values`` (columns ``keys`` and x) and each q of ``qs``: ``trips``
    (non-null values) and ``quantile`` by linear interpolation between closest ranks
    (position q * (n - 1)); 0 when the group has no values."""
    keys = list(keys)
    values = values.select(*keys, F.col("x").cast("double").alias("x"))
    margin = 10 / ACCURACY  # to both sides, ten times the sketch's error
    cuts = [c for q in qs for c in (max(q - margin, 0.0), min(q + margin, 1.0))]
    sketch = values.groupBy(*keys).agg(
        F.count("x").alias("trips"), F.min("x").alias("_min"), F.max("x").alias("_max"),
        F.percentile_approx("x", F.array(*map(F.lit, cuts)), F.lit(ACCURACY)).alias("_cuts"))
    # in a group this small, the margin may be less than one rank, so the range is the whole group
    small = F.col("trips") <= ACCURACY
    ranges = F.array(*[F.struct(F.lit(float(q)).alias("q"),
                                F.when(small, F.col("_min")).otherwise(F.col("_cuts")[2 * i]).alias("lo"),
                                F.when(small, F.col("_max")).otherwise(F.col("_cuts")[2 * i + 1]).alias("hi"))
                       for i, q in enumerate(qs)])
    targets = sketch.select(*keys, "trips", F.inline(ranges))
    x = F.col("x")
    counted = values.join(F.broadcast(targets), keys).filter(x.isNull() | (x <= F.col("hi"))) \
        .groupBy(*keys, "q", "trips", F.when(x >= F.col("lo"), x).alias("x")).agg(F.count(x).alias("_n"))
    counted = counted.checkpoint()
    while (counted.groupBy(*keys, "q").agg(F.count("x").alias("_n")).agg(F.max("_n")).first()[0] or 0) > MOST_RANKED:
        counted = _narrowed(counted, keys).checkpoint()
    ordered = Window.partitionBy(*keys, "q").orderBy(F.col("x").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    at = lambda rank: F.min(F.when(F.col("_upto") > rank, F.col("x")))
    found = counted.withColumn("_upto", F.sum("_n").over(ordered)).groupBy(*keys, "q", "trips") \
        .agg(at(F.floor(_position())).alias("_lower"), at(F.ceil(_position())).alias("_upper"))
    between = F.col("_lower") + (_position() - F.floor(_position())) * (F.col("_upper") - F.col("_lower"))
    return found.select(*keys, "trips", "q", F.coalesce(between, F.lit(0.0)).alias("quantile"))


def _narrowed(counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct values x with their number _n (a null x: all values below them), cut down to
    the cells that hold the ranks around each quantile."""
    by = [*keys, "q", "trips"]
    same = lambda other: [F.col(k).eqNullSafe(other[f"_{k}"]) for k in (*keys, "q")]
    named = lambda df: df.withColumnsRenamed({k: f"_{k}" for k in (*keys, "q")})
    grid = F.array(*[F.lit(i / CELLS) for i in range(1, CELLS)])
    cuts = named(counted.groupBy(*keys, "q").agg(F.percentile_approx("x", grid, F.lit(ACCURACY)).alias("_cuts")))
    cell = F.when(F.col("x").isNull(), F.lit(-1)).otherwise(F.size(F.filter("_cuts", lambda c: c < F.col("x"))))
    celled = counted.join(F.broadcast(cuts), same(cuts)).withColumn("_cell", cell).select(*by, "x", "_n", "_cell")
    upto = F.sum("_n").over(Window.partitionBy(*keys, "q").orderBy("_cell"))  # CELLS + 1 rows each
    around = named(celled.groupBy(*by, "_cell").agg(F.sum("_n").alias("_n")).withColumn("_upto", upto).groupBy(*keys, "q").agg(
        F.min(F.when(F.col("_upto") > F.floor(_position()), F.col("_cell"))).alias("_first"),
        F.min(F.when(F.col("_upto") > F.ceil(_position()), F.col("_cell"))).alias("_last")))
    kept = celled.join(F.broadcast(around), same(around)).filter(F.col("_last").isNull() | (F.col("_cell") <= F.col("_last")))
    return kept.groupBy(*by, F.when(F.col("_cell") >= F.col("_first"), F.col("x")).alias("x")).agg(F.sum("_n").alias("_n"))


def exact_quantile(values: DataFrame, q: float) -> DataFrame:
    """Per period of ``values`` (period, x): n and the exact q quantile
    (``quantile_m``), 0 when the period has no values."""
    return exact_quantiles(values, [q]).select("period", "trips", F.col("quantile").alias("quantile_m"))


def period_quantile(sensed: DataFrame, q: float = 0.8) -> DataFrame:
    """Per period of ``sensed``: trips (known distances), the exact q quantile
    in metres (``quantile_m`` and ``cutoff_m``) and in display miles."""
    out = exact_quantile(period_values(sensed), q)
    return out.select("period", "trips", "quantile_m", F.col("quantile_m").alias("cutoff_m"),
                      cutoff_miles("quantile_m").alias("quantile_miles"))


def cutoff_miles(metres: str | Column) -> Column:
    return round_even(to_miles(metres), 1)


def approx_quantile(sensed: DataFrame, q: float = 0.8, accuracy: int = ACCURACY) -> DataFrame:
    """Per period: trips and an approximate q quantile of distance.

    ``percentile_approx`` keeps a mergeable sketch per group, so memory stays
    bounded however large the all-time group is; its rank error is at most
    n / accuracy, and the value returned is one of the input values.
    """
    values = period_values(sensed)
    return (values.groupBy("period")
            .agg(F.count("x").alias("trips"), F.percentile_approx("x", F.lit(q), F.lit(accuracy)).alias("q"))
            .select("period", "trips", F.coalesce("q", F.lit(0.0)).alias("quantile_m")))


def filter_by_period_cutoff(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Keep rows (with a ``period`` column) whose distance is at most the
    period's ``cutoff_m``; rows with no distance are dropped.  The few cutoffs go to
    every task, since half of all rows have the period 'all'."""
    return (rows.join(F.broadcast(cutoffs.select("period", "cutoff_m")), "period")
            .filter(F.col("distance") <= F.col("cutoff_m")).drop("cutoff_m"))
