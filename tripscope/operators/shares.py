"""Category shares: totals per category, percent of the period total, and the
folded variant in which small categories are merged into 'other'."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.config import FOLD_PERCENT
from tripscope.functions.scalars import round_even


def trip_count() -> Column:
    """Trips with a known distance (the reports count distances)."""
    return F.count("distance")


def miles_sum() -> Column:
    """Miles travelled; a category whose distances are all missing gives 0."""
    return F.coalesce(F.sum("miles"), F.lit(0.0))


def share_rows(totals: DataFrame, group_cols: Sequence[str], other: Column) -> DataFrame:
    """Unfolded (folded=false) and folded (folded=true) share rows of a totals
    table with columns ``group_cols``, ``label`` and ``value``.

    percent = 100 * value / group total, rounded half-to-even to 1 place.
    Folding merges categories of at most 2.0 percent into the other category
    (``other`` names it per group): their values and rounded percents are
    summed; an other category above the threshold adds the sums to its own,
    one at or below it takes exactly the sums, and a missing one is added only
    when the summed value is above 0.

    The totals table is small (periods x views x categories).  Everything is
    window aggregates over each group and one explode: each row yields its
    unfolded row and, when kept, its folded row, and the group's first row
    also yields the merged other row.
    """
    group_cols = list(group_cols)
    w = Window.partitionBy(*group_cols)
    pct = round_even(F.try_divide(F.col("value") * F.lit(100.0), F.sum("value").over(w)), 1)
    p = totals.withColumn("percent", pct).withColumn("_other", other)
    small = F.coalesce(F.col("percent") <= F.lit(FOLD_PERCENT), F.lit(False))  # no percent of a total of 0
    is_other = F.col("label") == F.col("_other")
    vtype = totals.schema["value"].dataType
    zero = F.lit(0).cast(vtype)
    t = p.select("*",
                 F.sum(F.when(small, F.col("value"))).over(w).alias("_sv"),
                 F.sum(F.when(small, F.col("percent"))).over(w).alias("_sp"),
                 F.max(F.when(is_other & ~small, F.col("value"))).over(w).alias("_ov"),
                 F.max(F.when(is_other & ~small, F.col("percent"))).over(w).alias("_op"),
                 F.max(is_other).over(w).alias("_has"),
                 (F.row_number().over(w.orderBy("label")) == 1).alias("_first"))
    merged_value = (F.coalesce("_ov", zero) + F.coalesce("_sv", zero)).cast(vtype)
    merged_pct = round_even(F.coalesce("_op", F.lit(0.0)) + F.coalesce("_sp", F.lit(0.0)), 1)

    def out(folded: bool, label: Column, value: Column, percent: Column) -> Column:
        return F.struct(F.lit(folded).alias("folded"), label.alias("label"), value.alias("value"),
                        percent.alias("percent"))

    rows = F.array(
        out(False, F.col("label"), F.col("value"), F.col("percent")),
        F.when(~small & ~is_other, out(True, F.col("label"), F.col("value"), F.col("percent"))),
        F.when(F.col("_first") & (F.col("_has") | (merged_value > 0)),
               out(True, F.col("_other"), merged_value, merged_pct)))
    return (t.select(*group_cols, F.explode(F.filter(rows, lambda x: x.isNotNull())).alias("_r"))
            .select(*group_cols, "_r.folded", "_r.label", "_r.value", "_r.percent"))




def rank_rows(df: DataFrame, group_cols: Sequence[str], value: str = "value", key: str = "label",
              descending: bool = True) -> DataFrame:
    """Add ``rank`` (1 = largest ``value`` unless ``descending`` is off) within
    each group; ties are broken by ``key`` so the order is repeatable."""
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w = Window.partitionBy(*group_cols).orderBy(order, F.col(key))
    return df.withColumn("rank", F.row_number().over(w))


def merge_diagnostics(first: DataFrame, second: DataFrame, keys: Sequence[str] = ("period", "counter")) -> DataFrame:
    """Union of two (keys, value) counter tables; where both hold a counter the
    first non-null value wins."""
    keys = list(keys)
    a = first.select(*keys, F.col("value").alias("_a"))
    b = second.select(*keys, F.col("value").alias("_b"))
    return a.join(b, keys, "full").select(*keys, F.coalesce("_a", "_b").alias("value"))
