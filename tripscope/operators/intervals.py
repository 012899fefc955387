"""The mean of a group with its 95% interval, from standard errors or by resampling."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 500  # distinct values that a group is resampled from
DRAWS = 4000


def normal_interval(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: ``users`` (non-null values), their ``mean``, and ``lower`` and ``upper``, 1.96
    standard errors to both sides; null for fewer than two values."""
    stats = df.groupBy(*keys).agg(F.count(value).alias("users"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("_sd"))
    half = F.when(F.col("users") >= 2, F.lit(1.96) * F.col("_sd") / F.sqrt("users"))
    return stats.select(*keys, "users", "mean", (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"))


def _resampled(bins: pd.Series) -> pd.DataFrame:
    """The 0.025 and 0.975 quantiles of the mean over random draws with replacement, as many
    as the group has values."""
    def interval(group) -> tuple[float, float]:
        counts = np.array([b["n"] for b in group], np.int64)
        values = np.array([b["x"] for b in group])
        n = counts.sum()
        drawn = np.random.default_rng(n).multinomial(n, counts / n, DRAWS)
        # about the first value, so that equal values give exactly their own mean
        means = values[0] + drawn @ (values - values[0]) / n
        low, high = np.quantile(means, [0.025, 0.975], method="inverted_cdf")
        return float(low), float(high)

    return pd.DataFrame([interval(g) for g in bins], columns=["low", "high"])


def resampled_interval(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group of ``keys`` (never null): ``users`` (non-null values), their ``mean``, and its
    interval ``ci_low`` to ``ci_high`` by resampling.

    A group with more than BINS values is counted in BINS bins of equal width first, each standing
    for the mean of its values.  So Spark reduces a group of any size to a short list, and only
    that is drawn from.  Repeated runs give the same interval.
    """
    x = F.col(value).cast("double")
    rows = df.filter(x.isNotNull()).select(*keys, x.alias("x"))
    limits = rows.groupBy(*keys).agg(F.count("x").alias("users"), F.avg("x").alias("mean"), F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / BINS
    cell = F.when((F.col("users") <= BINS) | (width == 0), F.col("x")).otherwise(F.floor((F.col("x") - F.col("_lo")) / width).cast("double"))
    group = [*keys, "users", "mean"]
    binned = rows.join(limits, list(keys)).groupBy(*group, cell.alias("_cell")).agg(F.avg("x").alias("x"), F.count("*").alias("n"))
    draw = F.pandas_udf(_resampled, "low double, high double")
    return binned.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("x", "n"))).alias("_bins")) \
        .select(*group, draw("_bins").alias("_ci")).select(*group, F.col("_ci.low").alias("ci_low"), F.col("_ci.high").alias("ci_high"))
