"""Energy and CO2 of labeled trips, and the impact of the mode switch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.scalars import kg_to_lb, round_even
from tripscope.operators.periods import period_sums

FOOTPRINT_COLUMNS = ["trip_id", "user_id", "mode_confirm", "replaced_mode", "actual_kwh", "replaced_kwh",
                     "actual_co2_lb", "replaced_co2_lb", "energy_impact", "co2_impact_lb"]


def trip_footprints(labeled: DataFrame, intensities: DataFrame, kilograms: bool = False) -> DataFrame:
    """Add kWh and CO2 (pounds, or ``kilograms``) for the actual and the replaced mode.

    The factor table is joined twice by exact mode value .  Each side is NULL on its own when its mode is missing or has
    no factor row, or the distance is unknown.  Impacts (replaced minus
    actual) are rounded half-to-even to 3 places per trip; pounds are
    converted before subtracting.
    """
    factors = intensities.dropDuplicates(["mode"])
    act = factors.select(F.col("mode").alias("_a_mode"),
                                           F.col("kwh_per_km").alias("_a_kwh"),
                                           F.col("kg_co2_per_km").alias("_a_co2"))
    rep = factors.select(F.col("mode").alias("_r_mode"),
                                           F.col("kwh_per_km").alias("_r_kwh"),
                                           F.col("kg_co2_per_km").alias("_r_co2"))
    km = F.col("distance") / F.lit(1000.0)
    weight = (lambda kg: kg) if kilograms else kg_to_lb
    out = (labeled.join(act, F.col("mode_confirm") == F.col("_a_mode"), "left")
           .join(rep, F.col("replaced_mode") == F.col("_r_mode"), "left")
           .withColumn("actual_kwh", km * F.col("_a_kwh"))
           .withColumn("replaced_kwh", km * F.col("_r_kwh"))
           .withColumn("actual_co2_lb", weight(km * F.col("_a_co2")))
           .withColumn("replaced_co2_lb", weight(km * F.col("_r_co2")))
           .withColumn("energy_impact", round_even(F.col("replaced_kwh") - F.col("actual_kwh"), 3))
           .withColumn("co2_impact_lb", round_even(F.col("replaced_co2_lb") - F.col("actual_co2_lb"), 3)))
    return out.drop("_a_mode", "_a_kwh", "_a_co2", "_r_mode", "_r_kwh", "_r_co2")


def thousandths(c) -> F.Column:
    """A value already rounded to 3 places as an exact integer count of
    thousandths, so sums do not depend on the order of addition."""
    return F.rint(c * F.lit(1000.0)).cast("bigint")


def thousandths_to_hundredths(t) -> F.Column:
    """An exact sum of thousandths rounded half-to-even to 2 places.  The
    division by 10 is exact for the integers involved, so a tie such as
    35.535 rounds to 35.54 regardless of floating-point noise."""
    return F.rint(t / F.lit(10.0)) / F.lit(100.0)


def impact_by_replaced_mode(footprints: DataFrame, impact: str) -> DataFrame:
    """Per period and replaced mode: total and mean of per-trip ``impact``, a
    saving flag (total above 0) and the period's net total to 2 places.

    Missing impacts are skipped; a group of only missing impacts has total 0
    and no mean.
    """
    df = footprints.withColumn("label", F.col("replaced_mode_w_other")).withColumn("_t", thousandths(F.col(impact)))
    sums = period_sums(df, ["label"], {"_s": F.sum("_t"), "_n": F.count("_t")})
    total = F.coalesce(F.col("_s"), F.lit(0)) / F.lit(1000.0)
    out = sums.select("period", "label", total.alias("total"),
                      F.try_divide(F.col("_s") / F.lit(1000.0), F.col("_n")).alias("mean"),
                      (total > 0).alias("saving"), F.coalesce("_s", F.lit(0)).alias("_s0"))
    net = out.groupBy("period").agg(thousandths_to_hundredths(F.sum("_s0")).alias("net_total"))
    return out.join(net, "period").select("period", "label", "total", "mean", "saving", "net_total")


def impact_totals(footprints: DataFrame, keys: list[str]) -> DataFrame:
    """Per period and ``keys``: trips, net energy and CO2 impact (2 places) and
    trips missing either impact."""
    df = (footprints.withColumn("_e", thousandths(F.col("energy_impact")))
          .withColumn("_c", thousandths(F.col("co2_impact_lb"))))
    sums = period_sums(df, keys, {
        "trips": F.count("*"), "_e": F.sum("_e"), "_c": F.sum("_c"),
        "unmatched": F.count_if(F.col("energy_impact").isNull() | F.col("co2_impact_lb").isNull())})
    return sums.select(*keys, "period", "trips",
                       thousandths_to_hundredths(F.coalesce("_e", F.lit(0))).alias("energy_total"),
                       thousandths_to_hundredths(F.coalesce("_c", F.lit(0))).alias("co2_total_lb"),
                       "unmatched")
