"""Share, mean-length and frequency reports over the trip views.

Every report covers each calendar month ('YYYY-MM') and all time ('all').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.scalars import weekday_name
from tripscope.operators import quantiles as Q
from tripscope.operators import shares as S
from tripscope.operators.periods import explode_periods, period_sums
from tripscope.plans.context import Inputs

SHARE_COLUMNS = ["period", "view", "folded", "label", "value", "percent"]


def _other_for_view() -> Column:
    return F.when(F.col("view") == "sensed", F.lit("OTHER")).otherwise(F.lit("other"))


def view_shares(stacked: DataFrame, label: str, value: Column) -> DataFrame:
    """Shares per period and view of a stacked frame (see ``Inputs.stacked``):
    the sensed view is grouped by primary mode, the others by ``label``."""
    lbl = F.col(label)
    if "primary_mode" in stacked.columns:
        lbl = F.when(F.col("view") == "sensed", F.col("primary_mode")).otherwise(lbl)
    totals = period_sums(stacked.withColumn("label", lbl), ["view", "label"], {"value": value})
    return S.share_rows(totals, ["period", "view"], _other_for_view()).select(*SHARE_COLUMNS)


def ntrips_total(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Mode share of trips per period for the labeled, inferred and sensed views."""
    inp = inputs or Inputs(spark, data_dir)
    return view_shares(inp.stacked(), "mode_confirm_w_other", S.trip_count())


def ntrips_commute_mode_confirm(spark: SparkSession, data_dir: str,
                                inputs: Inputs | None = None) -> DataFrame:
    """Mode share of commute trips (raw purpose exactly 'work')."""
    inp = inputs or Inputs(spark, data_dir)
    work = inp.stacked(("labeled", "inferred")).filter(F.col("purpose_confirm") == F.lit("work"))
    return view_shares(work, "mode_confirm_w_other", S.trip_count())


def ntrips_purpose(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Purpose share of trips per period for the labeled and inferred views."""
    inp = inputs or Inputs(spark, data_dir)
    return view_shares(inp.stacked(("labeled", "inferred")), "purpose_confirm_w_other", S.trip_count())


def total_trip_length(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Share of miles by mode per period for the three views."""
    inp = inputs or Inputs(spark, data_dir)
    return view_shares(inp.stacked(), "mode_confirm_w_other", S.miles_sum())


def is_air() -> Column:
    """Trips by air in stacked views.  A label without a base mode is none."""
    return F.when(F.col("view") == "sensed", F.col("primary_mode").eqNullSafe("AIR_OR_HSR")).otherwise(
        F.col("base_mode").eqNullSafe("AIR"))


def _land(inp: Inputs, infer_base_mode: bool = False) -> DataFrame:
    """The three views without air travel: base mode AIR for labels (NULL
    base modes, as on predicted trips, stay unless ``infer_base_mode``),
    AIR_OR_HSR for sensed trips."""
    return inp.stacked(infer_base_mode=infer_base_mode).filter(~is_air())


def total_trip_length_land(spark: SparkSession, data_dir: str, inputs: Inputs | None = None,
                           infer_base_mode: bool = False) -> DataFrame:
    """Share of miles by mode per period without air travel.  With
    ``infer_base_mode`` predicted flights are removed too."""
    return view_shares(_land(inputs or Inputs(spark, data_dir), infer_base_mode), "mode_confirm_w_other",
                       S.miles_sum())


def ntrips_under80(spark: SparkSession, data_dir: str, q: float = 0.8,
                   inputs: Inputs | None = None) -> DataFrame:
    """Mode share of trips no longer than the period's q-quantile sensed distance.

    One cutoff per period, from all sensed trips, serves the three views.  Cutoffs and
    shares read the same stored views.
    """
    inp = inputs or Inputs(spark, data_dir, materialize=True)
    cutoffs = Q.period_quantile(inp.sensed, q).select("period", "cutoff_m")
    stacked = inp.stacked()
    lbl = F.when(F.col("view") == "sensed", F.col("primary_mode")).otherwise(F.col("mode_confirm_w_other"))
    return _under_cutoff_shares(stacked.withColumn("label", lbl), cutoffs, ["view"], _other_for_view()).select(
        *SHARE_COLUMNS, "cutoff_m", Q.cutoff_miles("cutoff_m").alias("cutoff_miles"))


def _under_cutoff_shares(stacked: DataFrame, cutoffs: DataFrame, keys: list[str], other: Column) -> DataFrame:
    """Shares of trips at or below their period's cutoff.  The cutoff differs
    per period, so each trip is first given one row per period it belongs to."""
    rows = Q.filter_by_period_cutoff(explode_periods(stacked), cutoffs)
    totals = rows.groupBy("period", *keys, "label").agg(S.trip_count().alias("value"))
    shares = S.share_rows(totals, ["period", *keys], other)
    return shares.join(cutoffs, "period", "left")


def mean_length(df: DataFrame, label: str, min_trips: int = 3) -> DataFrame:
    """Trips (known distances), total and mean miles per period and category,
    keeping categories with at least ``min_trips`` trips."""
    totals = period_sums(df.withColumn("label", F.col(label)), ["label"],
                         {"trips": F.count("distance"), "total_miles": F.sum("miles")})
    return (totals.filter(F.col("trips") >= min_trips)
            .select("period", "label", "trips", F.coalesce("total_miles", F.lit(0.0)).alias("total_miles"),
                    F.try_divide(F.col("total_miles"), F.col("trips")).alias("mean_miles")))


def per_day(df: DataFrame) -> DataFrame:
    """Trips per local day of month; the 'all' period pools every month."""
    return (period_sums(df, ["day"], {"trips": F.count("*")})
            .select("period", "day", "trips"))


def per_weekday(df: DataFrame) -> DataFrame:
    """Trips per local weekday (Monday is 0)."""
    return (period_sums(df.withColumn("weekday_index", F.col("weekday")), ["weekday_index"],
                        {"trips": F.count("*")})
            .select("period", "weekday_index", weekday_name("weekday_index").alias("weekday"), "trips"))


def average_miles_mode_confirm(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Mean trip length in miles per labeled mode (at least three trips)."""
    return mean_length((inputs or Inputs(spark, data_dir)).labeled, "mode_confirm_w_other")


def ntrips_per_day(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Labeled trips per local day of month."""
    return per_day((inputs or Inputs(spark, data_dir)).labeled)


def ntrips_per_weekday(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Labeled trips per local weekday."""
    return per_weekday((inputs or Inputs(spark, data_dir)).labeled)


def average_miles_sensed_mode(spark: SparkSession, data_dir: str, beacon_only: bool = False,
                              inputs: Inputs | None = None) -> DataFrame:
    """Mean trip length in miles per sensed (or beacon) mode."""
    return mean_length((inputs or Inputs(spark, data_dir)).sensed_or_beacon(beacon_only), "primary_mode")


def ntrips_sensed_per_day(spark: SparkSession, data_dir: str, beacon_only: bool = False,
                          inputs: Inputs | None = None) -> DataFrame:
    """Sensed (or beacon) trips per local day of month."""
    return per_day((inputs or Inputs(spark, data_dir)).sensed_or_beacon(beacon_only))


def ntrips_sensed_per_weekday(spark: SparkSession, data_dir: str, beacon_only: bool = False,
                              inputs: Inputs | None = None) -> DataFrame:
    """Sensed (or beacon) trips per local weekday."""
    return per_weekday((inputs or Inputs(spark, data_dir)).sensed_or_beacon(beacon_only))


# Studied-mode reports: the labeled and inferred views restricted to trips
# whose raw mode is the studied mode.

def _studied_views(inp: Inputs, mode: str) -> DataFrame:
    return inp.studied(inp.stacked(("labeled", "inferred")), mode)


def ntrips_mode_purpose(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                        inputs: Inputs | None = None) -> DataFrame:
    """Purpose share of studied-mode trips."""
    inp = inputs or Inputs(spark, data_dir)
    return view_shares(_studied_views(inp, studied_mode), "purpose_confirm_w_other", S.trip_count())


def total_trip_length_mode_replaced_mode(spark: SparkSession, data_dir: str,
                                         studied_mode: str = "e-bike",
                                         inputs: Inputs | None = None) -> DataFrame:
    """Share of studied-mode miles by the mode each trip replaced."""
    inp = inputs or Inputs(spark, data_dir)
    return view_shares(_studied_views(inp, studied_mode), "replaced_mode_w_other", S.miles_sum())


def ntrips_mode_total(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                      inputs: Inputs | None = None) -> DataFrame:
    """Share of studied-mode trips by the mode each replaced."""
    inp = inputs or Inputs(spark, data_dir)
    return view_shares(_studied_views(inp, studied_mode), "replaced_mode_w_other", S.trip_count())


def average_miles_replaced_mode(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                                inputs: Inputs | None = None) -> DataFrame:
    """Mean studied-mode trip length per replaced mode (at least three trips)."""
    inp = inputs or Inputs(spark, data_dir)
    return mean_length(inp.studied(inp.labeled, studied_mode), "replaced_mode_w_other")


def ntrips_mode_per_day(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                        inputs: Inputs | None = None) -> DataFrame:
    inp = inputs or Inputs(spark, data_dir)
    return per_day(inp.studied(inp.labeled, studied_mode))


def ntrips_mode_per_weekday(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                            inputs: Inputs | None = None) -> DataFrame:
    inp = inputs or Inputs(spark, data_dir)
    return per_weekday(inp.studied(inp.labeled, studied_mode))


# Survey deployments: sensed shares only.

def _sensed_share(df: DataFrame, value: Column) -> DataFrame:
    totals = period_sums(df.withColumn("label", F.col("primary_mode")), ["label"], {"value": value})
    return S.share_rows(totals, ["period"], F.lit("OTHER"))


def ntrips_total_survey(spark: SparkSession, data_dir: str, beacon_only: bool = False,
                        inputs: Inputs | None = None) -> DataFrame:
    """Sensed shares of trips and of miles per period."""
    df = (inputs or Inputs(spark, data_dir)).sensed_or_beacon(beacon_only)
    trips = _sensed_share(df, S.trip_count().cast("double")).withColumn("measure", F.lit("trips"))
    miles = _sensed_share(df, S.miles_sum()).withColumn("measure", F.lit("miles"))
    return trips.unionByName(miles).select("period", "measure", "folded", "label", "value", "percent")


def ntrips_under80_survey(spark: SparkSession, data_dir: str, beacon_only: bool = False,
                          q: float = 0.8,
                          inputs: Inputs | None = None) -> DataFrame:
    """Sensed share of trips at or below the period's q-quantile distance."""
    inp = inputs or Inputs(spark, data_dir)
    cutoffs = Q.period_quantile(inp.sensed, q).select("period", "cutoff_m")
    df = inp.sensed_or_beacon(beacon_only)
    stacked = df.select(F.col("primary_mode").alias("label"), "year", "month", "distance", "miles")
    return _under_cutoff_shares(stacked, cutoffs, [], F.lit("OTHER")).select(
        "period", "folded", "label", "value", "percent", "cutoff_m")


def total_trip_length_land_survey(spark: SparkSession, data_dir: str, beacon_only: bool = False,
                                  inputs: Inputs | None = None) -> DataFrame:
    """Sensed share of miles without air and high-speed rail."""
    inp = inputs or Inputs(spark, data_dir)
    if beacon_only:
        df = inp.beacon
    else:
        df = inp.sensed.filter(~F.col("primary_mode").eqNullSafe("AIR_OR_HSR"))
    return _sensed_share(df, S.miles_sum()).select("period", "folded", "label", "value", "percent")


def mode_share_by_program(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Labeled mode share per program and period, all programs in one pass."""
    inp = inputs or Inputs(spark, data_dir)
    df = inp.labeled.withColumn("label", F.col("mode_confirm_w_other"))
    totals = period_sums(df, ["program", "label"], {"value": S.trip_count()})
    return S.share_rows(totals, ["program", "period"], F.lit("other")).select(
        "program", "period", "folded", "label", "value", "percent")

