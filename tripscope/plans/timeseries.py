"""Daily trend series of labeled trips, per period (each month and 'all')."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.operators import timeseries as T
from tripscope.operators.intervals import normal_interval
from tripscope.operators.periods import explode_periods
from tripscope.plans.context import Inputs


def footprinted(inp: Inputs, exclude_air: bool = False) -> DataFrame:
    """Labeled trips with footprints; ``exclude_air`` drops base mode AIR."""
    return inp.footprints.filter(~F.col("base_mode").eqNullSafe("AIR")) if exclude_air else inp.footprints


def ts_users(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Distinct users with a labeled trip per local date."""
    daily = T.daily_totals((inputs or Inputs(spark, data_dir)).labeled, {})
    return daily.select("period", "date", "active_users")


def _per_user(inp: Inputs, measure: str, name: str, exclude_air: bool = False) -> DataFrame:
    fp = footprinted(inp, exclude_air)
    daily = T.daily_totals(fp, {name: F.sum(F.coalesce(F.col(measure), F.lit(0.0)))})
    return daily.select("period", "date", name, "active_users",
                        (F.col(name) / F.col("active_users")).alias("value"))


def ts_emissions_user(spark: SparkSession, data_dir: str, inputs: Inputs | None = None,
                      exclude_air: bool = False) -> DataFrame:
    """Net daily CO2 (pounds) of labeled trips per active user.  Air trips
    count unless ``exclude_air``."""
    return _per_user(inputs or Inputs(spark, data_dir), "actual_co2_lb", "co2_lb", exclude_air)


def ts_energy_user(spark: SparkSession, data_dir: str, inputs: Inputs | None = None,
                   exclude_air: bool = False) -> DataFrame:
    """Net daily energy (kWh) of labeled trips per active user.  Air trips
    count unless ``exclude_air``."""
    return _per_user(inputs or Inputs(spark, data_dir), "actual_kwh", "kwh", exclude_air)


def ts_emissions_vmt(spark: SparkSession, data_dir: str, inputs: Inputs | None = None,
                     denominator: str = "co2", calendar: bool = False) -> DataFrame:
    """Mean over the period's users of each user's daily CO2 divided by its
    7-grid-date trailing mean (0 where that mean is 0).  With
    ``denominator="distance"`` the divisor is the trailing mean of the user's
    daily miles instead (CO2 per mile); the result column is then
    ``co2_per_smoothed_mile``.

    Only days with trips have a non-zero ratio, so the trailing sums are taken
    over each user's trip days with a range window on the grid index.  The
    grid's dates and users come from the same per-user, per-day aggregate.
    """
    inp = inputs or Inputs(spark, data_dir)
    fp = footprinted(inp)
    if denominator not in ("co2", "distance"):
        raise ValueError("denominator is 'co2' or 'distance'")
    user_days = (T.with_date(fp).groupBy("year", "month", "user_id", "date")
                 .agg(F.sum(F.coalesce("actual_co2_lb", F.lit(0.0))).alias("co2"),
                      F.sum(F.coalesce("miles", F.lit(0.0))).alias("miles"))
                 .checkpoint())  # dates, users and ratios come from it, so the trips are read once
    ud_all = explode_periods(user_days)
    dates = T.grid_dates(ud_all, calendar)
    ud = ud_all.join(dates, ["period", "date"])
    w = Window.partitionBy("period", "user_id").orderBy("idx").rangeBetween(-(T.WINDOW_ROWS - 1), 0)
    smooth = F.sum("co2" if denominator == "co2" else "miles").over(w) / T.window_length(F.col("idx"))
    ratio = F.when(F.col("_smooth") == 0, F.lit(0.0)).otherwise(F.col("co2") / F.col("_smooth"))
    per_date = (ud.withColumn("_smooth", smooth).withColumn("ratio", ratio)
                .groupBy("period", "date").agg(F.sum("ratio").alias("_sum")))
    users = T.period_users(ud_all)
    name = "co2_over_smoothed_co2" if denominator == "co2" else "co2_per_smoothed_mile"
    return (dates.join(users, "period").join(per_date, ["period", "date"], "left")
            .select("period", "date", (F.coalesce("_sum", F.lit(0.0)) / F.col("users")).alias(name)))


def ts_all_modes(spark: SparkSession, data_dir: str, inputs: Inputs | None = None,
                 calendar: bool = False) -> DataFrame:
    """Smoothed daily share of labeled trips by bucketed mode.

    'other' and 'not_a_trip' stay in the denominator but get no rows.
    """
    inp = inputs or Inputs(spark, data_dir)
    filled = T.daily_by_category(inp.labeled, "mode_confirm_w_other", {"trips": F.count("*")}, calendar)
    sm = T.smoothed(filled, ["mode_confirm_w_other"], "trips", "smoothed_trips")
    total = F.sum("smoothed_trips").over(Window.partitionBy("period", "date"))
    return (sm.withColumn("share", F.col("smoothed_trips") / total)
            .filter(~F.col("mode_confirm_w_other").isin("other", "not_a_trip"))
            .select("period", "date", F.col("mode_confirm_w_other").alias("label"), "smoothed_trips", "share"))


def ts_totalvlabeled(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Smoothed daily trip counts of the sensed and labeled views, each on
    the dates on which that view has trips."""
    inp = inputs or Inputs(spark, data_dir)
    rows = T.with_date(inp.stacked(("labeled", "sensed")))
    per_day = rows.groupBy("view", "year", "month", "date").agg(F.count("*").alias("trips"))
    both = explode_periods(per_day).select("period", "view", "date", "trips")
    return T.smoothed(both, ["view"], "trips", "trips_smoothed").select(
        "period", "view", "date", "trips", "trips_smoothed")


def series_extremes(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Lowest and highest daily value of the per-user CO2 series, with the
    earliest date holding each, per period."""
    s = ts_emissions_user(spark, data_dir, inputs)
    return (s.groupBy("period")
            .agg(F.min("value").alias("min_value"),
                 F.min_by("date", F.struct("value", "date")).alias("min_date"),
                 F.max("value").alias("max_value"),
                 F.min_by("date", F.struct((-F.col("value")).alias("v"), "date")).alias("max_date")))


# Studied-mode series.  Grid dates and users come from all labeled trips; the
# mode dimension from trips with a known raw mode.

def _studied_daily(inp: Inputs, mode: str, calendar: bool = False) -> DataFrame:
    """Per period and grid date: studied-mode trips and miles, and trips and
    miles of all trips with a known raw mode (zero-filled)."""
    lab = inp.labeled
    is_mode = F.col("mode_confirm") == F.lit(mode)
    known = F.col("mode_confirm").isNotNull()
    miles = F.coalesce(F.col("miles"), F.lit(0.0))
    per_day = (T.with_date(lab).groupBy("year", "month", "date")
               .agg(F.count_if(is_mode).alias("m_trips"),
                    F.sum(F.when(is_mode, miles).otherwise(F.lit(0.0))).alias("m_miles"),
                    F.count_if(known).alias("k_trips"),
                    F.sum(F.when(known, miles).otherwise(F.lit(0.0))).alias("k_miles"),
                    F.count_distinct("user_id").alias("active_users")))
    daily = explode_periods(per_day).drop("year", "month")
    has_mode = daily.groupBy("period").agg(F.sum("m_trips").alias("_n")).filter(F.col("_n") > 0)
    daily = daily.join(has_mode.select("period"), "period", "left_semi")
    if calendar:
        dates = T.grid_dates(daily, calendar=True).select("period", "date")
        daily = (dates.join(daily, ["period", "date"], "left")
                 .na.fill(0, ["m_trips", "k_trips", "active_users"]).na.fill(0.0, ["m_miles", "k_miles"]))
    return daily


def ts_mode_share(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                  inputs: Inputs | None = None, calendar: bool = False) -> DataFrame:
    """Daily sum over users of smoothed studied-mode trip counts."""
    d = _studied_daily(inputs or Inputs(spark, data_dir), studied_mode, calendar)
    return T.smoothed(d, [], "m_trips", "value").select("period", "date", "value")


def ts_mode_miles(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                  inputs: Inputs | None = None, calendar: bool = False) -> DataFrame:
    """Daily studied-mode miles, unsmoothed."""
    d = _studied_daily(inputs or Inputs(spark, data_dir), studied_mode, calendar)
    return d.select("period", "date", F.col("m_miles").alias("miles"))


def ts_mode_miles_user(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                       inputs: Inputs | None = None, calendar: bool = False) -> DataFrame:
    """Daily studied-mode miles per active user of any mode."""
    d = _studied_daily(inputs or Inputs(spark, data_dir), studied_mode, calendar)
    return d.select("period", "date", F.col("m_miles").alias("miles"), "active_users",
                    (F.col("m_miles") / F.col("active_users")).alias("value"))


def _proportion(d: DataFrame, num: str, den: str) -> DataFrame:
    sm = T.smoothed(T.smoothed(d, [], num, "_n"), [], den, "_d")
    return sm.select("period", "date", F.try_divide(F.col("_n"), F.col("_d")).alias("proportion"))


def ts_mode_miles_proportion(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                             inputs: Inputs | None = None, calendar: bool = False) -> DataFrame:
    """Daily smoothed studied-mode miles over smoothed miles of all known modes."""
    return _proportion(_studied_daily(inputs or Inputs(spark, data_dir), studied_mode, calendar), "m_miles", "k_miles")


def ts_mode_trips_proportion(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                             inputs: Inputs | None = None, calendar: bool = False) -> DataFrame:
    """Daily smoothed studied-mode trips over smoothed trips of all known modes."""
    return _proportion(_studied_daily(inputs or Inputs(spark, data_dir), studied_mode, calendar), "m_trips", "k_trips")


def _individual_variation(inp: Inputs, mode: str, value: str, calendar: bool = False) -> DataFrame:
    """Per period and grid date: mean over users of each user's smoothed
    studied-mode share, with a normal 95% band."""
    is_mode = F.col("mode_confirm") == F.lit(mode)
    known = F.col("mode_confirm").isNotNull()
    v = F.lit(1.0) if value == "trips" else F.coalesce(F.col("miles"), F.lit(0.0))
    zero = F.lit(0.0)
    user_days = (T.with_date(inp.labeled).groupBy("year", "month", "user_id", "date")
                 .agg(F.sum(F.when(is_mode, v).otherwise(zero)).alias("num"),
                      F.sum(F.when(known, v).otherwise(zero)).alias("den"),
                      F.max(is_mode).alias("_has_mode")))
    ud = explode_periods(user_days)
    dates = T.grid_dates(ud, calendar)
    has_mode = ud.filter("_has_mode").select("period").distinct()
    win = T.spread_to_windows(ud.filter(F.col("den") != 0).drop("_has_mode"), dates, ["num", "den"])
    shares = win.filter(F.col("den") != 0).withColumn("share", F.col("num") / F.col("den"))
    return (normal_interval(shares, ["period", "date"], "share").join(has_mode, "period", "left_semi")
            .select("period", "date", "users", F.col("mean").alias("mean_share"), "lower", "upper"))


def ts_mode_trip_individual_variation(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                                      inputs: Inputs | None = None, calendar: bool = False) -> DataFrame:
    return _individual_variation(inputs or Inputs(spark, data_dir), studied_mode, "trips", calendar)


def ts_mode_mile_individual_variation(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                                      inputs: Inputs | None = None, calendar: bool = False) -> DataFrame:
    return _individual_variation(inputs or Inputs(spark, data_dir), studied_mode, "miles", calendar)


def user_day_totals(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Per user, local date and bucketed mode: trips, miles, kWh and CO2."""
    fp = footprinted((inputs or Inputs(spark, data_dir)))
    z = F.lit(0.0)
    return (T.with_date(fp).groupBy("user_id", "date", F.col("mode_confirm_w_other").alias("mode"))
            .agg(F.count("*").alias("trips"),
                 F.coalesce(F.sum("miles"), z).alias("miles"),
                 F.coalesce(F.sum("actual_kwh"), z).alias("kwh"),
                 F.coalesce(F.sum("actual_co2_lb"), z).alias("co2_lb")))


def approx_daily_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                              inputs: Inputs | None = None) -> DataFrame:
    """Approximate distinct labeling users per local date (HyperLogLog++),
    within about ``rsd`` relative error, for deployments too large for exact
    distinct counts."""
    lab = (inputs or Inputs(spark, data_dir)).labeled
    return (T.with_date(lab).groupBy("date")
            .agg(F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("bigint").alias("active_users")))
