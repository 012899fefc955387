"""Participation, coverage and per-user reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.scalars import local_date, round_even, to_miles
from tripscope.operators import participation as PA
from tripscope.operators.intervals import resampled_interval
from tripscope.operators.participants import registered_participants as _registered
from tripscope.operators.periods import explode_periods, report_months, with_month
from tripscope.operators.shares import merge_diagnostics
from tripscope.plans.context import Inputs

COHORT_INCOME = ">150k"


def labeling_rate_by_program(spark: SparkSession, data_dir: str,
                             excluded_programs: tuple[str, ...] = (),
                             inputs: Inputs | None = None) -> DataFrame:
    """Trips, labeled trips and percent labeled per program."""
    rows = (inputs or Inputs(spark, data_dir)).trip_facts
    return PA.labeling_rates(rows, ["program"], zero_fill=True, excluded_programs=excluded_programs).select(
        "program", "total_trips", "labeled_trips", "label_pct")


def labeling_rate_by_user(spark: SparkSession, data_dir: str, zero_fill: bool = False,
                          excluded_programs: tuple[str, ...] = (),
                          inputs: Inputs | None = None) -> DataFrame:
    """Trips, labeled trips and percent labeled per program and user."""
    rows = (inputs or Inputs(spark, data_dir)).trip_facts
    return PA.labeling_rates(rows, ["program", "user_id"], zero_fill, excluded_programs).select(
        "program", "user_id", "total_trips", "labeled_trips", "label_pct")


def labeling_rate_spread(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Box-plot statistics of users' labeling rates per program."""
    return PA.box_stats(labeling_rate_by_user(spark, data_dir, inputs=inputs), ["program"], "label_pct").select(
        "program", "users", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def mean_labeling_rates(spark: SparkSession, data_dir: str, excluded_programs: tuple[str, ...] = (),
                        inputs: Inputs | None = None) -> DataFrame:
    """Mean labeling rate of each program's users, with its 95% interval by resampling the
    users.  Users without labeled trips have no rate and do not count."""
    rates = labeling_rate_by_user(spark, data_dir, excluded_programs=excluded_programs, inputs=inputs)
    return resampled_interval(rates, ["program"], "label_pct").withColumnRenamed("mean", "mean_pct")


def users_by_labeling_rate(spark: SparkSession, data_dir: str, excluded_programs: tuple[str, ...] = (),
                           inputs: Inputs | None = None) -> DataFrame:
    """All users with labeled trips, ranked by the share of their trips that they label."""
    rates = labeling_rate_by_user(spark, data_dir, excluded_programs=excluded_programs, inputs=inputs)
    return PA.users_by_rate(rates).select("position", "user_id", "program", "total_trips", "label_pct")


def label_availability(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Labeled and unlabeled trips and users per program and overall."""
    return PA.label_availability((inputs or Inputs(spark, data_dir)).trip_facts)


def os_versions(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Participants per phone platform and OS version."""
    t = (inputs or Inputs(spark, data_dir)).tables
    return PA.os_versions(t.profiles, t.participants)


def entry_survey_users(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Enrolment survey responses with a canonical user id."""
    t = (inputs or Inputs(spark, data_dir)).tables
    return PA.entry_survey_users(t.entry_survey, t.participants).select(
        "response_id", "user_ref", "user_id", "is_participant")


def _income_cohort(inp: Inputs) -> DataFrame:
    return PA.survey_cohort(inp.tables.entry_survey, inp.tables.participants,
                            F.col("income_band") == F.lit(COHORT_INCOME))


def activity_span(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """First and last trip start of each user in the high-income survey cohort."""
    inp = inputs or Inputs(spark, data_dir)
    return PA.activity_span(inp.participant_rows, _income_cohort(inp)).select(
        "user_id", "trips", "first_start_ts", "last_start_ts")


def user_mode_adoption(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                       zero_fill: bool = False,
                       inputs: Inputs | None = None) -> DataFrame:
    """Per user: all, labeled and studied-mode trips with percents."""
    return PA.user_mode_adoption((inputs or Inputs(spark, data_dir)).trip_facts, studied_mode, zero_fill)


def sample_trips(spark: SparkSession, data_dir: str, n: int = 50, seed: int = 123,
                 inputs: Inputs | None = None) -> DataFrame:
    """A repeatable random sample of participant trips."""
    return PA.sample_trips((inputs or Inputs(spark, data_dir)).participant_rows, n, seed).select(
        "trip_id", "program", "user_id", "start_fmt_time", "end_fmt_time")


def prefix_tokens(spark: SparkSession, data_dir: str, program: str = "harbor",
                  inputs: Inputs | None = None) -> DataFrame:
    """Program prefix for enrolment-survey participants whose token lacks it."""
    t = (inputs or Inputs(spark, data_dir)).tables
    cohort = PA.entry_survey_users(t.entry_survey, t.participants).filter(
        F.col("user_id").isNotNull()).select("user_id").distinct()
    return PA.prefix_tokens(t.participants, cohort, program)


def individual_variation_summary(adoption: DataFrame) -> DataFrame:
    """Count, mean and quartiles over users of pct_labeled and pct_mode."""
    long = adoption.select(F.explode(F.array(
        F.struct(F.lit("pct_labeled").alias("measure"), F.col("pct_labeled").alias("v")),
        F.struct(F.lit("pct_mode").alias("measure"), F.col("pct_mode").alias("v")))).alias("m")).select("m.*")
    means = long.filter(F.col("v").isNotNull()).groupBy("measure").agg(F.avg("v").alias("mean"))
    quart = PA.group_quartiles(long, ["measure"], "v")
    return quart.join(means, "measure").select("measure", "users", "mean", "q1", "median", "q3")


def user_month_summary(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Per user and month: trips, labeled trips, miles, active days, and the
    energy and CO2 of the labeled trips (one pass over participant trips)."""
    inp = inputs or Inputs(spark, data_dir)
    factors = inp.tables.intensities.dropDuplicates(["mode"]).select(
        F.col("mode").alias("_mode"), "kwh_per_km", "kg_co2_per_km")
    rows = (inp.trip_facts.withColumn("_mode", F.when(F.col("labeled_clean"), F.col("raw_mode")))
            .join(factors, "_mode", "left"))
    km = F.col("distance") / F.lit(1000.0)
    z = F.lit(0.0)
    return (with_month(rows).groupBy("user_id", "period")
            .agg(F.count("*").alias("trips"), F.count_if("labeled_clean").alias("labeled"),
                 F.coalesce(F.sum(to_miles("distance")), z).alias("miles"),
                 F.count_distinct(local_date()).alias("active_days"),
                 F.coalesce(F.sum(km * F.col("kwh_per_km")), z).alias("kwh"),
                 F.coalesce(F.sum(km * F.col("kg_co2_per_km") * F.lit(2.20462)), z).alias("co2_lb")))


def view_coverage(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Per period and view: trips and users before and after the view's
    filter, percent kept and percent of all sensed trips."""
    inp = inputs or Inputs(spark, data_dir)
    # the sensed view holds every participant trip, so it gives the counts
    # before filtering too, from the same single pass over the trips
    after_rows = explode_periods(inp.stacked().select("year", "month", "user_id", "view"))
    before = (after_rows.filter(F.col("view") == "sensed")
              .groupBy("period").agg(F.count("*").alias("trips_before"),
                                     F.count_distinct("user_id").alias("users_before")))
    after = after_rows.groupBy("period", "view").agg(F.count("*").alias("trips_after"),
                                                     F.count_distinct("user_id").alias("users_after"))
    def pct(num: str, den: str):
        return round_even(F.try_divide(F.col(num) * F.lit(100.0), F.col(den)), 1)

    views = F.explode(F.array(F.lit("labeled"), F.lit("inferred"), F.lit("sensed")))
    return (before.withColumn("view", views)
            .join(after, ["period", "view"], "left")
            .na.fill(0, ["trips_after", "users_after"])
            .select("period", "view", "trips_before", "users_before", "trips_after", "users_after",
                    pct("trips_after", "trips_before").alias("pct_trips"),
                    pct("trips_after", "trips_before").alias("pct_of_sensed")))


def view_diagnostics(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                     inputs: Inputs | None = None) -> DataFrame:
    """Per period: the data-quality funnel as (counter, value) rows."""
    inp = inputs or Inputs(spark, data_dir)
    facts = inp.trip_facts
    clean = F.col("labeled_clean")
    flags = facts.select("year", "month", "user_id", F.col("labeled").alias("lab"), clean.alias("clean"),
                         (clean & F.col("raw_mode").isNotNull()).alias("has_mode"),
                         (clean & F.col("raw_purpose").isNotNull()).alias("has_purpose"),
                         (clean & F.col("raw_replaced").isNotNull()).alias("has_rep"),
                         (F.col("labeled") | F.col("has_prediction")).alias("inferable"),
                         (clean & F.col("raw_mode").eqNullSafe(studied_mode)).alias("studied"))
    agg = explode_periods(flags).groupBy("period").agg(
        F.count_distinct("user_id").alias("participants_with_trip"),
        F.count_distinct(F.when(F.col("lab"), F.col("user_id"))).alias("participants_with_labeled_trip"),
        F.count_if("lab").alias("trips_with_label"),
        F.count_if("has_mode").alias("trips_with_mode_label"),
        F.count_if("has_purpose").alias("trips_with_purpose_label"),
        F.count_if("has_rep").alias("trips_with_replaced_mode_label"),
        F.count_if("inferable").alias("inferred_trips_before_threshold"),
        F.count_distinct(F.when(F.col("inferable"), F.col("user_id"))).alias("inferred_users_before_threshold"),
        F.count_if("studied").alias("studied_mode_trips"))
    registered = _registered(inp.tables.participants).agg(F.count("*")).scalar()
    periods = report_months(inp.tables.trips).select("period")
    counters = ["registered_participants", "participants_with_trip", "participants_with_labeled_trip",
                "trips_with_label", "trips_with_mode_label", "trips_with_purpose_label",
                "trips_with_replaced_mode_label", "inferred_trips_before_threshold",
                "inferred_users_before_threshold", "studied_mode_trips"]
    wide = (periods.join(agg, "period", "left")
            .withColumn("registered_participants", registered)
            .na.fill(0, counters[1:]))
    return wide.unpivot("period", [F.col(c).cast("bigint") for c in counters], "counter", "value")


SHOWN_COUNTERS = ("registered_participants", "participants_with_trip", "participants_with_labeled_trip", "trips_with_label",
                  "trips_with_mode_label", "trips_with_purpose_label", "trips_with_replaced_mode_label")


def merged_diagnostics(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Per period, the counters of the labeled view (see ``view_diagnostics``) merged with those
    of the sensed view, which adds the number of ``trips``."""
    inp = inputs or Inputs(spark, data_dir)
    labeled = view_diagnostics(spark, data_dir, inputs=inp).filter(F.col("counter").isin(*SHOWN_COUNTERS))
    counts = explode_periods(inp.trip_facts.select("year", "month", "user_id")).groupBy("period").agg(
        F.count_distinct("user_id").alias("participants_with_trip"), F.count("*").alias("trips"))
    sensed = report_months(inp.tables.trips).select("period").join(counts, "period", "left") \
        .na.fill(0, ["participants_with_trip", "trips"]) \
        .unpivot("period", ["participants_with_trip", "trips"], "counter", "value")
    return merge_diagnostics(labeled, sensed)
