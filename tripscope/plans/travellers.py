"""Reports about the people who travel: how much, how long they stay, how soon they
label, whose phone went silent, and how groups of them differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.scalars import to_miles
from tripscope.operators import participation as PA
from tripscope.operators.overlaps import overlapping_stretches
from tripscope.operators.participants import registered_participants
from tripscope.operators.periods import explode_periods
from tripscope.operators.quantiles import exact_quantiles
from tripscope.plans.context import Inputs

ATTRIBUTES = ["age_band", "gender", "income_band", "work_status", "has_drivers_license"]


def trips_per_user_distribution(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Box-plot statistics of trips per participant, per program and period.  Users
    without a trip in the period do not count."""
    facts = (inputs or Inputs(spark, data_dir)).trip_facts.select("program", "user_id", "year", "month")
    # trips are counted per month first, so 'all' adds up a few rows a user
    monthly = facts.groupBy("program", "user_id", "year", "month").agg(F.count("*").alias("n"))
    counts = explode_periods(monthly).groupBy("program", "period", "user_id").agg(F.sum("n").alias("n"))
    return PA.box_stats(counts, ["program", "period"], "n").select(
        "program", "period", "users", F.col("total").cast("bigint").alias("trips"), "q1", "median", "q3",
        F.col("whisker_low").cast("bigint").alias("whisker_low"),
        F.col("whisker_high").cast("bigint").alias("whisker_high"), "outliers")


def participant_retention(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Per program and month of the first trip: how many of those who started then
    travel in each later month, up to the latest month with a trip of anyone."""
    facts = (inputs or Inputs(spark, data_dir)).trip_facts
    months = facts.select("program", "user_id", (F.col("year") * 12 + F.col("month") - 1).alias("m")).distinct()
    users = months.groupBy("program", "user_id").agg(F.min("m").alias("start"), F.collect_set("m").alias("ms"))
    active = users.select("program", "start", F.explode("ms").alias("m")) \
        .groupBy("program", "start", "m").agg(F.count("*").alias("active"))
    # everybody is active in the month they start in
    starters = active.filter("m = start").select("program", "start", F.col("active").alias("starters"))
    last = active.agg(F.max("m").alias("last"))
    grid = starters.join(F.broadcast(last)).withColumn("m", F.explode(F.sequence("start", "last")))  # one row
    count = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(active, ["program", "start", "m"], "left").select(
        "program",
        F.format_string("%04d-%02d", F.floor(F.col("start") / 12), F.col("start") % 12 + 1).alias("start_month"),
        (F.col("m") - F.col("start")).cast("int").alias("months_since"), "starters", count.alias("active"),
        (count * 100.0 / F.col("starters")).alias("pct_active"))


def labeling_delay(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Hours from the end of a trip to its first label, per program and period, over
    trips that were labeled by hand.  Labels written during a trip count as negative."""
    inp = inputs or Inputs(spark, data_dir)
    first = inp.tables.manual_inputs.groupBy("user_id", "start_ts").agg(F.min("write_ts").alias("labeled_ts"))
    trips = inp.each_once(inp.tables.trips.select("trip_id", "user_id", "start_ts", "end_ts", "year", "month")
                          .join(inp.users, "user_id"))
    delays = explode_periods(trips.join(first, ["user_id", "start_ts"])).select(
        "program", "period", ((F.col("labeled_ts") - F.col("end_ts")) / 3600.0).alias("x"))
    within = delays.groupBy("program", "period").agg(
        F.count("*").alias("trips"), (F.count_if(F.col("x") <= 24.0) * 100.0 / F.count("*")).alias("pct_within_day"))
    at = lambda q: F.max(F.when(F.col("q") == q, F.col("quantile")))
    quantiles = exact_quantiles(delays, [0.5, 0.9], ["program", "period"]).groupBy("program", "period") \
        .agg(at(0.5).alias("median_h"), at(0.9).alias("p90_h"))
    return within.join(quantiles, ["program", "period"]).select(
        "program", "period", "trips", "median_h", "p90_h", "pct_within_day")


def silent_participants(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """When the phone of each registered participant last sent data, and how many days
    before the newest entry of anyone that was."""
    inp = inputs or Inputs(spark, data_dir)
    sent = inp.tables.device_entries.select("user_id", F.col("metadata.write_ts").alias("ts"))
    newest = sent.agg(F.max("ts")).scalar()
    entries = sent.groupBy("user_id").agg(F.max("ts").alias("last_entry_ts"))
    trips = inp.tables.trips.groupBy("user_id").agg(F.max("end_ts").alias("last_trip_end_ts"))
    profiles = inp.tables.profiles.dropDuplicates(["user_id"]).select(
        "user_id", F.col("curr_platform").alias("platform"), F.col("client_os_version").alias("os_version"))
    return inp.users.join(entries, "user_id", "left").join(trips, "user_id", "left") \
        .join(profiles, "user_id", "left").select(
            "user_id", "program", "last_entry_ts", "last_trip_end_ts",
            ((newest - F.col("last_entry_ts")) / 86400.0).alias("silent_days"), "platform", "os_version")


def travel_by_demographics(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                           inputs: Inputs | None = None) -> DataFrame:
    """Travel of enrolled people by their latest survey answers.  Answers that differ
    in case or surrounding blanks are one group; people who never travel count too."""
    inp = inputs or Inputs(spark, data_dir)
    responses = PA.entry_survey_users(inp.tables.entry_survey, inp.tables.participants)
    latest = responses.filter(F.col("user_id").isNotNull()).groupBy("user_id") \
        .agg(F.max_by(F.struct(*ATTRIBUTES), F.struct("submitted_at", "response_id")).alias("a"))
    people = registered_participants(inp.tables.participants, inp.deployment.include_testers) \
        .select("user_id").join(latest, "user_id")
    labeled = F.col("labeled_clean")
    travel = inp.trip_facts.groupBy("user_id").agg(
        F.count("*").alias("trips"), F.sum(to_miles("distance")).alias("miles"),
        F.count_if(labeled).alias("labeled_trips"),
        F.count_if(labeled & F.col("raw_mode").eqNullSafe(studied_mode)).alias("studied_trips"))

    def answer(name: str):
        text = F.lower(F.trim(F.col("a")[name]))
        return F.struct(F.lit(name).alias("attribute"),
                        F.when(text != "", text).otherwise(F.lit("unanswered")).alias("answer"))

    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return people.join(travel, "user_id", "left") \
        .withColumn("g", F.explode(F.array(*map(answer, ATTRIBUTES)))) \
        .groupBy("g.attribute", "g.answer").agg(
            F.count("*").alias("users"), total("trips"), F.coalesce(F.sum("miles"), F.lit(0.0)).alias("miles"),
            total("labeled_trips"), total("studied_trips")) \
        .withColumn("pct_studied", F.try_divide(F.col("studied_trips") * 100.0, F.col("labeled_trips")))


def overlapping_trips(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Stretches of time in which one participant has several trips at once, to check travel
    that was recorded twice before it is published."""
    inp = inputs or Inputs(spark, data_dir)
    trips = inp.tables.trips.select("trip_id", "user_id", "start_ts", "end_ts",
                                    F.coalesce(to_miles("distance"), F.lit(0.0)).alias("miles"))
    return overlapping_stretches(inp.each_once(trips.join(inp.users, "user_id"))).select(
        "user_id", "first_start_ts", "last_end_ts", "trips", "travel_s", "miles")
