"""Participation reports: labeling rates, label availability, device
versions, enrolment-survey cohorts and per-user adoption of the studied mode.

Most of them need only facts about each participant trip (``labeled``,
``labeled_clean``, ``has_prediction``, ``raw_mode``; see
``Inputs.trip_facts``), so they are one grouped aggregate over the trips,
without joining views back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.scalars import canonical_uuid
from tripscope.operators.participants import registered_participants
from tripscope.operators.quantiles import exact_quantiles
from tripscope.operators.shares import rank_rows




def labeling_rates(facts: DataFrame, keys: list[str], zero_fill: bool = False,
                   excluded_programs: tuple[str, ...] = ()) -> DataFrame:
    """Total trips, labeled trips and percent labeled per ``keys``.

    Without ``zero_fill`` a group with no labeled trips has NULL labeled
    trips and percent, so it drops out of later means and spreads.
    """
    df = facts
    if excluded_programs:
        df = df.filter(~F.col("program").isin(*excluded_programs))
    agg = df.groupBy(*keys).agg(F.count("*").alias("total_trips"),
                                F.count_if("labeled").alias("labeled_trips"))
    if not zero_fill:
        agg = agg.withColumn("labeled_trips", F.when(F.col("labeled_trips") > 0, F.col("labeled_trips")))
    return agg.withColumn("label_pct", F.col("labeled_trips") * F.lit(100.0) / F.col("total_trips"))


def group_quartiles(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Count, sum and quartiles (linear interpolation) of the non-null ``value`` per
    group of ``keys``.  Groups whose values are all NULL have no row."""
    v = values.filter(F.col(value).isNotNull()).select(*keys, F.col(value).alias("x"))
    at = lambda q: F.max(F.when(F.col("q") == q, F.col("quantile")))
    return exact_quantiles(v, [0.25, 0.5, 0.75], keys).groupBy(*keys).agg(
        F.first("trips").alias("users"), at(0.25).alias("q1"), at(0.5).alias("median"), at(0.75).alias("q3"))


def box_stats(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers, outlier count and ``total``
    of ``value`` per group of ``keys``."""
    v = values.filter(F.col(value).isNotNull())
    quartiles = group_quartiles(v, keys, value)
    reach = F.lit(1.5) * (F.col("q3") - F.col("q1"))
    low, high, x = F.col("q1") - reach, F.col("q3") + reach, F.col(value)
    return v.join(quartiles, keys).groupBy(*keys, "users", "q1", "median", "q3").agg(
        F.min(F.when(x >= low, x)).alias("whisker_low"), F.max(F.when(x <= high, x)).alias("whisker_high"),
        F.count_if((x < low) | (x > high)).alias("outliers"), F.sum(x).alias("total"))


def users_by_rate(rates: DataFrame) -> DataFrame:
    """Users with a known ``label_pct`` and their ``position`` from 1, smallest rate first, ties by
    user_id.

    Users are dealt to buckets that are in the same order as the users themselves: by thousandths
    of a percent and, at round rates such as 50 or 100, which many users share, by the first
    characters of their id.  Only the buckets' sizes, some hundred thousand at most, are summed up in
    one place.
    """
    scaled = F.col("label_pct") * 1000
    round_rate = scaled == F.floor(scaled)
    users = rates.filter(F.col("label_pct").isNotNull()).withColumns({
        "_part": F.floor(scaled), "_between": ~round_rate, "_start": F.when(round_rate, F.substring("user_id", 1, 2)).otherwise("")})
    bucket = ["_part", "_between", "_start"]
    before = Window.partitionBy(F.lit(0)).orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = users.groupBy(*bucket).agg(F.count("*").alias("_n")) \
        .select(*bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return rank_rows(users, bucket, "label_pct", "user_id", descending=False).join(sizes, bucket) \
        .withColumn("position", F.col("_before") + F.col("rank")).drop(*bucket, "_before", "rank")


def label_availability(facts: DataFrame) -> DataFrame:
    """Labeled and unlabeled trips and users, and unlabeled trips with and
    without predictions, per program, for 'all' and for 'real_programs'
    (every program but 'stage')."""
    groups = F.filter(F.array(F.col("program"), F.lit("all"),
                              F.when(F.col("program") != "stage", F.lit("real_programs"))),
                      lambda g: g.isNotNull())
    df = facts.select("user_id", F.col("labeled").alias("_lab"), F.col("has_prediction").alias("_pred"),
                      F.explode(groups).alias("grp"))
    return df.groupBy("grp").agg(
        F.count("*").alias("trips"), F.count_distinct("user_id").alias("users"),
        F.count_if("_lab").alias("labeled_trips"),
        F.count_distinct(F.when(F.col("_lab"), F.col("user_id"))).alias("labeled_users"),
        F.count_if(~F.col("_lab")).alias("unlabeled_trips"),
        F.count_distinct(F.when(~F.col("_lab"), F.col("user_id"))).alias("unlabeled_users"),
        F.count_if(~F.col("_lab") & F.col("_pred")).alias("unlabeled_with_prediction"),
        F.count_if(~F.col("_lab") & ~F.col("_pred")).alias("unlabeled_without_prediction"))


def os_versions(profiles: DataFrame, participants: DataFrame) -> DataFrame:
    """Participants per platform and OS version, for all programs ('all')
    and without the staging program ('non_stage')."""
    users = registered_participants(participants).select("user_id", "program")
    df = (profiles.join(users, "user_id")
          .filter(F.col("curr_platform").isNotNull() & F.col("client_os_version").isNotNull()))
    scopes = F.filter(F.array(F.lit("all"), F.when(F.col("program") != "stage", F.lit("non_stage"))),
                      lambda s: s.isNotNull())
    return (df.select(F.explode(scopes).alias("scope"), F.col("curr_platform").alias("platform"),
                      F.col("client_os_version").alias("os_version"))
            .groupBy("scope", "platform", "os_version").agg(F.count("*").alias("users")))


def entry_survey_users(entry_survey: DataFrame, participants: DataFrame) -> DataFrame:
    """Each enrolment response with its canonical user id and whether that id
    is a registered participant (testers included)."""
    known = participants.select(F.col("user_id").alias("_uid")).distinct().withColumn("_known", F.lit(True))
    df = entry_survey.withColumn("user_id", canonical_uuid("user_ref"))
    return (df.join(known, F.col("user_id") == F.col("_uid"), "left")
            .select("response_id", "user_ref", "user_id",
                    F.coalesce("_known", F.lit(False)).alias("is_participant"), *[
                        c for c in entry_survey.columns if c not in ("response_id", "user_ref")]))


def survey_cohort(entry_survey: DataFrame, participants: DataFrame, predicate: Column) -> DataFrame:
    """Distinct canonical user ids with at least one response matching ``predicate``."""
    return (entry_survey_users(entry_survey, participants)
            .filter(predicate & F.col("user_id").isNotNull()).select("user_id").distinct())


def activity_span(participant_rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """First and last trip start of each cohort user with participant trips."""
    return (participant_rows.join(cohort, "user_id", "left_semi")
            .groupBy("user_id").agg(F.count("*").alias("trips"),
                                    F.min("start_ts").alias("first_start_ts"),
                                    F.max("start_ts").alias("last_start_ts")))


def user_mode_adoption(facts: DataFrame, mode: str, zero_fill: bool = False) -> DataFrame:
    """Per participant user: all trips, cleaned labeled trips, studied-mode
    trips, percent labeled and studied-mode percent of labeled trips."""
    lab = F.col("labeled_clean")
    is_mode = lab & F.col("raw_mode").eqNullSafe(mode)
    agg = facts.groupBy("user_id").agg(
        F.count("*").alias("all_trips"), F.count_if(lab).alias("labeled_trips"),
        F.count_if(is_mode).alias("mode_trips"))
    pct_mode = F.try_divide(F.col("mode_trips") * F.lit(100.0), F.col("labeled_trips"))
    if zero_fill:
        pct_mode = F.coalesce(pct_mode, F.lit(0.0))
    return agg.select("user_id", "all_trips", "labeled_trips", "mode_trips",
                      (F.col("labeled_trips") * F.lit(100.0) / F.col("all_trips")).alias("pct_labeled"),
                      pct_mode.alias("pct_mode"))


def sample_trips(participant_rows: DataFrame, n: int = 50, seed: int = 123) -> DataFrame:
    """A repeatable sample of ``n`` distinct trips: the n smallest hashes of
    (trip_id, seed).  Independent of partitioning and input order; Spark
    plans it as a per-partition top-n followed by a merge of n rows each."""
    key = F.xxhash64(F.col("trip_id"), F.lit(seed))
    return participant_rows.withColumn("_k", key).orderBy("_k", "trip_id").limit(n).drop("_k")


def prefix_tokens(participants: DataFrame, cohort: DataFrame, program: str) -> DataFrame:
    """Prefix cohort participants' tokens with ``program_`` where missing.
    Applying it to its own output changes nothing."""
    prefix = program + "_"
    flagged = participants.join(cohort.withColumn("_in", F.lit(True)), "user_id", "left")
    new = F.when(F.coalesce("_in", F.lit(False)) & ~F.col("token").startswith(prefix),
                 F.concat(F.lit(prefix), F.col("token"))).otherwise(F.col("token"))
    return flagged.select("user_id", "token", new.alias("new_token"),
                          (new != F.col("token")).alias("changed"))


