"""Reports that compare modes: what a mode replaces, what the phone sensed against what
travellers reported, how good predictions are, and what each filtered chart rests on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.config import LABEL_KEYS
from tripscope.functions.scalars import map_value, non_empty
from tripscope.operators.labels import consolidate_modes
from tripscope.operators.periods import explode_periods
from tripscope.operators.quantiles import period_quantile
from tripscope.operators.views import best_prediction
from tripscope.plans import timeseries
from tripscope.plans.context import Inputs
from tripscope.plans.shares import is_air

# The groups of modes that dashboards show together; other modes stand alone.
MODE_GROUPS = {
    "bus": "Transit", "train": "Transit", "free_shuttle": "Transit",
    "taxi": "Ridehail",
    "bikeshare": "Shared Micromobility", "scooter_share": "Shared Micromobility",
    "bike": "Personal Micromobility", "skateboard": "Personal Micromobility",
    "e-bike": "E-Bike",
}

THRESHOLDS = list(range(0, 100, 10))

# The filtered charts, and the views each is drawn for.
SUBSET_VIEWS = {
    "commute": ["labeled", "inferred"],
    "studied_mode": ["labeled", "inferred"],
    "land": ["labeled", "inferred", "sensed"],
    "under80": ["labeled", "inferred", "sensed"],
}


def replaced_mode_transitions(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Trips, users and miles per period and pair of replaced and chosen mode."""
    known = F.col("distance").isNotNull()
    pairs = explode_periods((inputs or Inputs(spark, data_dir)).labeled) \
        .groupBy("period", F.col("replaced_mode_w_other").alias("replaced_mode"),
                 F.col("mode_confirm_w_other").alias("mode")) \
        .agg(F.count_if(known).alias("trips"), F.count_distinct(F.when(known, F.col("user_id"))).alias("users"),
             F.coalesce(F.sum("miles"), F.lit(0.0)).alias("miles"))
    of_mode = F.sum("trips").over(Window.partitionBy("period", "mode"))
    return pairs.withColumn("pct_of_mode", F.try_divide(F.col("trips") * 100.0, of_mode))


def ts_mode_groups(spark: SparkSession, data_dir: str, groups: dict[str, str] = MODE_GROUPS,
                   inputs: Inputs | None = None) -> DataFrame:
    """Smoothed daily share of labeled trips by group of modes."""
    modes = timeseries.ts_all_modes(spark, data_dir, inputs)
    return consolidate_modes(modes, "label", groups).groupBy("period", "date", "label") \
        .agg(F.sum("smoothed_trips").alias("smoothed_trips"), F.sum("share").alias("share"))


def sensed_by_reported_mode(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Trips and miles per base mode that travellers reported and mode the phone sensed."""
    of = lambda view, c: F.max(F.when(F.col("view") == view, F.col(c))).alias(c)
    # a trip's views share a partition already, so this grouping moves nothing
    trips = (inputs or Inputs(spark, data_dir)).stacked(("labeled", "sensed")).groupBy("trip_id").agg(
        of("labeled", "mode_confirm"), of("labeled", "base_mode"), of("sensed", "primary_mode"),
        F.max("miles").alias("miles"))
    pairs = trips.filter(F.col("mode_confirm").isNotNull()).groupBy("base_mode", "primary_mode") \
        .agg(F.count("*").alias("trips"), F.coalesce(F.sum("miles"), F.lit(0.0)).alias("miles"))
    return pairs.withColumn("pct_of_base", F.col("trips") * 100.0 / F.sum("trips").over(Window.partitionBy("base_mode")))


def prediction_thresholds(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """How often predictions above each confidence threshold agree with travellers' own
    labels, and how many unlabeled trips they would fill.

    A trip counts once, at the number of thresholds that its prediction passes; the
    few sums per number are then added up for each threshold.
    """
    inp = inputs or Inputs(spark, data_dir)
    best = best_prediction("inferred_labels")
    passed = F.size(F.filter(F.array(*[F.lit(t / 100) for t in THRESHOLDS]), lambda t: best["p"] > t))

    def outcome(key: str):
        guess, own = map_value(best["labels"], key), map_value("user_input", key)
        counted = guess.isNotNull() & (guess != "uncertain")
        return F.struct(F.lit(key).alias("label_key"), (counted & own.isNotNull()).alias("compared"),
                        (counted & (guess == own)).alias("agreeing"),
                        (counted & ~non_empty("user_input")).alias("filled"))

    trips = inp.tables.trips.filter(non_empty("inferred_labels")) \
        .select("trip_id", "user_id", passed.alias("passed"), F.array(*map(outcome, LABEL_KEYS)).alias("o")) \
        .join(inp.users, "user_id").dropDuplicates(["trip_id"])
    counts = ["compared", "agreeing", "filled"]
    sums = trips.select("passed", F.inline("o")).groupBy("passed", "label_key") \
        .agg(*[F.count_if(c).alias(c) for c in counts])
    reached = F.slice(F.array(*map(F.lit, THRESHOLDS)), F.lit(1), F.col("passed"))
    sums = sums.withColumn("threshold_pct", F.explode(reached)).groupBy("threshold_pct", "label_key") \
        .agg(*[F.sum(c).alias(c) for c in counts])
    grid = spark.createDataFrame([(t, k) for t in THRESHOLDS for k in LABEL_KEYS], "threshold_pct int, label_key string")
    return grid.join(sums, ["threshold_pct", "label_key"], "left").na.fill(0, counts).select(
        "threshold_pct", "label_key", "compared", "agreeing",
        F.try_divide(F.col("agreeing") * 100.0, F.col("compared")).alias("pct_agreeing"), "filled")


def subset_coverage(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike", q: float = 0.8,
                    inputs: Inputs | None = None) -> DataFrame:
    """How many trips and users each filtered chart rests on, per period and view."""
    inp = inputs or Inputs(spark, data_dir, materialize=True)
    cutoffs = period_quantile(inp.sensed, q).select("period", "cutoff_m")
    holds = {
        "commute": F.col("purpose_confirm") == "work",
        "studied_mode": F.col("mode_confirm") == studied_mode,
        "land": ~is_air(),
        "under80": F.col("distance") <= F.col("cutoff_m"),
    }
    rows = explode_periods(inp.stacked()).join(cutoffs, "period")
    counts = rows.groupBy("period", "view").agg(
        F.count("*").alias("view_trips"),
        *[F.count_if(c).alias(f"{s}_trips") for s, c in holds.items()],
        *[F.count_distinct(F.when(c, F.col("user_id"))).alias(f"{s}_users") for s, c in holds.items()])
    # the sensed view holds every participant trip, so it has a row for each period
    periods = counts.filter("view = 'sensed'").select("period", F.col("view_trips").alias("all_trips"))
    pairs = F.array(*[F.struct(F.lit(v).alias("view"), F.lit(s).alias("subset"))
                      for s, views in SUBSET_VIEWS.items() for v in views])
    pick = lambda what: F.coalesce(*[F.when(F.col("subset") == s, F.col(f"{s}_{what}")) for s in holds], F.lit(0))
    out = periods.select("period", "all_trips", F.inline(pairs)).join(counts, ["period", "view"], "left") \
        .withColumn("trips", pick("trips")).withColumn("users", pick("users")).na.fill(0, ["view_trips"])
    pct = lambda whole: F.try_divide(F.col("trips") * 100.0, F.col(whole))
    return out.select("period", "view", "subset", "trips", "users", "view_trips",
                      pct("view_trips").alias("pct_of_view"), pct("all_trips").alias("pct_of_all"))


def unlisted_labels(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Labels as travellers wrote them that the menu lacks, with the trips and users behind each
    and the menu option probably meant: the first one whose value or display text is the same but
    for case, outer blanks, hyphens and underscores."""
    inp = inputs or Inputs(spark, data_dir)
    kinds = {"MODE": "mode_confirm", "PURPOSE": "purpose_confirm", "REPLACED_MODE": "replaced_mode"}
    labels = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("label")) for kind, c in kinds.items()])
    used = inp.labeled.select("user_id", F.inline(labels)).filter(F.col("label").isNotNull()) \
        .groupBy("kind", "label").agg(F.count("*").alias("trips"), F.count_distinct("user_id").alias("users"))
    plain = lambda text: F.trim(F.translate(F.lower(text), "_-", "  "))
    menu = inp.label_options
    meant = menu.select("kind", F.struct("ordinal", "value").alias("option"), F.explode(F.array("value", "display")).alias("text")) \
        .groupBy("kind", plain(F.col("text")).alias("plain")).agg(F.min("option")["value"].alias("suggestion"))
    return used.join(menu.select("kind", F.col("value").alias("label")), ["kind", "label"], "left_anti") \
        .withColumn("plain", plain(F.col("label"))).join(meant, ["kind", "plain"], "left") \
        .select("kind", "label", "trips", "users", "suggestion")


def travel_after_adoption(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                          inputs: Inputs | None = None) -> DataFrame:
    """How people who took up the studied mode travel, by months since their first trip with it
    (negative before): trips, miles and share of trips per program and mode."""
    inp = inputs or Inputs(spark, data_dir)
    month = F.col("year") * 12 + F.col("month")
    adopted = inp.studied(inp.labeled, studied_mode).groupBy("user_id").agg(F.min(month).alias("adopted"))
    rows = inp.labeled.join(adopted, "user_id").withColumn("months_since", (month - F.col("adopted")).cast("int"))
    stage = ["program", "months_since"]
    # one row a user, stage and mode first: both results below are small sums of it
    by_user = rows.groupBy(*stage, "user_id", F.col("mode_confirm_w_other").alias("mode")) \
        .agg(F.count("*").alias("trips"), F.sum("miles").alias("miles"))
    whole = by_user.groupBy(*stage).agg(F.count_distinct("user_id").alias("users"), F.sum("trips").alias("all_trips"))
    return by_user.groupBy(*stage, "mode").agg(F.sum("trips").alias("trips"), F.coalesce(F.sum("miles"), F.lit(0.0)).alias("miles")) \
        .join(whole, stage).select(*stage, "mode", "users", "trips", "miles",
                                   (F.lit(100.0) * F.col("trips") / F.col("all_trips")).alias("pct_trips"))
