"""The three views of participant trips: labeled, inferred and sensed.

Each view keeps one row per trip with its local date parts, distance, miles
and the category the reports group on.  They are narrow projections of the
trip table, so Catalyst prunes the Parquet scan to the columns a report needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.config import SENSED_MODES
from tripscope.functions.scalars import map_value, non_empty, to_miles

BASE_COLUMNS = ["trip_id", "user_id", "program", "year", "month", "day", "weekday", "distance"]

LABELED_COLUMNS = ["trip_id", "user_id", "year", "month", "day", "weekday", "distance", "miles",
                   "mode_confirm", "purpose_confirm", "replaced_mode", "mode_confirm_w_other",
                   "purpose_confirm_w_other", "replaced_mode_w_other", "base_mode"]

INFERRED_COLUMNS = ["trip_id", "user_id", "year", "month", "day", "weekday", "distance", "miles",
                    "source", "mode_confirm", "purpose_confirm", "replaced_mode",
                    "mode_confirm_w_other", "purpose_confirm_w_other", "replaced_mode_w_other",
                    "base_mode"]

SENSED_COLUMNS = ["trip_id", "user_id", "year", "month", "day", "weekday", "distance", "miles",
                  "raw_mode", "primary_mode"]

BEACON_COLUMNS = ["trip_id", "user_id", "year", "month", "day", "weekday", "distance", "miles",
                  "primary_mode"]


def _menu(label_options: DataFrame, kind: str, prefix: str, with_base: bool) -> DataFrame:
    opts = label_options.filter(F.col("kind") == kind)
    cols = [F.col("value").alias(f"{prefix}_v")]
    if with_base:
        cols.append(F.coalesce("base_mode", "baseMode", F.lit("UNKNOWN")).alias(f"{prefix}_base"))
    if with_base:
        return (opts.select(*cols).groupBy(f"{prefix}_v")
                .agg(F.first(f"{prefix}_base").alias(f"{prefix}_base")))
    return opts.select(*cols).distinct()


def bucket_labels(df: DataFrame, label_options: DataFrame, base_mode: Column | None = None) -> DataFrame:
    """Add ``*_w_other`` columns and ``base_mode``.

    A value is kept when it is exactly an option of its kind (MODE, PURPOSE,
    REPLACED_MODE), otherwise it becomes 'other' (NULL too).  ``base_mode`` is
    the MODE option's base mode, 'UNKNOWN' for an unlisted mode and NULL for a
    missing one.  ``base_mode`` (a boolean column) restricts it to some rows.
    The menus are tiny; the planner broadcasts them.
    """
    modes = _menu(label_options, "MODE", "_m", True)
    purposes = _menu(label_options, "PURPOSE", "_p", False)
    replaced = _menu(label_options, "REPLACED_MODE", "_r", False)
    out = (df.join(modes, F.col("mode_confirm") == F.col("_m_v"), "left")
             .join(purposes, F.col("purpose_confirm") == F.col("_p_v"), "left")
             .join(replaced, F.col("replaced_mode") == F.col("_r_v"), "left"))
    base = F.when(F.col("mode_confirm").isNotNull(), F.coalesce("_m_base", F.lit("UNKNOWN")))
    if base_mode is not None:
        base = F.when(base_mode, base)
    other = F.lit("other")
    keep = [c for c in df.columns if c not in ("mode_confirm_w_other", "purpose_confirm_w_other",
                                               "replaced_mode_w_other", "base_mode")]
    return out.select(
        *keep,
        F.when(F.col("_m_v").isNotNull(), F.col("mode_confirm")).otherwise(other).alias("mode_confirm_w_other"),
        F.when(F.col("_p_v").isNotNull(), F.col("purpose_confirm")).otherwise(other).alias("purpose_confirm_w_other"),
        F.when(F.col("_r_v").isNotNull(), F.col("replaced_mode")).otherwise(other).alias("replaced_mode_w_other"),
        base.alias("base_mode"))




def _kept_by_cleaning(mode: Column, rep: Column) -> Column:
    return ~(mode.eqNullSafe("pilot_ebike") & (rep.eqNullSafe("pilot_ebike") | rep.eqNullSafe("same_mode")))


def _replaced_after_cleaning(mode: Column, rep: Column) -> Column:
    return F.when(rep.eqNullSafe("same_mode"), mode).otherwise(rep)


def best_prediction(predictions: str) -> Column:
    """The first candidate with the largest p (list order breaks ties)."""
    arr = F.col(predictions)
    top = F.array_max(F.transform(arr, lambda x: x["p"]))
    return F.try_element_at(F.filter(arr, lambda x: x["p"] == top), F.lit(1))


def _entry(view: str, labels: Column | None, keep: Column, from_user: Column, clean: bool) -> Column:
    """One view's reading of a trip: its labels and whether the trip is in it."""
    if labels is None:
        mode = purpose = rep = F.lit(None).cast("string")
    else:
        mode = map_value(labels, "mode_confirm")
        purpose = map_value(labels, "purpose_confirm")
        rep = map_value(labels, "replaced_mode")
        if clean:
            keep = keep & _kept_by_cleaning(mode, rep)
            rep = _replaced_after_cleaning(mode, rep)
    return F.struct(F.lit(view).alias("view"), mode.alias("mode_confirm"), purpose.alias("purpose_confirm"),
                    rep.alias("replaced_mode"), from_user.alias("_user"), keep.alias("_keep"))


WIDE_COLUMNS = ("user_input", "inferred_labels", "sensed_distances", "beacon_distances")


def resolve_views(participant_rows: DataFrame, label_options: DataFrame,
                  views: tuple[str, ...] = ("labeled", "inferred", "sensed"),
                  clean_labeled: bool = True, summary: str = "sensed_distances",
                  narrow: bool = False, dedup: bool = False, infer_base_mode: bool = False,
                  users: DataFrame | None = None) -> DataFrame:
    """The requested views of every participant trip in one pass.

    ``users`` (user_id, program), when given, restricts the trips to those
    users after each trip has been narrowed to its resolved views, so the
    join, like the de-duplication, moves only narrow rows even when it has to
    shuffle.

    ``infer_base_mode`` also gives predicted trips the base mode of their
    predicted mode; by default only user labels carry one, so a predicted
    flight is not recognised as air travel.

    Each trip yields one row per view it belongs to, tagged ``view``:

    * labeled: trips with user input (survey-only input counts), cleaned;
    * inferred: user labels where given, else the first most likely
      prediction if its p is strictly above the trip's threshold (labels are
      never mixed across the two sources), without a resolved mode of
      'uncertain';
    * sensed: every trip, with its primary sensed mode.

    Reading the trips once for all views keeps a stacked report to one scan
    and one shuffle instead of one per view.  Each trip's views are first
    resolved into a small array; with ``narrow`` the label maps and sensor
    lists are dropped then.  With ``dedup`` the input may hold repeated trip rows
    (exact copies): the narrowed trips are de-duplicated on trip_id before the array is
    exploded.
    """
    has_input = non_empty("user_input")
    entries = []
    if "labeled" in views:
        entries.append(_entry("labeled", F.col("user_input"), has_input, F.lit(True), clean_labeled))
    if "inferred" in views:
        best = best_prediction("inferred_labels")
        labels = F.when(has_input, F.col("user_input")).otherwise(best["labels"])
        keep = has_input | (non_empty("inferred_labels") & F.coalesce(best["p"] > F.col("confidence_threshold"),
                                                                      F.lit(False)))
        keep = keep & ~map_value(labels, "mode_confirm").eqNullSafe("uncertain")
        entries.append(_entry("inferred", labels, keep, has_input, False))
    if "sensed" in views:
        entries.append(_entry("sensed", None, F.lit(True), F.lit(False), False))
    derived = ("view", "mode_confirm", "purpose_confirm", "replaced_mode", "source", "raw_mode")
    base = [c for c in participant_rows.columns if c not in derived]
    kept = [c for c in base if c not in WIDE_COLUMNS] if narrow else list(base)
    # only the views a trip belongs to travel on
    extra = [F.filter(F.array(*entries), lambda x: x["_keep"]).alias("_es")]
    if "sensed" in views:
        extra.append(longest_mode(summary).alias("raw_mode"))
    resolved = participant_rows.select(*kept, *extra)
    if "sensed" in views:
        kept.append("raw_mode")
    if users is not None:
        resolved = resolved.join(users, "user_id")
        kept = kept + [c for c in users.columns if c not in kept]
    if dedup:
        resolved = resolved.dropDuplicates(["trip_id"])
    e = F.col("_e")
    rows = (resolved.select(*kept, F.explode("_es").alias("_e"))
            .filter(e["_keep"])
            .select(*kept, e["view"].alias("view"), e["mode_confirm"].alias("mode_confirm"),
                    e["purpose_confirm"].alias("purpose_confirm"), e["replaced_mode"].alias("replaced_mode"),
                    F.when(e["_user"], F.lit("user")).otherwise(F.lit("prediction")).alias("source"),
                    e["_user"].alias("_user")))
    if "labeled" in views or "inferred" in views:
        rows = bucket_labels(rows, label_options, base_mode=None if infer_base_mode else F.col("_user"))
    extra = [to_miles("distance").alias("miles")]
    if "sensed" in views:
        raw = F.col("raw_mode")
        renamed = F.when(raw == "ON_FOOT", F.lit("WALKING")).otherwise(raw)
        is_sensed = F.col("view") == "sensed"
        extra.append(F.when(is_sensed, F.when(renamed.isin(*SENSED_MODES), renamed)
                            .otherwise(F.lit("OTHER"))).alias("primary_mode"))
        rows = rows.withColumn("raw_mode", F.when(is_sensed, raw))
    return rows.select(*[c for c in rows.columns if c != "_user"], *extra)


def labeled_rows(participant_rows: DataFrame, label_options: DataFrame, clean: bool = True) -> DataFrame:
    """The labeled view with every input column kept (for further joins)."""
    return resolve_views(participant_rows, label_options, ("labeled",), clean_labeled=clean)


def labeled_trips(participant_rows: DataFrame, label_options: DataFrame) -> DataFrame:
    return labeled_rows(participant_rows, label_options).select(*LABELED_COLUMNS)


def inferred_rows(participant_rows: DataFrame, label_options: DataFrame) -> DataFrame:
    """The inferred view with every input column kept."""
    return resolve_views(participant_rows, label_options, ("inferred",))


def inferred_trips(participant_rows: DataFrame, label_options: DataFrame) -> DataFrame:
    return inferred_rows(participant_rows, label_options).select(*INFERRED_COLUMNS)


def longest_mode(distances: str) -> Column:
    """Mode of the entry with the most metres, the earliest entry on ties;
    'INVALID' for a missing or empty list."""
    arr = F.col(distances)
    top = F.array_max(F.transform(arr, lambda x: x["metres"]))
    first = F.try_element_at(F.filter(arr, lambda x: x["metres"] == top), F.lit(1))
    return F.when(F.coalesce(F.size(arr), F.lit(0)) == 0, F.lit("INVALID")).otherwise(
        F.coalesce(first["mode"], F.when(top.isNull(), F.lit("INVALID"))))


def sensed_rows(participant_rows: DataFrame, summary: str = "sensed_distances") -> DataFrame:
    """Every participant trip with its primary sensed mode.

    ``ON_FOOT`` is reported as ``WALKING``; modes outside the reported set
    become ``OTHER``.  ``summary`` names the per-mode distance column.
    """
    raw = longest_mode(summary)
    renamed = F.when(F.col("raw_mode") == "ON_FOOT", F.lit("WALKING")).otherwise(F.col("raw_mode"))
    return (participant_rows
            .withColumn("raw_mode", raw)
            .withColumn("primary_mode",
                        F.when(renamed.isin(*SENSED_MODES), renamed).otherwise(F.lit("OTHER")))
            .withColumn("miles", to_miles("distance")))


def sensed_trips(participant_rows: DataFrame) -> DataFrame:
    return sensed_rows(participant_rows).select(*SENSED_COLUMNS)


def beacon_rows(participant_rows: DataFrame) -> DataFrame:
    """Trips with a beacon summary, moded by the longest beacon mode as written."""
    return (participant_rows
            .filter(F.col("beacon_distances").isNotNull())
            .withColumn("primary_mode", longest_mode("beacon_distances"))
            .withColumn("miles", to_miles("distance")))


def beacon_trips(participant_rows: DataFrame) -> DataFrame:
    return beacon_rows(participant_rows).select(*BEACON_COLUMNS)
