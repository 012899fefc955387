"""Table maintenance: daily summaries and their upsert into the summary
store, point-in-time snapshots, and rolling label edits back to a cutoff.

Every operator returns a new DataFrame; nothing is changed in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.config import LABEL_KEYS
from tripscope.functions.scalars import local_date, map_value, non_empty

MANUAL_KEYS = tuple(f"manual/{k}" for k in LABEL_KEYS)
MATCH_STAGE = "USER_INPUT_MATCH_INCOMING"
CONFIRM_STAGE = "CREATE_CONFIRMED_OBJECTS"
SUMMARY_FIELDS = {metric: ("mode_confirm",) for metric in ("count", "distance", "duration", "footprint")}


def _exact_sum(c: Column) -> Column:
    """Sum in fixed-point decimal, so the result does not depend on the order
    in which partial sums are merged (reruns give identical values)."""
    return F.coalesce(F.sum(c.cast("decimal(38,9)")), F.lit(0).cast("decimal(38,9)")).cast("double")


def daily_summaries(trips: DataFrame, intensities: DataFrame,
                    fields: Mapping[str, Sequence[str]] = SUMMARY_FIELDS) -> DataFrame:
    """Count, distance (m), duration (s) and CO2 footprint (kg) per local date, as long rows.

    ``fields`` names the labels by which each metric is split; trips without one
    count as 'unlabeled'.  The footprint always takes the factor of the trip's
    mode.  All trips count once each, testers and unregistered users included;
    trips without a real date are left out.
    """
    factors = intensities.dropDuplicates(["mode"]).select(F.col("mode").alias("_factor_of"), "kg_co2_per_km")
    value = lambda field: F.coalesce(map_value("user_input", field), F.lit("unlabeled"))
    split = sorted({field for names in fields.values() for field in names})
    rows = (trips.select("trip_id", local_date().alias("date"), "distance", "duration",
                         value("mode_confirm").alias("_mode"),
                         F.array(*[F.struct(F.lit(f).alias("field"), value(f).alias("field_value")) for f in split])
                         .alias("_labels"))
            .filter("date is not null").dropDuplicates(["trip_id"])
            .join(factors, F.col("_mode") == F.col("_factor_of"), "left")
            .select("date", "distance", "duration", "kg_co2_per_km", F.explode("_labels").alias("_label"))
            .select("date", "distance", "duration", "kg_co2_per_km", "_label.*"))
    footprint = F.col("distance") / F.lit(1000.0) * F.col("kg_co2_per_km")
    wide = rows.groupBy("date", "field", "field_value").agg(
        F.count("*").cast("double").alias("count"),
        _exact_sum(F.col("distance")).alias("distance"),
        _exact_sum(F.col("duration")).alias("duration"),
        _exact_sum(footprint).alias("footprint"))
    wanted = reduce(or_, [(F.col("metric") == metric) & F.col("field").isin(*names) for metric, names in fields.items()])
    return (wide.unpivot(["date", "field", "field_value"], list(fields), "metric", "value").filter(wanted)
            .select("date", "metric", "field", "field_value", "value", F.current_timestamp().alias("last_updated")))


def _signatures(df: DataFrame, alias: str) -> DataFrame:
    """One row per (date, metric) entry with its sorted set of payload rows."""
    return df.groupBy("date", "metric").agg(
        F.array_sort(F.collect_set(F.struct("field", "field_value", "value"))).alias(alias))


def upsert_daily_metrics(store: DataFrame, fresh: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge fresh summaries into the store by (date, metric) entry.

    A fresh entry absent from the store is inserted; one whose set of
    (field, field_value, value) equals the stored set is skipped (the stored
    rows keep their last_updated); any other is modified, its stored rows
    replaced.  Store entries not in ``fresh`` stay.  Returns the new store
    and a one-row (inserted, modified, skipped) count.  An entry holds one row
    per field value, so the per-entry sets are small.
    """
    cols = ["date", "metric", "field", "field_value", "value", "last_updated"]
    status = (_signatures(fresh, "_new").join(_signatures(store, "_old"), ["date", "metric"], "full")
              .select("date", "metric",
                      F.when(F.col("_new").isNull(), F.lit("kept"))
                      .when(F.col("_old").isNull(), F.lit("inserted"))
                      .when(F.col("_new") == F.col("_old"), F.lit("skipped"))
                      .otherwise(F.lit("modified")).alias("status")))
    take_fresh = status.filter(F.col("status").isin("inserted", "modified")).select("date", "metric")
    new_store = (store.join(take_fresh, ["date", "metric"], "left_anti").select(*cols)
                 .unionByName(fresh.join(take_fresh, ["date", "metric"], "left_semi").select(*cols)))
    counts = status.agg(F.count_if(F.col("status") == "inserted").alias("inserted"),
                        F.count_if(F.col("status") == "modified").alias("modified"),
                        F.count_if(F.col("status") == "skipped").alias("skipped"))
    return new_store, counts


def written_by(df: DataFrame, write_ts: Column, cutoff: Column | float) -> DataFrame:
    """Rows written at or before ``cutoff`` (rows without a write time stay)."""
    return df.filter(write_ts.isNull() | (write_ts <= cutoff))


def snapshot_listing(device_entries: DataFrame, trips: DataFrame, manual_inputs: DataFrame,
                     cutoff: Column | float) -> DataFrame:
    """(source_table, id, write_ts) of every entry kept by the cutoff."""
    d = written_by(device_entries, F.col("metadata.write_ts"), cutoff).select(
        F.lit("device_entries").alias("source_table"), F.col("_id").alias("id"),
        F.col("metadata.write_ts").alias("write_ts"))
    t = written_by(trips, F.col("write_ts"), cutoff).select(
        F.lit("trips").alias("source_table"), F.col("trip_id").alias("id"), "write_ts")
    m = written_by(manual_inputs, F.col("write_ts"), cutoff).select(
        F.lit("manual_inputs").alias("source_table"), F.col("input_id").alias("id"), "write_ts")
    return d.unionByName(t).unionByName(m).dropDuplicates(["source_table", "id"])


def match_inputs(manual_inputs: DataFrame, trips: DataFrame) -> DataFrame:
    """Each label edit with the trip of the same user and start time (one row
    per edit and match; trip_id NULL without one)."""
    edits = manual_inputs.dropDuplicates(["input_id"])
    t = trips.select("trip_id", "user_id", "start_ts").dropDuplicates(["trip_id"])
    return (edits.join(t, ["user_id", "start_ts"], "left")
            .withColumn("label_key", F.regexp_replace("key", "^manual/", "")))


LEVELS = range(6, 48)  # trips of up to 2 ** 6 seconds share the lowest level


def trips_around(edits: DataFrame, trips: DataFrame) -> DataFrame:
    """Label edits (user_id, input_id, start_ts, ...) that start inside a trip of the same user,
    with its ``trip_id``: the one that started last, of equals the largest trip_id.

    Trips are dealt to slots of time as long as the next power of two of their duration, so a trip
    touches two slots at most however long it takes; an edit looks into one slot of each length.
    Thus a traveller's edits meet only trips of about the same time.
    """
    start, end = F.col("trip_start"), F.col("trip_end")
    level = F.greatest(F.ceil(F.log2(end - start)), F.lit(LEVELS[0])).cast("int")
    slot = lambda t: F.floor(t / F.pow(F.lit(2.0), F.col("level")))
    slots = trips.filter(F.col("end_ts") > F.col("start_ts")) \
        .select("user_id", "trip_id", F.col("start_ts").alias("trip_start"), F.col("end_ts").alias("trip_end")) \
        .dropDuplicates(["trip_id"]).withColumn("level", level) \
        .withColumn("slot", F.explode(F.array_distinct(F.array(slot(start), slot(end)))))
    asked = edits.withColumn("level", F.explode(F.array(*map(F.lit, LEVELS)))).withColumn("slot", slot(F.col("start_ts")))
    inside = (F.col("start_ts") > start) & (F.col("start_ts") < end)
    return asked.join(slots, ["user_id", "level", "slot"]).filter(inside) \
        .groupBy(*edits.columns).agg(F.max(F.struct("trip_start", "trip_id"))["trip_id"].alias("trip_id"))


def missed_labels(trips: DataFrame, manual_inputs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labels that trips gain from edits made in their midst, edits that belong to no trip).

    Only edits that match no trip by start time are looked at.  Of several for a trip and key the
    last written one counts, and only where the trip has no such label.  The first result has
    trip_id, user_id, ``added`` and the whole ``user_input``.
    """
    edits = match_inputs(manual_inputs.filter(F.col("key").isin(*MANUAL_KEYS)), trips).filter(F.col("trip_id").isNull()) \
        .select("user_id", "input_id", "start_ts", "label_key", "write_ts", "label")
    found = trips_around(edits, trips)
    labels = found.groupBy("trip_id", "label_key").agg(F.max(F.struct("write_ts", "input_id", "label"))["label"].alias("label")) \
        .groupBy("trip_id").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("label_key", "label")))).alias("offered"))
    stored = F.coalesce("user_input", F.create_map().cast("map<string,string>"))
    added = F.map_filter("offered", lambda k, v: F.try_element_at(F.col("user_input"), k).isNull())
    gained = trips.select("trip_id", "user_id", stored.alias("user_input")).join(labels, "trip_id").dropDuplicates(["trip_id"]) \
        .withColumn("added", added).filter(F.size("added") > 0) \
        .withColumn("user_input", F.map_concat(F.map_filter("user_input", lambda k, v: ~F.map_contains_key(F.col("added"), k)), "added"))
    return gained.select("trip_id", "user_id", "added", "user_input"), edits.join(found.select("input_id"), "input_id", "left_anti")


def late_edits(manual_inputs: DataFrame, cutoff: Column | float) -> DataFrame:
    """Label edits (mode, purpose, replaced mode) written after the cutoff."""
    return manual_inputs.filter(F.col("key").isin(*MANUAL_KEYS) & (F.col("write_ts") > cutoff))


def rollback_labels(trips: DataFrame, manual_inputs: DataFrame, cutoff: Column | float) -> DataFrame:
    """Per trip written at or before the cutoff: the label keys edited after
    it that the trip holds, the remaining user input and whether nothing is
    left.  Earlier values are not restored."""
    matched = match_inputs(late_edits(manual_inputs, cutoff), trips).filter(F.col("trip_id").isNotNull())
    keys = matched.groupBy("trip_id").agg(F.collect_set("label_key").alias("_keys"))
    t = trips.dropDuplicates(["trip_id"]).filter(F.col("write_ts") <= cutoff)
    present = F.array_sort(F.filter("_keys", lambda k: F.coalesce(F.map_contains_key("user_input", k),
                                                                  F.lit(False))))
    out = (t.join(keys, "trip_id").withColumn("removed_keys", present)
           .filter(F.size("removed_keys") > 0)
           .withColumn("user_input", F.map_filter("user_input",
                                                  lambda k, v: ~F.array_contains(F.col("removed_keys"), k))))
    return out.withColumn("fully_reset", ~non_empty("user_input"))


def apply_rollback(trips: DataFrame, rolled: DataFrame) -> DataFrame:
    """Trips with their user input replaced where ``rolled`` changed it."""
    changes = rolled.select("trip_id", F.col("user_input").alias("_ui"))
    return (trips.join(changes, "trip_id", "left")
            .withColumn("user_input", F.when(F.col("_ui").isNotNull(), F.col("_ui"))
                        .otherwise(F.col("user_input"))).drop("_ui"))


def restore_labels(trips: DataFrame, manual_inputs: DataFrame, as_of: Column | float) -> DataFrame:
    """Trips written at or before ``as_of``, each once, with the labels that they had
    then, and ``changed_keys``.

    Per label key, the latest edit up to that time counts; a key with later edits only
    is removed, and one without edits keeps its stored label.
    """
    known = F.when(F.col("write_ts") <= as_of, F.struct("write_ts", "input_id", "label"))
    edits = manual_inputs.filter(F.col("key").isin(*MANUAL_KEYS)) \
        .groupBy("user_id", "start_ts", F.regexp_replace("key", "^manual/", "").alias("key")) \
        .agg(F.max(known).alias("last")) \
        .groupBy("user_id", "start_ts") \
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "last"))).alias("_edits"))  # three keys at most
    empty = F.create_map().cast("map<string,string>")
    old, edited = F.coalesce("user_input", empty), F.coalesce("_edits", F.create_map().cast(
        "map<string,struct<write_ts:double,input_id:string,label:string>>"))
    kept = F.map_filter(old, lambda k, v: ~F.map_contains_key(edited, k))
    found = F.transform_values(F.map_filter(edited, lambda k, v: v.isNotNull()), lambda k, v: v["label"])
    changed = F.filter(F.map_keys(edited), lambda k: ~F.try_element_at(old, k).eqNullSafe(
        F.try_element_at(edited, k)["label"]))
    return trips.filter(F.col("write_ts") <= as_of).dropDuplicates(["trip_id"]) \
        .join(edits, ["user_id", "start_ts"], "left") \
        .withColumn("changed_keys", F.array_sort(changed)) \
        .withColumn("user_input", F.map_concat(kept, found)).select(*trips.columns, "changed_keys")


def _stage(state: DataFrame, stage: str, prefix: str) -> DataFrame:
    return (state.filter(F.col("stage") == stage).dropDuplicates(["user_id"])
            .select("user_id", F.col("last_ts_run").alias(f"{prefix}_last_run"),
                    F.col("last_processed_ts").alias(f"{prefix}_processed"),
                    F.lit(True).alias(f"_{prefix}_row")))


def rollback_plan(participants: DataFrame, manual_inputs: DataFrame, state: DataFrame,
                  cutoff: Column | float) -> DataFrame:
    """Per registered user: label edits after the cutoff, and when the input
    matching and trip confirming stages last ran (or that they never ran)."""
    edits = (late_edits(manual_inputs, cutoff).groupBy("user_id")
             .agg(F.count_distinct("input_id").alias("label_edits_after")))
    users = participants.select("user_id").distinct()
    return (users.join(edits, "user_id", "left")
            .join(_stage(state, MATCH_STAGE, "match"), "user_id", "left")
            .join(_stage(state, CONFIRM_STAGE, "confirm"), "user_id", "left")
            .select("user_id", F.coalesce("label_edits_after", F.lit(0)).alias("label_edits_after"),
                    "match_last_run", F.col("_match_row").isNull().alias("match_never_ran"),
                    "confirm_last_run", F.col("_confirm_row").isNull().alias("confirm_never_ran")))


def audit_late_inputs(manual_inputs: DataFrame, trips: DataFrame, state: DataFrame,
                      cutoff: Column | float) -> DataFrame:
    """Classify each label edit after the cutoff: 'draft' (no trip, made after
    the last confirmed trip was processed), 'unfilled' (trip without labels
    written between the last matching run and the edit), 'reset' (labelled
    trip), or a violation of either explanation."""
    t = trips.select("trip_id", F.col("write_ts").alias("trip_write_ts"),
                     non_empty("user_input").alias("_labeled")).dropDuplicates(["trip_id"])
    m = (match_inputs(late_edits(manual_inputs, cutoff), trips)
         .join(t, "trip_id", "left")
         .join(_stage(state, MATCH_STAGE, "match"), "user_id", "left")
         .join(_stage(state, CONFIRM_STAGE, "confirm"), "user_id", "left"))
    draft_ok = F.coalesce(F.col("confirm_processed") < F.col("start_ts"), F.lit(False))
    unfilled_ok = F.coalesce((F.col("trip_write_ts") > F.col("match_processed"))
                             & (F.col("trip_write_ts") < F.col("write_ts")), F.lit(False))
    outcome = (F.when(F.col("trip_id").isNull(),
                      F.when(draft_ok, F.lit("draft")).otherwise(F.lit("violation_unmatched")))
               .when(~F.col("_labeled"),
                     F.when(unfilled_ok, F.lit("unfilled")).otherwise(F.lit("violation_unfilled")))
               .otherwise(F.lit("reset")))
    return m.select("input_id", "user_id", "key", "trip_id", outcome.alias("outcome"))


def latest_labels(manual_inputs: DataFrame) -> DataFrame:
    """The label in force per user, trip start and key: the edit with the
    largest write_ts (then largest input_id), with the number of edits."""
    e = manual_inputs.dropDuplicates(["input_id"])
    return (e.groupBy("user_id", "start_ts", "key")
            .agg(F.max_by(F.struct("label", "write_ts"), F.struct("write_ts", "input_id")).alias("_l"),
                 F.count("*").alias("edits"))
            .select("user_id", "start_ts", "key", "_l.label", "_l.write_ts", "edits"))
