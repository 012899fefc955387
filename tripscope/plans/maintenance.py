"""Maintenance jobs: the daily summary store and rolling a data set back to
a point in time."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.config import LABEL_KEYS
from tripscope.operators import maintenance as MT
from tripscope.operators.periods import filter_period
from tripscope.session import new_run_id, output_root
from tripscope.sources.store import VersionedTable, data_key
from tripscope.sources.tables import Tables

log = logging.getLogger(__name__)

DEFAULT_ROLLBACK_DAYS = 30
METRIC_LIST = {metric: LABEL_KEYS for metric in MT.SUMMARY_FIELDS}


def daily_summaries(spark: SparkSession, data_dir: str, year: int, month: int) -> DataFrame:
    """Per local date of one month: trip count, distance, duration and CO2
    footprint by confirmed mode, as long rows."""
    if year is None or month is None:
        raise ValueError("give the year and the month to summarise")
    t = Tables(spark, data_dir)
    return MT.daily_summaries(filter_period(t.trips, year, month), t.intensities)


def latest_month(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Year and month of the latest local month with trips, which a monthly run covers; a
    month without trips where there are none."""
    latest = Tables(spark, data_dir).trips.agg(F.max(F.struct("year", "month"))).first()[0]
    return tuple(latest) if latest else (1970, 1)


def _merge_summaries(spark: SparkSession, data_dir: str, store_name: str, fresh: DataFrame) -> tuple[str, DataFrame]:
    """Merge fresh summaries into a store and commit the result as a new version.
    The first run starts from the input folder's ``daily_metrics`` table.
    Returns the new version's path and the counts."""
    store = VersionedTable.for_input(spark, store_name, data_dir)
    current = store.read()
    if current is None:
        current = Tables(spark, data_dir).daily_metrics
    new_store, counts = MT.upsert_daily_metrics(current, fresh)
    counts = counts.collect()[0]
    path = store.write(new_store)
    log.info("summary store %s: %s", path, counts.asDict())
    return path, spark.createDataFrame([counts], "inserted bigint, modified bigint, skipped bigint")


def _refresh_summary_store(spark: SparkSession, data_dir: str, year: int, month: int) -> tuple[str, DataFrame]:
    return _merge_summaries(spark, data_dir, "daily_metrics", daily_summaries(spark, data_dir, year, month))


def refresh_daily_metrics(spark: SparkSession, data_dir: str,
                          metric_list: Mapping[str, Sequence[str]] = METRIC_LIST) -> DataFrame:
    """Summarise every day with trips by each label of ``metric_list`` (metric to labels)
    and merge the result into a store of its own; returns the whole new store.

    Days whose summaries did not change keep their rows, so a second run over the
    same trips inserts and modifies nothing.
    """
    t = Tables(spark, data_dir)
    # the merge reads the summaries twice; the trips are read once
    fresh = MT.daily_summaries(t.trips, t.intensities, metric_list).checkpoint()
    path, _ = _merge_summaries(spark, data_dir, "daily_metrics_by_label", fresh)
    return spark.read.parquet(path)


def upsert_daily_metrics(spark: SparkSession, data_dir: str, year: int, month: int) -> DataFrame:
    """Merge fresh daily summaries into the summary store; returns the whole
    new store (committed as a new version)."""
    path, _ = _refresh_summary_store(spark, data_dir, year, month)
    return spark.read.parquet(path)


def precompute_daily_summaries(spark: SparkSession, data_dir: str, year: int, month: int) -> DataFrame:
    """Summarise one month and upsert it into the store; returns one row of
    inserted, modified and skipped entry counts."""
    _, counts = _refresh_summary_store(spark, data_dir, year, month)
    return counts


def summaries_of_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """``daily_summaries`` of the latest month with trips."""
    return daily_summaries(spark, data_dir, *latest_month(spark, data_dir))


def upsert_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """``upsert_daily_metrics`` for the latest month with trips."""
    return upsert_daily_metrics(spark, data_dir, *latest_month(spark, data_dir))


def precompute_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """``precompute_daily_summaries`` for the latest month with trips."""
    return precompute_daily_summaries(spark, data_dir, *latest_month(spark, data_dir))


def default_cutoff(manual_inputs: DataFrame) -> Column:
    """Rolling back the last 30 days of labelling: the latest label edit's
    write time less 30 days."""
    return manual_inputs.agg(F.max("write_ts") - F.lit(DEFAULT_ROLLBACK_DAYS * 86400.0)).scalar()


def _cutoff(t: Tables, cutoff: float | None) -> Column:
    return default_cutoff(t.manual_inputs) if cutoff is None else F.lit(float(cutoff))


def match_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label edit with the confirmed trip it labels."""
    t = Tables(spark, data_dir)
    return MT.match_inputs(t.manual_inputs, t.trips).select(
        "input_id", "user_id", "label_key", "write_ts", "trip_id")


def rollback_labels(spark: SparkSession, data_dir: str, cutoff: float | None = None) -> DataFrame:
    """Remove label types edited after the cutoff from their trips."""
    t = Tables(spark, data_dir)
    return MT.rollback_labels(t.trips, t.manual_inputs, _cutoff(t, cutoff)).select(
        "trip_id", "removed_keys", "user_input", "fully_reset")


def rollback_plan(spark: SparkSession, data_dir: str, cutoff: float | None = None) -> DataFrame:
    """Per user: label edits after the cutoff and the last pipeline runs.  The rows
    that each table loses are logged."""
    t = Tables(spark, data_dir)
    c = _cutoff(t, cutoff)
    for r in _rows_to_remove(t, c).collect():
        log.info("the rollback removes %d rows of %s", r["rows"], r["source_table"])
    return MT.rollback_plan(t.participants, t.manual_inputs, t.processing_state, c)


def _rows_to_remove(t: Tables, c: Column) -> DataFrame:
    out = None
    for name, df, ts in (
            ("device_entries", t.device_entries.dropDuplicates(["_id"]), F.col("metadata.write_ts")),
            ("trips", t.trips.dropDuplicates(["trip_id"]), F.col("write_ts")),
            ("manual_inputs", t.manual_inputs.dropDuplicates(["input_id"]), F.col("write_ts"))):
        n = df.agg(F.count_if(ts > c).alias("rows")).select(F.lit(name).alias("source_table"), "rows")
        out = n if out is None else out.unionByName(n)
    return out


def rows_to_remove(spark: SparkSession, data_dir: str, cutoff: float | None = None) -> DataFrame:
    """Entries a snapshot at the cutoff removes, per table."""
    t = Tables(spark, data_dir)
    return _rows_to_remove(t, _cutoff(t, cutoff))


def audit_late_inputs(spark: SparkSession, data_dir: str, cutoff: float | None = None) -> DataFrame:
    """Classify every label edit made after the cutoff."""
    t = Tables(spark, data_dir)
    return MT.audit_late_inputs(t.manual_inputs, t.trips, t.processing_state, _cutoff(t, cutoff))


def snapshot_as_of(spark: SparkSession, data_dir: str, cutoff: float | None = None,
                   dest: str | None = None) -> DataFrame:
    """Cut the three entry tables back to the cutoff, write them to a new
    folder, and list the kept entries."""
    t = Tables(spark, data_dir)
    c = _cutoff(t, cutoff)
    dest = dest or f"{output_root(spark)}/snapshots/{data_key(data_dir)}/{new_run_id()}"
    MT.written_by(t.device_entries, F.col("metadata.write_ts"), c).dropDuplicates(["_id"]) \
        .write.mode("errorifexists").parquet(f"{dest}/device_entries")
    MT.written_by(t.trips, F.col("write_ts"), c).dropDuplicates(["trip_id"]) \
        .write.mode("errorifexists").parquet(f"{dest}/trips")
    MT.written_by(t.manual_inputs, F.col("write_ts"), c).dropDuplicates(["input_id"]) \
        .write.mode("errorifexists").parquet(f"{dest}/manual_inputs")
    return MT.snapshot_listing(t.device_entries, t.trips, t.manual_inputs, c)


def iso_to_epoch(iso: str) -> float:
    """Epoch seconds of an ISO time with an offset (e.g. 2024-06-01T00:00:00-07:00)."""
    when = dt.datetime.fromisoformat(iso)
    if when.tzinfo is None:
        raise ValueError("the cutoff needs a UTC offset")
    return when.timestamp()


class LateInputViolation(RuntimeError):
    """Label edits after the cutoff that the processing state cannot explain."""


def reset_snapshot_to_ts(spark: SparkSession, data_dir: str, cutoff: str | None = None,
                         proceed: bool = False, dest: str | None = None) -> DataFrame:
    """Roll the data set back to ``cutoff`` (ISO time with offset; default:
    30 days before the latest label edit).

    Writes the plan, the rows each table loses and the audit of late label
    edits to ``<dest>/report`` first (raising ``LateInputViolation`` on
    unexplained edits unless ``proceed``), then strips late labels from trips
    and writes the cut-back trips, device entries and label edits to a new
    folder.  Returns the rolled-back trips.  Rerunning
    with the same cutoff gives the same tables.
    """
    t = Tables(spark, data_dir)
    c = F.lit(iso_to_epoch(cutoff)) if cutoff else default_cutoff(t.manual_inputs)
    dest = dest or f"{output_root(spark)}/snapshots/{data_key(data_dir)}/{new_run_id()}"
    # report first: the plan, the rows each table loses, and the audit of late edits
    plan = MT.rollback_plan(t.participants, t.manual_inputs, t.processing_state, c)
    plan.write.mode("errorifexists").parquet(f"{dest}/report/rollback_plan")
    _rows_to_remove(t, c).write.mode("errorifexists").parquet(f"{dest}/report/rows_to_remove")
    audit = MT.audit_late_inputs(t.manual_inputs, t.trips, t.processing_state, c)
    audit.write.mode("errorifexists").parquet(f"{dest}/report/audit_late_inputs")
    bad = (spark.read.parquet(f"{dest}/report/audit_late_inputs")
           .filter(F.col("outcome").startswith("violation")).count())
    if bad and not proceed:
        raise LateInputViolation(f"{bad} label edits after the cutoff are not explained; see {dest}/report")
    if bad:
        log.warning("%d unexplained late label edits; proceeding", bad)
    trips = t.trips.dropDuplicates(["trip_id"])
    rolled = MT.rollback_labels(trips, t.manual_inputs, c)
    kept = MT.written_by(MT.apply_rollback(trips, rolled), F.col("write_ts"), c)
    kept.write.mode("errorifexists").parquet(f"{dest}/trips")
    MT.written_by(t.device_entries, F.col("metadata.write_ts"), c).dropDuplicates(["_id"]) \
        .write.mode("errorifexists").parquet(f"{dest}/device_entries")
    MT.written_by(t.manual_inputs, F.col("write_ts"), c).dropDuplicates(["input_id"]) \
        .write.mode("errorifexists").parquet(f"{dest}/manual_inputs")
    return spark.read.parquet(f"{dest}/trips").select("trip_id", "user_id", "write_ts", "start_ts", "user_input")


def reset_reviewed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reset for a data set whose late label edits have been reviewed: edits that
    the processing state does not explain are logged and do not stop it."""
    return reset_snapshot_to_ts(spark, data_dir, proceed=True)


def labels_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label in force per user, trip start and key, computed in one batch
    (the streaming job keeps the same table current)."""
    return MT.latest_labels(Tables(spark, data_dir).manual_inputs)


def restore_labels_as_of(spark: SparkSession, data_dir: str, as_of: float = 1727740800.0) -> DataFrame:
    """Rebuild the trips with the labels of a past moment (epoch seconds) and write them
    as a table with all columns, and the changed keys beside them."""
    t = Tables(spark, data_dir)
    path = VersionedTable.for_input(spark, "restored_trips", data_dir).write(
        MT.restore_labels(t.trips, t.manual_inputs, as_of))
    return spark.read.parquet(path).select("trip_id", "user_id", "user_input", "changed_keys")


def recover_missed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add labels whose edit starts inside a trip instead of at its start.  Writes the whole trip
    table with them, and the edits that still belong to no trip; returns the trips that gained
    labels.  Applied to the written table it adds nothing."""
    t = Tables(spark, data_dir)
    gained, lost = MT.missed_labels(t.trips, t.manual_inputs)
    store = lambda name, df: spark.read.parquet(VersionedTable.for_input(spark, name, data_dir).write(df))
    gained = store("recovered_labels", gained)
    store("edits_without_trip", lost)
    store("recovered_trips", MT.apply_rollback(t.trips, gained))
    return gained
