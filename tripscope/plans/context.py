"""Per-report access to the input tables and the shared trip views."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.config import Deployment
from tripscope.functions.scalars import map_value, non_empty
from tripscope.operators import footprint as FP
from tripscope.operators import participants as P
from tripscope.operators import views as V
from tripscope.operators.periods import filter_period
from tripscope.sources.loaders import read_loaded_trips
from tripscope.sources.tables import Tables


class Inputs:
    """The tables of one data folder and the views derived from them.

    Views are built lazily and memoised per instance, so a report that uses
    the labeled view three times plans it once.  With ``year`` (and ``month``)
    only the trips of that time exist.

    With ``loaded_trips`` the trips come from the table that ``load_trips`` wrote last, which holds
    valid trips only and each of them once.  Reports then need no shuffle by trip to
    drop repeated rows, and a single month reads only its own files.
    """

    def __init__(self, spark: SparkSession, data_dir: str, deployment: Deployment | None = None,
                 materialize: bool = False, year: int | None = None, month: int | None = None,
                 loaded_trips: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.deployment = deployment or Deployment()
        self.tables = Tables(spark, data_dir)
        self.loaded_trips = loaded_trips
        if loaded_trips:
            self.tables.trips = read_loaded_trips(spark, data_dir)
        if year is not None or month is not None:
            self.tables.trips = filter_period(self.tables.trips, year, month)
        self.materialize = materialize

    def each_once(self, rows: DataFrame) -> DataFrame:
        """Rows derived from the trips, without those of repeated trip rows."""
        return rows if self.loaded_trips else rows.dropDuplicates(["trip_id"])

    @cached_property
    def participant_rows(self) -> DataFrame:
        """Participant trips with every column, each trip once."""
        return self.each_once(self.joined_rows)

    @cached_property
    def trip_facts(self) -> DataFrame:
        """One row per participant trip with its scalar columns and the label
        facts the participation reports count: labelled or not, kept by
        cleaning or not, with predictions or not, raw label values.  The
        facts are derived before de-duplication, so no label map, prediction
        list or survey text is shuffled."""
        mode = map_value("user_input", "mode_confirm")
        rep = map_value("user_input", "replaced_mode")
        labeled = non_empty("user_input")
        kept = ~(mode.eqNullSafe("pilot_ebike") & (rep.eqNullSafe("pilot_ebike") | rep.eqNullSafe("same_mode")))
        return self.each_once(self.tables.trips.select(
            "trip_id", "user_id", "year", "month", "day", "weekday", "distance", "duration",
            "start_ts", "write_ts",
            labeled.alias("labeled"), (labeled & kept).alias("labeled_clean"),
            non_empty("inferred_labels").alias("has_prediction"),
            F.col("beacon_distances").isNotNull().alias("has_beacon"),
            mode.alias("raw_mode"), map_value("user_input", "purpose_confirm").alias("raw_purpose"),
            F.when(rep.eqNullSafe("same_mode"), mode).otherwise(rep).alias("raw_replaced"))
            .join(self.users, "user_id"))

    @cached_property
    def users(self) -> DataFrame:
        """Registered participants kept by the deployment: user_id, program."""
        return P.registered_participants(self.tables.participants,
                                         self.deployment.include_testers).select("user_id", "program")

    @cached_property
    def joined_rows(self) -> DataFrame:
        """Participant trips as exported, repeated rows included; views
        de-duplicate after they have narrowed the rows."""
        return P.participant_trip_rows(self.tables.trips, self.tables.participants,
                                       self.deployment.include_testers, dedup=False)

    def _view_rows(self, make) -> DataFrame:
        """Apply ``make`` to the trips, then keep participants' trips, each
        once.  Repeated trip rows are exact copies, so they give identical
        view rows; joining and de-duplicating after the view is computed moves
        only the narrow columns a report uses, not the label maps and sensor
        lists."""
        return self.each_once(make(self.tables.trips).join(self.users, "user_id"))

    @cached_property
    def label_options(self) -> DataFrame:
        return self.tables.label_options

    ALL_VIEWS = ("labeled", "inferred", "sensed")

    @cached_property
    def resolved(self) -> DataFrame:
        """All three views of every participant trip, narrow (no label maps
        or sensor lists).  With ``materialize`` (jobs that compute many
        reports) it is written once to the shared checkpoint folder, so every
        report reads that table instead of scanning, joining and
        de-duplicating the trips again; the copy is a few scalar columns per
        trip and view, not the trip table."""
        rows = V.resolve_views(self.tables.trips, self.label_options, self.ALL_VIEWS, narrow=True,
                               dedup=not self.loaded_trips, users=self.users)
        rows = self._in_units(rows)
        return rows.checkpoint(eager=True) if self.materialize else rows

    def stacked(self, views: tuple[str, ...] = ALL_VIEWS, infer_base_mode: bool = False) -> DataFrame:
        """Several views of the participant trips from one pass (``view`` column)."""
        if self.materialize and not infer_base_mode:
            rows = self.resolved
            return rows if tuple(views) == self.ALL_VIEWS else rows.filter(F.col("view").isin(*views))
        return self._in_units(V.resolve_views(self.tables.trips, self.label_options, views, narrow=True,
                                              dedup=not self.loaded_trips, infer_base_mode=infer_base_mode,
                                              users=self.users))

    def _in_units(self, rows: DataFrame) -> DataFrame:
        """``miles`` holds kilometres in deployments that display metric units."""
        return rows.withColumn("miles", F.col("distance") / 1000.0) if self.deployment.metric_units else rows

    @cached_property
    def footprints(self) -> DataFrame:
        """The labeled view with the energy and CO2 of each trip."""
        return FP.trip_footprints(self.labeled, self.tables.intensities, self.deployment.metric_units)

    @cached_property
    def labeled(self) -> DataFrame:
        return self.stacked(("labeled",))

    @cached_property
    def inferred(self) -> DataFrame:
        return self.stacked(("inferred",))

    @cached_property
    def sensed(self) -> DataFrame:
        return self.stacked(("sensed",))

    @cached_property
    def beacon(self) -> DataFrame:
        return self._in_units(self._view_rows(V.beacon_rows))

    def sensed_or_beacon(self, beacon_only: bool | None = None) -> DataFrame:
        use_beacon = self.deployment.beacon_only if beacon_only is None else beacon_only
        return self.beacon if use_beacon else self.sensed

    def studied(self, view: DataFrame, mode: str | None = None) -> DataFrame:
        """Rows whose raw, unbucketed mode is exactly the studied mode."""
        return view.filter(F.col("mode_confirm") == F.lit(mode or self.deployment.studied_mode))
