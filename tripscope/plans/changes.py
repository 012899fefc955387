"""A refresh of the months that new trips or label edits have touched.

Beside the reports, the job keeps each month's trips in narrow form: the resolved views and
label facts that reports are made of, a few scalar columns a trip.  A touched month is read from
the trip table again; all other months, which the all-time figures need too, come from the kept
rows.  So the wide columns of untouched months are never read, and their published reports and
kept rows stay the files they are.
"""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.config import Deployment
from tripscope.operators.participants import registered_participants
from tripscope.operators.periods import ALL, explode_periods, with_month
from tripscope.plans import jobs
from tripscope.plans.context import Inputs
from tripscope.sources.store import VersionedTable, publish, publish_periods, read_published
from tripscope.sources.tables import Tables

KEPT = ("resolved", "trip_facts")


def changed_months(trips: DataFrame, participants: DataFrame, manual_inputs: DataFrame, since: float) -> DataFrame:
    """Per local month touched after ``since`` and for 'all': participants' trips written
    after it, and earlier ones with a label edit written after it.  Without any change
    there are no rows."""
    edited = manual_inputs.filter(F.col("write_ts") > since).select("user_id", "start_ts", F.lit(True).alias("edited")).distinct()
    new = F.col("write_ts") > since
    touched = trips.select("trip_id", "user_id", "start_ts", "year", "month", "write_ts") \
        .join(registered_participants(participants).select("user_id"), "user_id", "left_semi") \
        .join(edited, ["user_id", "start_ts"], "left").filter(new | F.col("edited")).dropDuplicates(["trip_id"])
    return explode_periods(touched).groupBy("period").agg(
        F.count_if(new).alias("new_trips"), F.count_if(~new).alias("relabeled_trips"))


def _kept_root(spark: SparkSession, data_dir: str) -> str:
    return f"{jobs.published_root(spark, data_dir)}/_months"


class KeptMonths(Inputs):
    """Report inputs whose trips come from the kept rows of every month."""

    def __init__(self, spark: SparkSession, data_dir: str, deployment: Deployment | None = None):
        super().__init__(spark, data_dir, deployment, materialize=True)

    def _kept(self, name: str) -> DataFrame:
        return read_published(self.spark, f"{_kept_root(self.spark, self.data_dir)}/{name}").drop("period")

    @cached_property
    def resolved(self) -> DataFrame:
        return self._kept("resolved")

    @cached_property
    def trip_facts(self) -> DataFrame:
        return self._kept("trip_facts")


def _keep_months(spark: SparkSession, data_dir: str, deployment: Deployment, months: list[str] | None) -> None:
    """Renew the kept rows of ``months``, or of all months."""
    fresh = Inputs(spark, data_dir, deployment)
    if months:
        in_month = lambda m: (F.col("year") == int(m[:-3])) & (F.col("month") == int(m[-2:]))
        fresh.tables.trips = fresh.tables.trips.filter(reduce(or_, map(in_month, months)))
    for name in KEPT:
        rows, dest = with_month(getattr(fresh, name)), f"{_kept_root(spark, data_dir)}/{name}"
        if months:
            publish_periods(rows, dest, months)
        else:
            publish(rows.hint("rebalance", "period"), dest, ["period"])


def refresh_changed_months(spark: SparkSession, data_dir: str, since: float,
                           deployment: Deployment | None = None) -> DataFrame:
    """Recompute the label-based and sensed reports for the months touched after ``since``
    (epoch seconds; the start of this job's last run) and for all time, and return what
    touched them (see ``changed_months``).

    The published tables then equal those of a full run, as long as participants, label menu and
    settings are the same; after a change of these, run the full refresh jobs.  The first run
    computes every period.  A run that stopped can be repeated with the same ``since``.
    """
    deployment = deployment or Deployment()
    tables, root = Tables(spark, data_dir), jobs.published_root(spark, data_dir)
    changes = spark.createDataFrame(  # one row a month
        changed_months(tables.trips, tables.participants, tables.manual_inputs, since).collect(),
        "period string, new_trips bigint, relabeled_trips bigint")
    touched = [r.period for r in changes.collect() if r.period != ALL]
    started = lambda path: VersionedTable(spark, path).current_path() is not None
    kept = all(started(f"{_kept_root(spark, data_dir)}/{name}") for name in KEPT)
    if touched or not kept:
        _keep_months(spark, data_dir, deployment, touched if kept else None)
    inputs = KeptMonths(spark, data_dir, deployment)
    for reports, params in ((jobs.GENERIC, {}), (jobs.SENSED, {"beacon_only": deployment.beacon_only}),
                            ({"sensed_beacon_coverage": jobs.sensed_beacon_coverage}, {})):
        old = {name: fn for name, fn in reports.items() if started(f"{root}/{name}")}
        new = {name: fn for name, fn in reports.items() if name not in old}
        if old and touched:
            jobs.publish_reports(spark, data_dir, old, inputs, periods=[*touched, ALL], **params)
        if new:
            jobs.publish_reports(spark, data_dir, new, inputs, **params)
    return changes


def refresh_months_since_december(spark: SparkSession, data_dir: str) -> DataFrame:
    """``refresh_changed_months`` for changes written after 1 December 2024, 00:00 UTC."""
    return refresh_changed_months(spark, data_dir, since=1733011200.0)
