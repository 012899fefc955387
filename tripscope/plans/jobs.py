"""Scheduled jobs: recompute the reports for every month and all time and
publish them, one table per report partitioned by period.

Each job materialises the narrow resolved views once (a checkpoint in the
shared folder), so all of its reports and all periods come from one scan of
the trip table.  Each report is published as a new committed version of its
table (partitioned by period) that supersedes the previous run's; a run
stopped midway leaves only an uncommitted folder, so a rerun converges to the
same tables and a reader sees one run's table, never a mix.  Each job returns
a manifest of rows per report and period.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.config import Deployment
from tripscope.functions.scalars import map_value
from tripscope.operators import surveys as SV
from tripscope.operators.periods import ALL, explode_periods
from tripscope.plans import participation as PP
from tripscope.plans import shares as SH
from tripscope.plans import timeseries as TS
from tripscope.plans import views as VW
from tripscope.plans.context import Inputs
from tripscope.session import output_root
from tripscope.sources.store import VersionedTable, data_key, list_dirs, publish, publish_periods, read_published

log = logging.getLogger(__name__)

Report = Callable[..., DataFrame]

GENERIC: dict[str, Report] = {
    "ntrips_total": SH.ntrips_total,
    "ntrips_commute_mode_confirm": SH.ntrips_commute_mode_confirm,
    "ntrips_purpose": SH.ntrips_purpose,
    "ntrips_under80": SH.ntrips_under80,
    "total_trip_length": SH.total_trip_length,
    "total_trip_length_land": SH.total_trip_length_land,
    "average_miles_mode_confirm": SH.average_miles_mode_confirm,
    "ntrips_per_day": SH.ntrips_per_day,
    "ntrips_per_weekday": SH.ntrips_per_weekday,
    "view_diagnostics": PP.view_diagnostics,
    "view_coverage": PP.view_coverage,
}

SENSED: dict[str, Report] = {
    "average_miles_sensed_mode": SH.average_miles_sensed_mode,
    "ntrips_sensed_per_day": SH.ntrips_sensed_per_day,
    "ntrips_sensed_per_weekday": SH.ntrips_sensed_per_weekday,
}

TIMESERIES: dict[str, Report] = {
    "ts_emissions_user": TS.ts_emissions_user,
    "ts_energy_user": TS.ts_energy_user,
    "ts_emissions_vmt": TS.ts_emissions_vmt,
    "ts_users": TS.ts_users,
    "ts_all_modes": TS.ts_all_modes,
    "ts_totalvlabeled": TS.ts_totalvlabeled,
    "series_extremes": TS.series_extremes,
}

MODE_SPECIFIC: dict[str, Report] = {
    "ntrips_mode_purpose": SH.ntrips_mode_purpose,
    "total_trip_length_mode_replaced_mode": SH.total_trip_length_mode_replaced_mode,
    "ntrips_mode_total": SH.ntrips_mode_total,
    "average_miles_replaced_mode": SH.average_miles_replaced_mode,
    "ntrips_mode_per_day": SH.ntrips_mode_per_day,
    "ntrips_mode_per_weekday": SH.ntrips_mode_per_weekday,
}

MODE_TIMESERIES: dict[str, Report] = {
    "ts_mode_share": TS.ts_mode_share,
    "ts_mode_miles": TS.ts_mode_miles,
    "ts_mode_miles_user": TS.ts_mode_miles_user,
    "ts_mode_miles_proportion": TS.ts_mode_miles_proportion,
    "ts_mode_trips_proportion": TS.ts_mode_trips_proportion,
    "ts_mode_trip_individual_variation": TS.ts_mode_trip_individual_variation,
    "ts_mode_mile_individual_variation": TS.ts_mode_mile_individual_variation,
}

ENERGY: dict[str, Report] = {
    "sketch_energy_impact_mode": VW.sketch_energy_impact_mode,
    "sketch_co2impact_mode": VW.sketch_co2impact_mode,
}

SURVEY_METRICS: dict[str, Report] = {
    "ntrips_total_survey": SH.ntrips_total_survey,
    "ntrips_under80_survey": SH.ntrips_under80_survey,
    "total_trip_length_land_survey": SH.total_trip_length_land_survey,
}

MANIFEST_SCHEMA = "metric string, period string, rows bigint"
PARALLELISM_CONF = "spark.tripscope.job.parallelism"


def published_root(spark: SparkSession, data_dir: str) -> str:
    return f"{output_root(spark)}/published/{data_key(data_dir)}"


def published_report(spark: SparkSession, data_dir: str, metric: str) -> DataFrame | None:
    """A published report as it stands now, or None if it was never published."""
    return read_published(spark, f"{published_root(spark, data_dir)}/{metric}")


def _listed(start, end) -> Column:
    """Whether ``period`` is 'all' or a month from start to end, (year, month) each or
    None.  Reports hold only months with trips, so no trip needs to be read for it."""
    text = lambda ym: F.lit("%04d-%02d" % tuple(ym))
    inside = F.lit(True)
    if start is not None:
        inside = inside & (F.col("period") >= text(start))
    if end is not None:
        inside = inside & (F.col("period") <= text(end))
    return (F.col("period") == ALL) | inside


def _parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get(PARALLELISM_CONF, "4"))


def publish_reports(spark: SparkSession, data_dir: str, reports: dict[str, Report], inp: Inputs,
                    start=None, end=None, periods: Sequence[str] | None = None, **params) -> DataFrame:
    """Compute each report over the listed periods, publish it partitioned by
    period and return the manifest (metric, period, rows).  With ``periods`` only
    those are computed and published; the tables' other periods stay untouched.

    The reports are independent, so up to ``spark.tripscope.job.parallelism``
    of them (default 4) are submitted at once; their small stages then
    overlap on the cluster instead of running one after another.
    """
    root = published_root(spark, data_dir)
    if inp.materialize:
        inp.resolved  # materialise the shared views once, before the threads start

    def one(item: tuple[str, Report]) -> DataFrame:
        metric, fn = item
        df = fn(spark, data_dir, inputs=inp, **params)
        if periods is None:
            written = spark.read.parquet(publish(df.filter(_listed(start, end)), f"{root}/{metric}", ["period"]))
        else:
            path = publish_periods(df.filter(F.col("period").isin(*periods)), f"{root}/{metric}", periods)
            written = spark.read.parquet(path).filter("is_row")
        counts = (written
                  .groupBy("period").agg(F.count("*").alias("rows"))
                  .select(F.lit(metric).alias("metric"), "period", "rows"))
        return spark.createDataFrame(counts.collect(), MANIFEST_SCHEMA)

    with ThreadPoolExecutor(max_workers=max(1, _parallelism(spark))) as pool:
        parts = list(pool.map(one, reports.items()))
    manifest = None
    for part in parts:
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest if manifest is not None else spark.createDataFrame([], MANIFEST_SCHEMA)


def _inputs(spark, data_dir, inputs, deployment=None) -> Inputs:
    return inputs or Inputs(spark, data_dir, deployment, materialize=True)


def refresh_generic_metrics(spark: SparkSession, data_dir: str, inputs: Inputs | None = None,
                            start=None, end=None) -> DataFrame:
    """Publish the label-based share, length and frequency reports, with
    coverage and diagnostics, for every month and all time."""
    return publish_reports(spark, data_dir, GENERIC, _inputs(spark, data_dir, inputs), start, end)


def refresh_sensed_metrics(spark: SparkSession, data_dir: str, inputs: Inputs | None = None,
                           start=None, end=None, beacon_only: bool = False) -> DataFrame:
    """Publish the sensed-mode reports, and the coverage before and after the
    beacon filter."""
    inp = _inputs(spark, data_dir, inputs)
    manifest = publish_reports(spark, data_dir, SENSED, inp, start, end, beacon_only=beacon_only)
    coverage = beacon_coverage(inp)
    publish(coverage, f"{published_root(spark, data_dir)}/sensed_beacon_coverage", ["period"])
    return manifest


def beacon_coverage(inp: Inputs) -> DataFrame:
    """Per period: sensed trips and users, and those with a beacon summary."""
    rows = inp.trip_facts.select("year", "month", "user_id", F.col("has_beacon").alias("_b"))
    return (explode_periods(rows).groupBy("period")
            .agg(F.count("*").alias("trips_before"), F.count_distinct("user_id").alias("users_before"),
                 F.count_if("_b").alias("trips_after"),
                 F.count_distinct(F.when(F.col("_b"), F.col("user_id"))).alias("users_after")))


def sensed_beacon_coverage(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Per period: participant trips and users, and those with a beacon summary."""
    return beacon_coverage(inputs or Inputs(spark, data_dir))


def refresh_timeseries_metrics(spark: SparkSession, data_dir: str, inputs: Inputs | None = None,
                               start=None, end=None) -> DataFrame:
    """Publish the daily trend series of labeled trips."""
    return publish_reports(spark, data_dir, TIMESERIES, _inputs(spark, data_dir, inputs), start, end)


def refresh_mode_specific_metrics(spark: SparkSession, data_dir: str, inputs: Inputs | None = None,
                                  start=None, end=None, studied_mode: str = "e-bike") -> DataFrame:
    """Publish the studied-mode share, length and frequency reports."""
    return publish_reports(spark, data_dir, MODE_SPECIFIC, _inputs(spark, data_dir, inputs), start, end,
                           studied_mode=studied_mode)


def refresh_mode_specific_timeseries(spark: SparkSession, data_dir: str, inputs: Inputs | None = None,
                                     start=None, end=None, studied_mode: str = "e-bike") -> DataFrame:
    """Publish the studied-mode daily series."""
    return publish_reports(spark, data_dir, MODE_TIMESERIES, _inputs(spark, data_dir, inputs), start, end,
                           studied_mode=studied_mode)


def refresh_energy_impact(spark: SparkSession, data_dir: str, inputs: Inputs | None = None,
                          start=None, end=None, studied_mode: str = "e-bike") -> DataFrame:
    """Publish both impact reports; the manifest also counts the period's
    labeled trips with a missing actual or replaced footprint."""
    inp = _inputs(spark, data_dir, inputs)
    manifest = publish_reports(spark, data_dir, ENERGY, inp, start, end, studied_mode=studied_mode)
    fp = inp.footprints
    missing = F.col("actual_kwh").isNull() | F.col("replaced_kwh").isNull()
    unmatched = (explode_periods(fp.select("year", "month", missing.alias("_m")))
                 .groupBy("period").agg(F.count_if("_m").alias("unmatched_trips")))
    return (manifest.join(unmatched, "period", "left")
            .select("metric", "period", "rows",
                    F.coalesce("unmatched_trips", F.lit(0)).cast("bigint").alias("unmatched_trips")))


def refresh_survey_metrics(spark: SparkSession, data_dir: str, inputs: Inputs | None = None,
                           start=None, end=None, beacon_only: bool = False) -> DataFrame:
    """Publish the sensed share reports of survey-labelled deployments."""
    return publish_reports(spark, data_dir, SURVEY_METRICS, _inputs(spark, data_dir, inputs), start, end,
                           beacon_only=beacon_only)


def refresh_survey_responses(spark: SparkSession, data_dir: str, inputs: Inputs | None = None,
                             start=None, end=None) -> DataFrame:
    """Publish the flattened answers and, per survey and period, the answer
    distributions; count responses that are not valid survey JSON."""
    inp = _inputs(spark, data_dir, inputs)
    root = published_root(spark, data_dir)
    forms = inp.tables.survey_forms
    rows = inp.joined_rows
    # read four times below
    responses = SV.survey_responses_raw(inp.tables.trips, dedup=not inp.loaded_trips, users=inp.users).checkpoint()
    answers = SV.survey_answers(rows, forms, responses).withColumn("period", F.format_string("%04d-%02d", "year", "month"))
    with_survey = (rows.filter(map_value("user_input", "trip_user_input").isNotNull())
                   .select("trip_id").distinct())
    skipped = (with_survey.join(responses.select("trip_id"), "trip_id", "left_anti")
               .agg(F.count("*").alias("skipped_invalid")))
    answers = spark.read.parquet(publish(answers, f"{root}/survey_answers", ["period"])).drop("period")
    publish(skipped, f"{root}/survey_skipped_responses", [])
    dist = SV.answer_distribution(answers, responses, SV.survey_questions(forms), SV.survey_options(forms))
    dist = dist.filter(_listed(start, end))
    written = spark.read.parquet(publish(dist, f"{root}/survey_responses", ["survey_name", "period"]))
    return (written.groupBy("survey_name", "period")
            .agg(F.count("*").alias("rows"), F.max("responses").alias("responses")))


def _labels_by_survey(inp: Inputs) -> bool:
    """Whether the deployment labels trips through a survey."""
    return inp.tables.trips.filter(map_value("user_input", "trip_user_input").isNotNull()).limit(1).count() > 0


COMPLETE = "complete"


def _open_run(spark: SparkSession, root: str) -> str:
    """The folder of the last run under ``root`` if it has not completed, else a new one."""
    runs = [d for d in list_dirs(spark, root) if d.startswith("run-")]
    last = f"{root}/{runs[-1]}" if runs else None
    if last and VersionedTable(spark, f"{last}/{COMPLETE}").current_path() is None:
        return last
    return f"{root}/run-{len(runs) + 1:06d}"


def daily_refresh(spark: SparkSession, data_dir: str, deployment: Deployment | None = None,
                  survey_labels: bool | None = None, start=None, end=None,
                  run_day: str | None = None) -> DataFrame:
    """The scheduled run: every refresh job for every month and all time.

    Survey jobs run only for survey-labelled deployments (detected from the
    trips unless ``survey_labels`` is given) and studied-mode jobs only for
    programs.  Each finished job's manifest is stored with the run, so a rerun on the
    same day and with the same settings completes a run that stopped.  After a
    complete run, or with other settings, everything is computed anew.
    """
    dep = deployment or Deployment()
    inp = Inputs(spark, data_dir, dep, materialize=True)
    if survey_labels is None:
        survey_labels = dep.survey_labels
    if survey_labels is None:
        survey_labels = _labels_by_survey(inp)
    jobs: dict[str, Callable[..., DataFrame]] = {
        "refresh_generic_metrics": refresh_generic_metrics,
        "refresh_sensed_metrics": lambda *a, **k: refresh_sensed_metrics(*a, beacon_only=dep.beacon_only, **k),
        "refresh_timeseries_metrics": refresh_timeseries_metrics,
    }
    if dep.is_program:
        jobs["refresh_mode_specific_metrics"] = lambda *a, **k: refresh_mode_specific_metrics(
            *a, studied_mode=dep.studied_mode, **k)
        jobs["refresh_mode_specific_timeseries"] = lambda *a, **k: refresh_mode_specific_timeseries(
            *a, studied_mode=dep.studied_mode, **k)
        jobs["refresh_energy_impact"] = lambda *a, **k: refresh_energy_impact(
            *a, studied_mode=dep.studied_mode, **k)
    if survey_labels:
        jobs["refresh_survey_metrics"] = lambda *a, **k: refresh_survey_metrics(
            *a, beacon_only=dep.beacon_only, **k)
        jobs["refresh_survey_responses"] = refresh_survey_responses
    day = run_day or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")
    settings = data_key(repr((dep, survey_labels, start, end)))
    progress = _open_run(spark, f"{published_root(spark, data_dir)}/_runs/{day}/{settings}")
    out = None
    for job, fn in jobs.items():
        done = VersionedTable(spark, f"{progress}/{job}")
        if done.current_path() is None:
            manifest = fn(spark, data_dir, inputs=inp, start=start, end=end)
            if job == "refresh_survey_responses":
                manifest = manifest.select(F.col("survey_name").alias("metric"), "period", "rows")
            done.write(manifest.select("metric", "period", "rows"))
        else:
            log.info("%s already finished for %s", job, day)
        part = done.read().select(F.lit(job).alias("job"), "metric", "period", "rows")
        out = part if out is None else out.unionByName(part)
    VersionedTable(spark, f"{progress}/{COMPLETE}").write(spark.range(1))
    return out


def program_participation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the participation reports, write each as its own table, and
    return (part, rows)."""
    inp = Inputs(spark, data_dir, materialize=True)
    parts: dict[str, DataFrame] = {
        "labeling_rate_by_program": PP.labeling_rate_by_program(spark, data_dir, inputs=inp),
        "labeling_rate_by_user": PP.labeling_rate_by_user(spark, data_dir, inputs=inp),
        "labeling_rate_spread": PP.labeling_rate_spread(spark, data_dir, inputs=inp),
        "label_availability": PP.label_availability(spark, data_dir, inputs=inp),
        "os_versions": PP.os_versions(spark, data_dir, inputs=inp),
        "entry_survey_users": PP.entry_survey_users(spark, data_dir, inputs=inp),
        "activity_span": PP.activity_span(spark, data_dir, inputs=inp),
        "sample_trips": PP.sample_trips(spark, data_dir, inputs=inp),
    }
    root = f"{published_root(spark, data_dir)}/participation"
    out = None
    for part, df in parts.items():
        n = spark.read.parquet(publish(df, f"{root}/{part}", [])).agg(F.count("*").alias("rows")).select(
            F.lit(part).alias("part"), "rows")
        out = n if out is None else out.unionByName(n)
    return out


def individual_variation_report(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike") -> DataFrame:
    """Write the per-user adoption table and return summary statistics over
    users of the labeling and studied-mode percents."""
    adoption = PP.user_mode_adoption(spark, data_dir, studied_mode)
    path = publish(adoption, f"{published_root(spark, data_dir)}/user_mode_adoption", [])
    return PP.individual_variation_summary(spark.read.parquet(path))
