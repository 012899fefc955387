"""Restart and rerun behaviour of the jobs (scratch folders per test)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of, same_rows
from tripscope.plans import changes, jobs, maintenance, participation, shares, surveys, timeseries, travellers
from tripscope.plans.context import Inputs
from tripscope.sources import loaders, store
from tripscope.sources.store import list_dirs
from tripscope.sources.tables import SCHEMAS


def _scratch_session(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.tripscope.output.dir", scratch + "/out")
    return scratch


def test_summary_store_second_run_changes_nothing(spark, sf0001):
    _scratch_session(spark)
    first = maintenance.precompute_daily_summaries(spark, sf0001, 2024, 3).first()
    assert first.inserted + first.modified + first.skipped > 0
    second = maintenance.precompute_daily_summaries(spark, sf0001, 2024, 3).first()
    assert (second.inserted, second.modified) == (0, 0)
    assert second.skipped == first.inserted + first.modified + first.skipped


def test_a_summary_needs_its_year_and_month(spark, sf0001):
    for given in ({}, {"year": 2024}, {"month": 3}):
        with pytest.raises(TypeError):
            maintenance.daily_summaries(spark, sf0001, **given)
    with pytest.raises(ValueError):
        maintenance.daily_summaries(spark, sf0001, 2024, None)
    year, month = maintenance.latest_month(spark, sf0001)
    latest = maintenance.summaries_of_latest_month(spark, sf0001).select(F.year("date"), F.month("date")).distinct()
    assert [tuple(r) for r in latest.collect()] == [(year, month)]


def test_reports_on_loaded_trips_give_the_same_without_dropping_repeats(spark, sf0001):
    _scratch_session(spark)
    with pytest.raises(ValueError):
        Inputs(spark, sf0001, loaded_trips=True)
    loaders.load_trips(spark, sf0001)
    inputs = Inputs(spark, sf0001, loaded_trips=True)
    for report in (shares.ntrips_total, timeseries.ts_all_modes, participation.view_coverage, surveys.survey_responses,
                   travellers.labeling_delay):
        found, want = report(spark, sf0001, inputs=inputs), report(spark, sf0001)
        assert same_rows(rows_of(found.toPandas(), want.columns), rows_of(want.toPandas(), want.columns)) is None, report.__name__
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    shuffled_by_trip = "hashpartitioning(trip_id"
    assert shuffled_by_trip in plan(Inputs(spark, sf0001).labeled) and shuffled_by_trip not in plan(inputs.labeled)


def test_refresh_rerun_gives_same_tables(spark, sf0001):
    _scratch_session(spark)
    a = sorted(tuple(r) for r in jobs.refresh_generic_metrics(spark, sf0001).collect())
    b = sorted(tuple(r) for r in jobs.refresh_generic_metrics(spark, sf0001).collect())
    assert a == b and len(a) > 0


def test_daily_refresh_completes_a_stopped_run_and_else_starts_anew(spark, monkeypatch):
    from tripscope.config import Deployment
    _scratch_session(spark)
    ran, broken = [], set()

    def stand_in(name):
        def job(spark, data_dir, inputs=None, start=None, end=None, **params):
            if name in broken:
                raise RuntimeError("stopped")
            ran.append((name, params.get("studied_mode")))
            return spark.createDataFrame([(name, "all", len(ran))], "metric string, period string, rows bigint")
        return job

    names = ["refresh_generic_metrics", "refresh_sensed_metrics", "refresh_timeseries_metrics",
             "refresh_mode_specific_metrics", "refresh_mode_specific_timeseries", "refresh_energy_impact"]
    for name in names:
        monkeypatch.setattr(jobs, name, stand_in(name))
    run = lambda mode="e-bike": jobs.daily_refresh(
        spark, "/nowhere", Deployment(is_program=True, survey_labels=False, studied_mode=mode), run_day="2030-01-01")
    broken.add(names[2])
    with pytest.raises(RuntimeError):
        run()
    broken.clear()
    run()
    assert [n for n, _ in ran] == names  # the first two jobs were not repeated
    run()
    assert len(ran) == 2 * len(names)  # a second run of the day recomputes
    run("pilot")
    assert len(ran) == 3 * len(names) and ran[-1][1] == "pilot"


def test_published_reports_do_not_read_the_trips_for_their_periods(spark, sf0001):
    _scratch_session(spark)
    all_months = jobs.refresh_sensed_metrics(spark, sf0001)
    some = jobs.refresh_sensed_metrics(spark, sf0001, start=(2024, 2), end=(2024, 3))
    assert {r.period for r in some.collect()} == {"all", "2024-02", "2024-03"}
    assert {r.period for r in all_months.collect()} > {"all", "2024-02", "2024-03"}
    condition = spark.range(0).selectExpr("'' AS period").filter(jobs._listed((2024, 2), None))
    assert "trips" not in condition._jdf.queryExecution().toString()


def test_a_reset_stops_at_unexplained_edits(spark, sf0001):
    _scratch_session(spark)
    with pytest.raises(maintenance.LateInputViolation):
        maintenance.reset_snapshot_to_ts(spark, sf0001)


def _report_rows(spark, data_dir, name):
    rows = jobs.published_report(spark, data_dir, name).toPandas()
    return rows_of(rows, sorted(rows.columns))


def test_changed_months_are_refreshed_as_by_a_full_run(spark, sf0001):
    scratch = _scratch_session(spark)
    data = os.path.join(scratch, "data")
    for name in ("participants", "label_options", "manual_inputs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    trips = spark.read.schema(SCHEMAS["trips"]).parquet(f"{sf0001}/trips.parquet")
    since = 1733011200.0
    trips.filter(F.col("write_ts") <= since).write.parquet(f"{data}/trips.parquet")
    changes.refresh_changed_months(spark, data, since + 1e9)  # nothing is newer, but the first run computes all
    reports = [*jobs.GENERIC, *jobs.SENSED, "sensed_beacon_coverage"]
    root = jobs.published_root(spark, data)
    trips.filter(F.col("write_ts") > since).write.mode("append").parquet(f"{data}/trips.parquet")
    touched = {r.period for r in changes.refresh_changed_months(spark, data, since).collect()}
    assert {"2024-12", "all"} <= touched < {r.period for r in jobs.published_report(spark, data, "ntrips_total").collect()}
    for name in reports:
        assert {d.split("=")[1] for d in list_dirs(spark, f"{root}/{name}/p000002")} == touched
    partial = {name: _report_rows(spark, data, name) for name in reports}
    jobs.refresh_generic_metrics(spark, data)
    jobs.refresh_sensed_metrics(spark, data)
    for name in reports:
        assert same_rows(partial[name], _report_rows(spark, data, name)) is None, name
    assert changes.refresh_changed_months(spark, data, since + 1e9).count() == 0


def test_a_period_that_became_empty_hides_its_older_rows(spark):
    scratch = _scratch_session(spark)
    rows = spark.createDataFrame([("2024-01", 1), ("2024-02", 2), ("all", 3)], "period string, n int")
    store.publish(rows, f"{scratch}/t", ["period"])
    store.publish_periods(rows.filter("period = 'all'").withColumn("n", F.lit(9)), f"{scratch}/t", ["2024-01", "all"])
    assert sorted((r.period, r.n) for r in store.read_published(spark, f"{scratch}/t").collect()) == [("2024-02", 2), ("all", 9)]
    store.publish(rows, f"{scratch}/t", ["period"])
    assert store.read_published(spark, f"{scratch}/t").count() == 3
