"""Reports on travellers, modes and the dashboard, against SQL or against each other."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import compare
from tripscope.operators import quantiles
from tripscope.operators.maintenance import restore_labels
from tripscope.operators.quantiles import exact_quantiles
from tripscope.plans import dashboard, maintenance, modes, shares, timeseries, travellers
from tripscope.plans import expected_sql as R
from tripscope.plans.context import Inputs
from tripscope.sources.store import VersionedTable
from tripscope.sources.tables import Tables

CASES = [
    (travellers.trips_per_user_distribution, R.TRIPS_PER_USER_DISTRIBUTION_SQL),
    (travellers.participant_retention, R.PARTICIPANT_RETENTION_SQL),
    (travellers.labeling_delay, R.LABELING_DELAY_SQL),
    (travellers.silent_participants, R.SILENT_PARTICIPANTS_SQL),
    (modes.replaced_mode_transitions, R.REPLACED_MODE_TRANSITIONS_SQL),
    (modes.sensed_by_reported_mode, R.SENSED_BY_REPORTED_MODE_SQL),
    (modes.prediction_thresholds, R.PREDICTION_THRESHOLDS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert compare(fn(spark, sf001), sql, sf001) is None


def test_quantiles_of_groups_larger_than_the_sketch(spark):
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("period"),
        F.when(F.col("id") % 5 == 0, 7.0).otherwise(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 7.0).alias("x"))
    got = {(r.period, r.q): r["quantile"] for r in exact_quantiles(rows, [0.0, 0.1, 0.5, 0.999, 1.0]).collect()}
    values = rows.toPandas().groupby("period")["x"]
    for (period, q), value in got.items():
        assert value == pytest.approx(values.get_group(period).quantile(q), rel=1e-12)


def test_demographic_groups_hold_everyone_once_per_attribute(spark, sf001):
    rows = travellers.travel_by_demographics(spark, sf001).groupBy("attribute").agg(
        F.sum("users").alias("users"), F.sum("trips").alias("trips")).collect()
    assert {r.attribute for r in rows} == set(travellers.ATTRIBUTES)
    assert len({(r.users, r.trips) for r in rows}) == 1


def test_subsets_rest_on_the_trips_of_their_charts(spark, sf001):
    found = modes.subset_coverage(spark, sf001)
    periods = found.select("period").distinct().count()
    assert found.count() == 10 * periods
    drawn = shares.ntrips_under80(spark, sf001).filter("not folded").groupBy("period", "view") \
        .agg(F.sum("value").alias("drawn"))
    assert found.filter("subset = 'under80'").join(drawn, ["period", "view"], "left") \
        .filter("trips != coalesce(drawn, 0)").count() == 0


def test_mode_groups_share_what_their_modes_share(spark, sf001):
    groups = modes.ts_mode_groups(spark, sf001).groupBy("period", "date").agg(F.sum("share").alias("a"))
    single = timeseries.ts_all_modes(spark, sf001).groupBy("period", "date").agg(F.sum("share").alias("b"))
    joined = groups.join(single, ["period", "date"], "full")
    assert joined.filter("a is null or b is null or abs(a - b) > 1e-9").count() == 0


def test_segments_are_numbered_and_leftovers_come_last(spark):
    label_options = spark.createDataFrame([("MODE", 0, "car", None, None, "Car"), ("MODE", 1, "bus", None, None, "Bus")],
                                          "kind string, ordinal int, value string, base_mode string, baseMode string, display string")
    rows = [("c", "all", "labeled", False, "bus", 60.0, 60.0), ("c", "all", "labeled", False, "car", 38.5, 38.5),
            ("c", "all", "labeled", False, "other", 1.5, 1.5), ("c", "all", "labeled", True, "bus", 60.0, 60.0),
            ("c", "all", "labeled", True, "car", 38.5, 38.5), ("c", "all", "labeled", True, "other", 1.5, 1.5)]
    charts = spark.createDataFrame(rows, "chart string, period string, view string, folded boolean, label string, "
                                         "value double, percent double")
    got = dashboard.ordered_segments(charts, label_options).orderBy("position").collect()
    assert [(r.position, r.text) for r in got] == [(1, "Bus"), (2, "Car"), (3, "Other")]


def test_a_year_is_the_sum_of_its_months(spark, sf001):
    year = dashboard.report_on_request(spark, sf001, 2024).filter("report = 'ntrips_purpose' and not folded")
    months = shares.ntrips_purpose(spark, sf001).filter("period like '2024-%' and not folded") \
        .groupBy("view", "label").agg(F.sum("value").alias("n"))
    assert year.join(months, ["view", "label"], "full").filter("value is null or n is null or value != n").count() == 0
    with pytest.raises(ValueError):
        Inputs(spark, sf001, month=3)


def test_metric_reports_measure_in_kilometres_and_kilograms(spark, sf001):
    metric = dashboard.refresh_metric_unit_reports(spark, sf001)
    assert {(r.report, r.unit) for r in metric.select("report", "unit").distinct().collect() if r.unit == "kg"} == {
        ("ts_emissions_user", "kg"), ("sketch_co2impact_mode", "kg")}
    miles = shares.total_trip_length(spark, sf001).filter("not folded").select("period", "view", "label", F.col("value").alias("mi"))
    lengths = metric.filter("report = 'total_trip_length'").join(miles, ["period", "view", "label"], "full")
    assert lengths.filter("value is null or mi is null or abs(value * 0.62 - mi) > 1e-6 * (1 + mi)").count() == 0


def test_restored_labels_match_sql_and_stay_when_restored_again(spark, sf001):
    rows = maintenance.restore_labels_as_of(spark, sf001)
    key = F.explode(F.array(F.lit("mode_confirm"), F.lit("purpose_confirm"), F.lit("replaced_mode")))
    by_key = rows.withColumn("key", key).select("trip_id", "key", F.try_element_at("user_input", "key").alias("label"),
                                                F.array_contains("changed_keys", F.col("key")).alias("changed"))
    assert compare(by_key, R.RESTORE_LABELS_AS_OF_SQL, sf001) is None
    restored = VersionedTable.for_input(spark, "restored_trips", sf001).read().drop("changed_keys")
    again = restore_labels(restored, Tables(spark, sf001).manual_inputs, 1727740800.0)
    assert again.filter("size(changed_keys) > 0").count() == 0


def test_no_more_values_are_ranked_than_the_limit(spark, monkeypatch):
    draw = random.Random(7)
    values = {"a": [draw.choice([draw.random(), 0.5, 3.0]) for _ in range(9000)], "b": [1.0] * 300, "c": [draw.random() for _ in range(700)]}
    rows = spark.createDataFrame([(k, x) for k, xs in values.items() for x in xs], "period string, x double")
    monkeypatch.setattr(quantiles, "MOST_RANKED", 6)
    monkeypatch.setattr(quantiles, "CELLS", 10)
    sizes, narrowed = [], quantiles._narrowed
    monkeypatch.setattr(quantiles, "_narrowed", lambda df, keys: sizes.append(df.count()) or narrowed(df, keys))
    qs = [0.0, 0.31, 0.5, 0.8, 1.0]
    got = {(r.period, r.q): r["quantile"] for r in quantiles.exact_quantiles(rows, qs).collect()}
    assert got == pytest.approx({(k, q): float(np.quantile(xs, q)) for k, xs in values.items() for q in qs})
    assert len(sizes) >= 3 and sizes == sorted(sizes, reverse=True)  # several rounds, each over fewer values
