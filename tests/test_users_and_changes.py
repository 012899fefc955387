"""Intervals, stored day records and missed labels on rows that the tests build."""

import random
from itertools import product

import numpy as np
import pytest

from tests import builders as B
from tripscope.operators import intervals, maintenance
from tripscope.operators.participation import users_by_rate
from tripscope.plans.maintenance import recover_missed_labels
from tripscope.sources.tables import SCHEMAS


def _interval(spark, groups):
    rows = spark.createDataFrame([(g, float(x)) for g, xs in groups.items() for x in xs], "g string, x double")
    return {r.g: r for r in intervals.resampled_interval(rows, ["g"], "x").collect()}


def test_the_interval_of_few_values_lies_between_quantiles_of_all_draws(spark):
    draw = random.Random(3)
    groups = {f"{n}-{k}": [draw.choice([0.0, 10.0, 33.3, draw.random() * 100]) for _ in range(n)] for n in range(1, 7) for k in range(4)}
    for g, r in _interval(spark, groups).items():
        means = [sum(d) / len(d) for d in product(groups[g], repeat=len(groups[g]))]
        at = lambda q: float(np.quantile(means, q, method="inverted_cdf"))
        assert r["mean"] == pytest.approx(np.mean(groups[g])) and r.users == len(groups[g])
        assert at(0.01) - 1e-9 <= r.ci_low <= at(0.04) + 1e-9 and at(0.96) - 1e-9 <= r.ci_high <= at(0.99) + 1e-9


def test_intervals_hold_the_true_mean_in_about_95_of_100_cases(spark):
    draw = np.random.default_rng(5)
    groups = {str(i): draw.exponential(20, 60 if i else 5000) for i in range(300)}
    found = _interval(spark, groups)
    assert 0.88 <= np.mean([r.ci_low <= 20 <= r.ci_high for r in found.values()]) <= 0.98
    half = 1.96 * groups["0"].std() / 5000 ** 0.5  # a large group is resampled from bins
    assert found["0"].ci_high - found["0"].ci_low == pytest.approx(2 * half, rel=0.08)


def test_equal_values_have_no_spread_and_nulls_do_not_count(spark):
    rows = spark.createDataFrame([("a", 66.7), ("a", 66.7), ("a", 66.7), ("a", None), ("b", None)], "g string, x double")
    (r,) = intervals.resampled_interval(rows, ["g"], "x").collect()
    assert (r.g, r.users, r.ci_low, r.ci_high) == ("a", 3, 66.7, 66.7) and r["mean"] == pytest.approx(66.7)


def test_positions_have_no_gaps(spark):
    draw = random.Random(1)
    users = [(f"{draw.randrange(16 ** 4):04x}-{i}", draw.choice([100.0, 50.0, 0.04, 0.1, draw.random() * 100, None])) for i in range(600)]
    found = users_by_rate(spark.createDataFrame(users, "user_id string, label_pct double")).orderBy("position").collect()
    want = sorted((p, u) for u, p in users if p is not None)
    assert [(r.position, r.label_pct, r.user_id) for r in found] == [(i, *w) for i, w in enumerate(want, 1)]


def _edit(i, user, start, write, label="walk", key="manual/mode_confirm"):
    return (i, user, key, float(write), float(start), start + 1.0, "", label)


def test_an_edit_inside_a_trip_belongs_to_the_one_that_started_last(spark):
    draw = random.Random(2)
    trips = [{"trip_id": f"t{i}", "user_id": draw.choice("ab"), "start_ts": (s := draw.randrange(100_000) * 1.0),
              "end_ts": s + draw.choice([0, 1, 64, 65, 128, 4096, 50_000, 3e7])} for i in range(300)]
    edits = [_edit(f"e{i}", draw.choice("abc"), draw.randrange(-10, 200_000), i) for i in range(400)]
    found = maintenance.trips_around(B.table(spark, "manual_inputs", edits), B.trips(spark, trips)).collect()
    want = {}
    for i, user, _, _, start, *_ in edits:
        around = [(t["start_ts"], t["trip_id"]) for t in trips if t["user_id"] == user and t["start_ts"] < start < t["end_ts"]]
        if around:
            want[i] = max(around)[1]
    assert {r.input_id: r.trip_id for r in found} == want and len(found) == len(want)


def test_labels_are_recovered_once(spark, tmp_path):
    spark.conf.set("spark.tripscope.output.dir", str(tmp_path / "out"))
    trips = [{"trip_id": "a", "start_ts": 0.0, "end_ts": 100.0, "user_input": {"mode_confirm": None, "purpose_confirm": "home"}},
             {"trip_id": "b", "start_ts": 50.0, "end_ts": 60.0, "user_input": None}, {"trip_id": "c", "start_ts": 200.0, "end_ts": 300.0}]
    edits = [_edit("1", "u1", 10, 1, "bus"), _edit("2", "u1", 11, 2, "car"), _edit("3", "u1", 12, 3, "work", "manual/purpose_confirm"),
             _edit("4", "u1", 55, 1), _edit("5", "u1", 200, 1), _edit("6", "u1", 150, 1), _edit("4", "u1", 55, 1)]
    B.trips(spark, trips).write.parquet(f"{tmp_path}/trips.parquet")
    B.table(spark, "manual_inputs", edits).write.parquet(f"{tmp_path}/manual_inputs.parquet")
    found = {r.trip_id: (r.added, r.user_input) for r in recover_missed_labels(spark, str(tmp_path)).collect()}
    assert found == {"a": ({"mode_confirm": "car"}, {"mode_confirm": "car", "purpose_confirm": "home"}),
                     "b": ({"mode_confirm": "walk"}, {"mode_confirm": "walk"})}
    root = next((tmp_path / "out" / "stores").iterdir())
    written = spark.read.schema(SCHEMAS["trips"]).parquet(f"{root}/recovered_trips/v000001")
    assert written.count() == 3
    assert [r.input_id for r in spark.read.parquet(f"{root}/edits_without_trip/v000001").collect()] == ["6"]
    assert maintenance.missed_labels(written, B.table(spark, "manual_inputs", edits))[0].count() == 0
