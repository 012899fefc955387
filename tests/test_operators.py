"""Hand-computed cases for the operators (inputs are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import builders as B
from tripscope.functions.scalars import canonical_uuid, round_even, to_miles
from tripscope.operators import footprint as FP
from tripscope.operators import maintenance as MT
from tripscope.operators import participants as P
from tripscope.operators import quantiles as Q
from tripscope.operators import shares as S
from tripscope.operators import timeseries as T
from tripscope.operators import views as V
from tripscope.operators.periods import month_list, period_sums


@pytest.mark.parametrize("start,end,expected", [
    ((2020, 5), (2020, 5), 1), ((2020, 5), (2020, 10), 6), ((2020, 7), (2021, 5), 11), ((2020, 7), (2021, 9), 15)])
def test_month_list(spark, start, end, expected):
    months = [tuple(r) for r in month_list(spark, start, end).collect()]
    assert len(months) == expected
    assert months[0] == start and months[-1] == end


def test_month_list_rejects_reversed_range(spark):
    with pytest.raises(ValueError):
        month_list(spark, (2021, 1), (2020, 12))


def test_testers_are_found_by_literal_substring(spark):
    parts = B.participants(spark, [("a", "a_test_1"), ("b", "contest1"), ("c", "x_Test_2"), ("d", "plain")])
    kept = {r.user_id: r.program for r in P.registered_participants(parts).collect()}
    assert kept == {"b": "contest1", "c": "x", "d": "plain"}
    assert P.registered_participants(parts, include_testers=True).count() == 4


def test_empty_participants_give_empty_trips(spark):
    t = B.trips(spark, [{}])
    empty = B.table(spark, "participants", [])
    assert P.participant_trip_rows(t, empty).count() == 0


def test_repeated_trip_rows_count_once(spark):
    t = B.trips(spark, [{"trip_id": "x"}, {"trip_id": "x"}, {"trip_id": "y", "user_id": "nobody"}])
    rows = P.participant_trip_rows(t, B.participants(spark)).collect()
    assert [r.trip_id for r in rows] == ["x"]


def _inferred(spark, rows):
    t = P.participant_trip_rows(B.trips(spark, rows), B.participants(spark))
    return {r.trip_id: r for r in V.inferred_rows(t, B.label_options(spark)).collect()}


def test_prediction_at_threshold_is_dropped_and_ties_go_first(spark):
    def pred(m, p):
        return {"labels": {"mode_confirm": m}, "p": p}

    got = _inferred(spark, [
        {"trip_id": "eq", "inferred_labels": [pred("bus", 0.5)], "confidence_threshold": 0.5},
        {"trip_id": "tie", "inferred_labels": [pred("bus", 0.6), pred("walk", 0.6)]},
        {"trip_id": "unsure", "inferred_labels": [pred("uncertain", 0.9)]},
        {"trip_id": "nullp", "inferred_labels": None},
        {"trip_id": "purpose_only", "user_input": {"purpose_confirm": "work"},
         "inferred_labels": [pred("bus", 0.9)]},
    ])
    assert set(got) == {"tie", "purpose_only"}
    assert got["tie"].mode_confirm == "bus" and got["tie"].source == "prediction" and got["tie"].base_mode is None
    assert got["purpose_only"].mode_confirm is None and got["purpose_only"].mode_confirm_w_other == "other"
    assert got["purpose_only"].source == "user"


def test_cleaning_of_pilot_and_same_mode(spark):
    def ui(m, r):
        return {k: v for k, v in (("mode_confirm", m), ("replaced_mode", r)) if v}

    t = P.participant_trip_rows(B.trips(spark, [
        {"trip_id": "a", "user_input": ui("pilot_ebike", "same_mode")},
        {"trip_id": "b", "user_input": ui("bus", "same_mode")},
        {"trip_id": "c", "user_input": ui("pilot_ebike", None)},
        {"trip_id": "d", "user_input": ui("pilot_ebike", "pilot_ebike")},
    ]), B.participants(spark))
    got = {r.trip_id: r for r in V.labeled_rows(t, B.label_options(spark)).collect()}
    assert set(got) == {"b", "c"}
    assert got["b"].replaced_mode == "bus" and got["b"].replaced_mode_w_other == "bus"
    assert got["c"].mode_confirm_w_other == "other" and got["c"].base_mode == "UNKNOWN"


def test_bucketing_is_exact(spark):
    t = P.participant_trip_rows(B.trips(spark, [
        {"trip_id": "a", "user_input": {"mode_confirm": "Walk"}},
        {"trip_id": "b", "user_input": {"mode_confirm": "walk "}},
        {"trip_id": "c", "user_input": {"mode_confirm": "walk", "purpose_confirm": "work"}},
    ]), B.participants(spark))
    got = {r.trip_id: r for r in V.labeled_rows(t, B.label_options(spark)).collect()}
    assert got["a"].mode_confirm_w_other == "other" and got["b"].mode_confirm_w_other == "other"
    assert got["c"].mode_confirm_w_other == "walk" and got["c"].base_mode == "WALKING"
    assert got["c"].purpose_confirm_w_other == "work"


def test_sensed_mode(spark):
    def d(*pairs):
        return [{"mode": m, "metres": x} for m, x in pairs]

    t = P.participant_trip_rows(B.trips(spark, [
        {"trip_id": "null", "sensed_distances": None},
        {"trip_id": "empty", "sensed_distances": []},
        {"trip_id": "tie", "sensed_distances": d(("ON_FOOT", 9.0), ("IN_VEHICLE", 9.0))},
        {"trip_id": "train", "sensed_distances": d(("TRAIN", 5.0))},
    ]), B.participants(spark))
    got = {r.trip_id: r.primary_mode for r in V.sensed_rows(t).collect()}
    assert got == {"null": "INVALID", "empty": "INVALID", "tie": "WALKING", "train": "OTHER"}


def test_units_and_rounding(spark):
    r = spark.range(1).select(to_miles(F.lit(1000.0)).alias("mi"), round_even(F.lit(0.25), 1).alias("r"),
                              round_even(F.lit(0.35), 1).alias("r2"), round_even(F.lit(2.5), 0).alias("r3")).first()
    assert r.mi == pytest.approx(0.62)
    assert r.r == 0.2 and r.r2 == 0.4 and r.r3 == 2.0  # as numpy.round: 0.35 * 10 is 3.5 in floating point


def test_canonical_uuid(spark):
    cases = [("D9D15A7E-17D3-4DE3-B05D-12906EF73387", "d9d15a7e-17d3-4de3-b05d-12906ef73387"),
             ("{38e135927f274f76b4d0d31803cd1d38}", "38e13592-7f27-4f76-b4d0-d31803cd1d38"),
             ("urn:uuid:38e135927f274f76b4d0d31803cd1d38", "38e13592-7f27-4f76-b4d0-d31803cd1d38"),
             (" 38e135927f274f76b4d0d31803cd1d38", None), ("38e13592", None), ("", None), (None, None)]
    df = spark.createDataFrame([(a,) for a, _ in cases], "ref string")
    got = [r[0] for r in df.select(canonical_uuid("ref")).collect()]
    assert got == [b for _, b in cases]


def test_impact_in_pounds(spark):
    lab = spark.createDataFrame([("t", "u", "e-bike", "car", 1000.0)],
                                "trip_id string, user_id string, mode_confirm string, replaced_mode string, "
                                "distance double")
    factors = B.table(spark, "intensities", [("e-bike", 0.0, 1.0), ("car", 0.0, 3.0)])
    r = FP.trip_footprints(lab, factors).first()
    assert r.co2_impact_lb == pytest.approx(4.409)
    assert r.replaced_co2_lb - r.actual_co2_lb == pytest.approx(2.0 * 2.20462)


def test_all_missing_impacts(spark):
    fp = spark.createDataFrame([(2024, 1, "bus", None), (2024, 1, "bus", None), (2024, 1, "car", 1.5)],
                               "year int, month int, replaced_mode_w_other string, energy_impact double")
    got = {(r.period, r.label): r for r in FP.impact_by_replaced_mode(fp, "energy_impact").collect()}
    bus = got[("2024-01", "bus")]
    assert bus.total == 0.0 and bus.mean is None and bus.saving is False
    assert got[("all", "car")].net_total == 1.5


def test_mean_length_keeps_exactly_three(spark):
    from tripscope.plans.shares import mean_length
    rows = [(2024, 1, "a", 1.0, 1.0)] * 2 + [(2024, 1, "b", 1.0, 1.0)] * 3
    df = spark.createDataFrame(rows, "year int, month int, label string, distance double, miles double")
    got = {(r.period, r.label) for r in mean_length(df, "label").collect()}
    assert got == {("2024-01", "b"), ("all", "b")}


def test_quantile_and_cutoff(spark):
    df = spark.createDataFrame([(2024, 1, float(x)) for x in (1, 2, 3, 10)] + [(2024, 2, None)],
                               "year int, month int, distance double")
    q = {r.period: r for r in Q.exact_quantile(Q.period_values(df), 0.8).collect()}
    assert q["2024-01"].quantile_m == pytest.approx(5.8) and q["2024-01"].trips == 4
    assert q["2024-02"].quantile_m == 0.0 and q["2024-02"].trips == 0
    assert q["all"].quantile_m == pytest.approx(5.8)


def test_cutoffs_do_not_bring_all_rows_of_a_period_into_one_task(spark):
    rows = spark.range(100).select(F.lit("all").alias("period"), F.col("id").cast("double").alias("distance"))
    cutoffs = rows.groupBy("period").agg(F.lit(5.0).alias("cutoff_m"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = Q.filter_by_period_cutoff(rows, cutoffs)
        assert kept.count() == 6
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_quantile_refines_large_groups(spark, monkeypatch):
    import random
    monkeypatch.setattr(Q, "ACCURACY", 100)
    rnd = random.Random(7)
    xs = [round(rnd.expovariate(1 / 5000), 3) for _ in range(3000)] + [42.0] * 1000
    df = spark.createDataFrame([(2024, 1 + i % 3, x) for i, x in enumerate(xs)],
                               "year int, month int, distance double")
    for q in (0.0, 0.3, 0.8, 1.0):
        got = {r.period: r.quantile_m for r in Q.exact_quantile(Q.period_values(df), q).collect()}
        for period, vals in (("all", xs), ("2024-02", xs[1::3])):
            s = sorted(vals)
            pos = q * (len(s) - 1)
            lo, hi = int(pos // 1), min(int(pos // 1) + 1, len(s) - 1)
            want = s[lo] + (pos - lo) * (s[hi] - s[lo])
            assert got[period] == pytest.approx(want, rel=1e-12), (q, period)


def _fold(spark, pairs, other="other"):
    df = spark.createDataFrame([("p", k, v) for k, v in pairs], "period string, label string, value bigint")
    out = S.share_rows(df, ["period"], F.lit(other)).filter("folded").collect()
    return {r.label: (r.value, r.percent) for r in out}


def test_fold_large_other_absorbs(spark):
    got = _fold(spark, [("car", 900), ("bus", 60), ("walk", 20), ("bike", 15), ("other", 5)])
    assert got == {"car": (900, 90.0), "bus": (60, 6.0), "other": (40, 4.0)}


def test_fold_rounded_two_percent(spark):
    got = _fold(spark, [("car", 9796), ("bus", 204)])
    assert got == {"car": (9796, 98.0), "other": (204, 2.0)}


def test_fold_keeps_totals(spark):
    pairs = [("a", 500), ("b", 10), ("c", 7), ("other", 3), ("d", 480)]
    got = _fold(spark, pairs)
    assert sum(v for v, _ in got.values()) == sum(v for _, v in pairs)


def test_period_sums_months_add_up(spark):
    df = spark.createDataFrame([(2024, m, 1.0) for m in (1, 1, 2, 3)], "year int, month int, x double")
    got = {r.period: r.n for r in period_sums(df, [], {"n": F.count("*")}).collect()}
    assert got == {"2024-01": 2, "2024-02": 1, "2024-03": 1, "all": 4}


def test_rolling_mean_uses_fewer_rows_at_start(spark):
    rows = [("p", dt.date(2024, 1, d), float(v)) for d, v in zip(range(1, 9), [7, 0, 0, 0, 0, 0, 0, 0])]
    df = spark.createDataFrame(rows, "period string, date date, trips double")
    got = [r.s for r in T.smoothed(df, [], "trips", "s").orderBy("date").collect()]
    assert got == pytest.approx([7, 7 / 2, 7 / 3, 7 / 4, 7 / 5, 7 / 6, 1, 0])


def test_rollback_cutoff_is_inclusive(spark):
    t = B.trips(spark, [{"trip_id": "t", "start_ts": 50.0, "write_ts": 60.0,
                         "user_input": {"mode_confirm": "bus", "purpose_confirm": "work"}}])
    edits = B.table(spark, "manual_inputs", [
        ("i1", "u1", "manual/mode_confirm", 100.0, 50.0, 55.0, "x", "bus"),
        ("i2", "u1", "manual/purpose_confirm", 101.0, 50.0, 55.0, "x", "work")])
    r = MT.rollback_labels(t, edits, F.lit(100.0)).first()
    assert r.removed_keys == ["purpose_confirm"] and r.user_input == {"mode_confirm": "bus"}
    assert r.fully_reset is False
    kept = {x.id for x in MT.snapshot_listing(B.table(spark, "device_entries", []), t, edits,
                                              F.lit(100.0)).collect()}
    assert kept == {"t", "i1"}


def test_upsert_counts_and_second_run(spark):
    d = dt.date(2024, 1, 1)
    ts = dt.datetime(2024, 1, 2)
    store = B.table(spark, "daily_metrics", [(d, "count", "mode_confirm", "bus", 1.0, ts),
                                             (dt.date(2024, 1, 2), "count", "mode_confirm", "bus", 5.0, ts)])
    fresh = B.table(spark, "daily_metrics", [(d, "count", "mode_confirm", "bus", 2.0, ts),
                                             (dt.date(2024, 1, 3), "count", "mode_confirm", "bus", 1.0, ts)])
    new, counts = MT.upsert_daily_metrics(store, fresh)
    c = counts.first()
    assert (c.inserted, c.modified, c.skipped) == (1, 1, 0)
    assert new.count() == 3
    new2, counts2 = MT.upsert_daily_metrics(new, fresh)
    c2 = counts2.first()
    assert (c2.inserted, c2.modified, c2.skipped) == (0, 0, 2)


def test_filter_period(spark):
    from tripscope.operators.periods import filter_period
    df = spark.createDataFrame([(2023, 12), (2024, 1), (2024, 2)], "year int, month int")
    assert filter_period(df).count() == 3
    assert filter_period(df, 2024).count() == 2
    assert filter_period(df, 2024, 2).count() == 1
    with pytest.raises(ValueError):
        filter_period(df, month=2)


def test_label_info_and_consolidation(spark):
    from tripscope.operators.labels import attach_label_info, consolidate_modes, label_dimension
    dim = label_dimension(B.label_options(spark))
    df = spark.createDataFrame([("car",), ("bus",), ("zzz",)], "replaced_mode string")
    got = {r.replaced_mode: (r.replaced_mode_base_mode, r.replaced_mode_display)
           for r in attach_label_info(df, dim, "replaced_mode", "REPLACED_MODE").collect()}
    assert got == {"car": ("CAR", "Car"), "bus": ("BUS", "Bus"), "zzz": (None, None)}
    merged = consolidate_modes(df, "replaced_mode", {"bus": "transit"})
    assert sorted(r.replaced_mode for r in merged.collect()) == ["car", "transit", "zzz"]


def test_rank_and_merge_diagnostics(spark):
    df = spark.createDataFrame([("p", "a", 5), ("p", "b", 9), ("p", "c", 5)], "period string, label string, value int")
    got = {r.label: r.rank for r in S.rank_rows(df, ["period"]).collect()}
    assert got == {"b": 1, "a": 2, "c": 3}
    one = spark.createDataFrame([("p", "x", 1), ("p", "y", None)], "period string, counter string, value bigint")
    two = spark.createDataFrame([("p", "y", 2), ("p", "z", 3)], "period string, counter string, value bigint")
    assert {r.counter: r.value for r in S.merge_diagnostics(one, two).collect()} == {"x": 1, "y": 2, "z": 3}


def test_csv_reader_keeps_text(spark, tmp_path):
    from tripscope.sources.tables import read_csv_table
    path = tmp_path / "survey.csv"
    # made-up enrolment answers for the test
    path.write_text('user,comment\n"ABC","two\nlines"\n"00x","plain"\n')
    rows = read_csv_table(spark, str(path)).collect()
    assert [r.user for r in rows] == ["ABC", "00x"] and rows[0].comment == "two\nlines"


def test_switches_change_only_what_they_name(spark, sf001):
    from tripscope.plans import shares as SH
    from tripscope.plans import timeseries as TSR
    base = SH.total_trip_length_land(spark, sf001).filter("view = 'labeled'").collect()
    inferred = SH.total_trip_length_land(spark, sf001, infer_base_mode=True).filter("view = 'labeled'").collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, inferred))
    rate = TSR.ts_emissions_vmt(spark, sf001, denominator="distance")
    assert rate.columns == ["period", "date", "co2_per_smoothed_mile"] and rate.count() > 0
    with pytest.raises(ValueError):
        TSR.ts_emissions_vmt(spark, sf001, denominator="trips")
    all_co2 = TSR.ts_emissions_user(spark, sf001).agg(F.sum("co2_lb")).first()[0]
    land_co2 = TSR.ts_emissions_user(spark, sf001, exclude_air=True).agg(F.sum("co2_lb")).first()[0]
    assert land_co2 <= all_co2


def test_calendar_grid_counts_days(spark):
    rows = [("p", dt.date(2024, 1, d)) for d in (1, 5, 9)]
    df = spark.createDataFrame(rows, "period string, date date")
    sparse = T.grid_dates(df).collect()
    dense = T.grid_dates(df, calendar=True).collect()
    assert len(sparse) == 3 and sparse[0].n_dates == 3
    assert len(dense) == 9 and {r.n_dates for r in dense} == {9}


def test_calendar_switch_keeps_trip_days(spark, sf001):
    from tripscope.plans import timeseries as TSR
    sparse = {(r.period, r.date): r.value for r in TSR.ts_mode_share(spark, sf001).collect()}
    dense = {(r.period, r.date): r.value for r in TSR.ts_mode_share(spark, sf001, calendar=True).collect()}
    assert set(sparse) <= set(dense)
    assert TSR.ts_all_modes(spark, sf001, calendar=True).count() >= TSR.ts_all_modes(spark, sf001).count()


def test_entry_validation_quarantines_with_reasons(spark):
    from tripscope.sources.loaders import validate_entries
    def meta(ts):
        return {"key": "background/location", "write_ts": ts, "platform": "android", "time_zone": "UTC"}

    rows = [  # made-up phone entries, some deliberately malformed for the test
        ("a", "u1", meta(10.0), '{"ts": 5.5, "x": 1}'),
        ("a", "u1", meta(10.0), '{"ts": 5.5, "x": 1}'),
        ("b", "u1", meta(None), '{"ts": 1}'),
        ("c", "u1", meta(11.0), '{"ts": 1, "x": '),
        ("d", "u1", meta(12.0), '{"ts": "soon"}'),
        ("e", "u1", meta(13.0), '[1, 2]'),
    ]
    df = B.table(spark, "device_entries", rows)
    valid, bad = validate_entries(df)
    assert [(r["_id"], r.data_ts) for r in valid.collect()] == [("a", 5.5)]
    reasons = {r["_id"]: r.reason for r in bad.collect()}
    assert reasons == {"b": "missing write time", "c": "data is not a JSON object",
                       "d": "data has no numeric ts", "e": "data is not a JSON object"}


def test_trip_validation_reasons(spark):
    from tripscope.sources.loaders import validate_trips
    t = B.trips(spark, [  # made-up trips, some deliberately invalid for the test
        {"trip_id": "ok"}, {"trip_id": "ok"},
        {"trip_id": "back", "start_ts": 20.0, "end_ts": 10.0},
        {"trip_id": "feb30", "month": 2, "day": 30},
        {"trip_id": "neg", "distance": -1.0},
        {"trip_id": "wd", "weekday": 7},
    ])
    valid, bad = validate_trips(t)
    assert [r.trip_id for r in valid.collect()] == ["ok"]
    assert {r.trip_id: r.reason for r in bad.collect()} == {
        "back": "ends before it starts", "feb30": "not a calendar date", "neg": "negative distance",
        "wd": "weekday out of range"}
