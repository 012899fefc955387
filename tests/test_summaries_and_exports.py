"""Daily summaries by several labels, and loading the enrolment survey's CSV export."""

import tempfile

import pytest

from tests import builders as B
from tripscope.operators import maintenance as MT
from tripscope.plans import maintenance
from tripscope.sources.loaders import validate_survey_export
from tripscope.sources.tables import SCHEMAS


def test_summaries_split_each_metric_by_its_labels(spark):
    labels = {"mode_confirm": "bus", "purpose_confirm": "work"}
    trips = B.trips(spark, [
        {"user_input": labels, "distance": 2000.0}, {"user_input": {"mode_confirm": "walk"}, "distance": None},
        {"user_input": None, "distance": 500.0}, {"trip_id": "t0", "user_input": labels, "distance": 2000.0},
        {"user_input": labels, "month": 2, "day": 30}])  # no such date
    factors = B.table(spark, "intensities", [("bus", 1.0, 0.1), ("work", 9.0, 9.0)])
    fields = {"count": ["mode_confirm"], "footprint": ["mode_confirm", "purpose_confirm"]}
    got = {(r.metric, r.field, r.field_value): r.value for r in MT.daily_summaries(trips, factors, fields).collect()}
    assert got == {
        ("count", "mode_confirm", "bus"): 1, ("count", "mode_confirm", "walk"): 1, ("count", "mode_confirm", "unlabeled"): 1,
        ("footprint", "mode_confirm", "bus"): pytest.approx(0.2), ("footprint", "mode_confirm", "walk"): 0,
        ("footprint", "mode_confirm", "unlabeled"): 0,
        ("footprint", "purpose_confirm", "work"): pytest.approx(0.2), ("footprint", "purpose_confirm", "unlabeled"): 0}


def test_second_refresh_keeps_every_row(spark, sf0001):
    spark.conf.set("spark.tripscope.output.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = maintenance.refresh_daily_metrics(spark, sf0001)
    second = maintenance.refresh_daily_metrics(spark, sf0001)
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0  # last_updated included
    totals = first.join(first.filter("field = 'purpose_confirm'").select("date").distinct(), "date") \
        .groupBy("date", "metric", "field").agg({"value": "sum"}).collect()
    by_entry = {}
    for date, metric, _, total in totals:
        by_entry.setdefault((date, metric), []).append(total)
    assert by_entry and all(len(t) == 3 and max(t) == pytest.approx(min(t)) for t in by_entry.values())


def test_survey_export_keeps_text_and_quarantines_lines(spark, tmp_path):
    header = [field.split(" ")[0] for field in SCHEMAS["entry_survey"].split(", ")]
    # made-up answers for the test
    comment = ' a, "b" \\ c\\"\r\nzweite Zeile: ü\t '
    quoted = lambda values: ",".join('"' + v.replace('"', '""') + '"' for v in values)
    good = ["1", "2024-05-06T07:08:09.123456Z", "urn:uuid:" + "AB" * 16, "", "f", "2", "", "yes", "x", "y", comment]
    lines = [quoted(good), quoted(["2", *good[1:5], "two", *good[6:]]), "3,only", quoted(["", *good[1:]])]
    (tmp_path / "export.csv").write_bytes("\n".join([",".join(header), *lines, ""]).encode())
    valid, bad = validate_survey_export(spark, str(tmp_path))
    row, = valid.selectExpr("*", "date_format(submitted_at, 'yyyy-MM-dd HH:mm:ss.SSSSSS') AS at").collect()
    assert (row.response_id, row.age_band, row.household_size, row.household_vehicles) == (1, None, 2, None)
    assert row.comments == comment and row.user_id == "abababab-abab-abab-abab-abababababab"
    assert row.at == "2024-05-06 07:08:09.123456"
    assert sorted(r.reason for r in bad.collect()) == [
        "household_size is not of type int", "missing response_id", "wrong number of fields"]
