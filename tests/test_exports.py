"""Documents of an exported database, as the test writes them, become typed tables."""

import json

from pyspark.sql import functions as F

from tests import builders as B
from tripscope.sources import exports, loaders
from tripscope.sources.store import VersionedTable


def _document(i, key, data, **metadata):
    return {"_id": {"$oid": i}, "user_id": {"$uuid": "u1"}, "metadata": {"key": key, "write_ts": 5.5, **metadata}, "data": data}


def test_documents_of_all_kinds(spark, tmp_path):
    spark.conf.set("spark.tripscope.output.dir", str(tmp_path / "out"))
    trip = {"source": "made\u2028up\r\n", "start_ts": 1700000000.1234567, "end_ts": 1.7e9, "year": 2023, "month": 11, "day": 14, "weekday": 1,
            "distance": 0.1 + 0.2, "user_input": {"mode_confirm": "walk", "purpose_confirm": None}, "inferred_labels": [],
            "sensed_distances": [{"mode": "B", "metres": 2}, {"mode": "A", "metres": 1.0}]}
    edit = {"start_ts": 1.0, "end_ts": 2.0, "label": "walk"}
    lines = [json.dumps(d) for d in (
        _document("t1", exports.TRIP_KEY, trip), _document("t2", exports.TRIP_KEY, {**trip, "user_input": None, "inferred_labels": None}),
        _document("t3", exports.TRIP_KEY, {**trip, "user_input": {}}), _document("t1", exports.TRIP_KEY, trip),
        _document("e1", "manual/mode_confirm", edit), _document("p1", "background/location", {"data": '{"ts": 1'}, platform="ios"))]
    lines += [lines[0][:150], "[]", "null", json.dumps({**_document("x", None, {})}), json.dumps({**_document("x", "k", {}), "_id": {}}), " "]
    (tmp_path / "export.json").write_text("\n".join(lines), newline="")
    trips = {r.trip_id: r for r in exports.load_database_export(spark, str(tmp_path / "export.json"), "study").collect()}
    assert set(trips) == {"t1", "t2", "t3"}
    t = trips["t1"]
    assert (t.source, t.start_ts, t.distance, t.write_ts, t.user_id) == ("made\u2028up\r\n", 1700000000.1234567, 0.1 + 0.2, 5.5, "u1")
    assert t.user_input == {"mode_confirm": "walk", "purpose_confirm": None} and t.inferred_labels == [] and t.beacon_distances is None
    assert [tuple(x) for x in t.sensed_distances] == [("B", 2.0), ("A", 1.0)]
    assert trips["t2"].user_input is None and trips["t2"].inferred_labels is None and trips["t3"].user_input == {}
    stored = lambda name: VersionedTable.for_input(spark, f"restored_{name}", "study").read().collect()
    assert [(r.input_id, r.key, r.label) for r in stored("manual_inputs")] == [("e1", "manual/mode_confirm", "walk")]
    assert [(r["_id"], r.metadata.platform, r.data) for r in stored("device_entries")] == [("p1", "ios", '{"ts": 1')]
    assert sorted(r.reason for r in stored("quarantine")) == [
        "missing _id", "missing key", *["not a document of the declared form"] * 3]


def test_trips_of_an_export_are_shuffled_once(spark, tmp_path):
    (tmp_path / "export.json").write_text("")
    trips = exports.tables_of(exports.read_documents(spark, str(tmp_path / "export.json")))["trips"]
    plan = trips._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(year") == plan.count("Exchange") == 1


def test_phone_entries_may_start_with_any_white_space(spark):
    row = lambda i, data: (i, "u1", ("k", 1.0, None, None), data)
    entries = B.table(spark, "device_entries", [row("a", '\n\t {"ts": 5}'), row("b", "[5]"), row("c", '{"ts": 5'), row("d", '{"ts": "5"}')])
    valid, bad = loaders.validate_entries(entries)
    assert [(r["_id"], r.data_ts) for r in valid.collect()] == [("a", 5.0)]
    assert {r["_id"]: r.reason for r in bad.select("_id", "reason").collect()} == {
        "b": "data is not a JSON object", "c": "data is not a JSON object", "d": "data has no numeric ts"}


def test_a_loaded_table_has_few_files_a_month(spark, sf0001, tmp_path):
    spark.conf.set("spark.tripscope.output.dir", str(tmp_path))
    files = loaders.load_trips(spark, sf0001).select(F.input_file_name()).distinct().count()
    assert files <= 20  # the trips lie in 18 months
