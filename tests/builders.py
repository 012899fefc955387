"""Small hand-built inputs for unit tests (all values are made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.sources.tables import SCHEMAS

TRIP_DEFAULTS = dict(source="test", write_ts=100.0, start_ts=10.0, end_ts=20.0,
                     start_fmt_time="2024-01-01T08:00:00-08:00", end_fmt_time="2024-01-01T08:10:00-08:00",
                     timezone="America/Los_Angeles", year=2024, month=1, day=1, weekday=0,
                     distance=1000.0, duration=600.0, user_input={}, inferred_labels=[],
                     confidence_threshold=0.5, sensed_distances=[], beacon_distances=None)

def trips(spark: SparkSession, rows: list[dict]) -> DataFrame:
    st = spark.createDataFrame([], SCHEMAS["trips"]).schema
    full = []
    for i, r in enumerate(rows):
        d = dict(TRIP_DEFAULTS)
        d.update(trip_id=f"t{i}", user_id="u1")
        d.update(r)
        full.append(tuple(d.get(f.name) for f in st.fields))
    return spark.createDataFrame(full, st)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def participants(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return table(spark, "participants", rows or [("u1", "prog_a1"), ("u2", "prog_b2")])


def label_options(spark: SparkSession) -> DataFrame:
    rows = [("MODE", 0, "car", "CAR", None, "Car"), ("MODE", 1, "bus", "BUS", None, "Bus"),
            ("MODE", 2, "walk", None, "WALKING", "Walk"), ("MODE", 3, "air", "AIR", None, "Air"),
            ("MODE", 4, "e-bike", "E_BIKE", None, "E-bike"),
            ("PURPOSE", 0, "work", None, None, "Work"), ("PURPOSE", 1, "home", None, None, "Home"),
            ("REPLACED_MODE", 0, "car", "CAR", None, "Car"), ("REPLACED_MODE", 1, "bus", None, None, "Bus")]
    return table(spark, "label_options", rows)
