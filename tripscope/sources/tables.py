"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps the plan stable
across files and lets Catalyst prune nested columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_DISTANCES = "array<struct<mode: string, metres: double>>"

SCHEMAS: dict[str, str] = {
    "trips": (
        "trip_id string, user_id string, source string, write_ts double, "
        "start_ts double, end_ts double, start_fmt_time string, end_fmt_time string, "
        "timezone string, year int, month int, day int, weekday int, "
        "distance double, duration double, user_input map<string, string>, "
        "inferred_labels array<struct<labels: map<string, string>, p: double>>, "
        f"confidence_threshold double, sensed_distances {_DISTANCES}, "
        f"beacon_distances {_DISTANCES}"
    ),
    "participants": "user_id string, token string",
    "profiles": (
        "user_id string, curr_platform string, client_os_version string, "
        "client_app_version string"
    ),
    "entry_survey": (
        "response_id bigint, submitted_at timestamp, user_ref string, age_band string, "
        "gender string, household_size int, household_vehicles int, "
        "has_drivers_license string, work_status string, income_band string, "
        "comments string"
    ),
    "manual_inputs": (
        "input_id string, user_id string, key string, write_ts double, start_ts double, "
        "end_ts double, start_fmt_time string, label string"
    ),
    "processing_state": (
        "user_id string, stage string, last_ts_run double, last_processed_ts double"
    ),
    "device_entries": (
        "_id string, user_id string, "
        "metadata struct<key: string, write_ts: double, platform: string, time_zone: string>, "
        "data string"
    ),
    "label_options": (
        "kind string, ordinal int, value string, base_mode string, baseMode string, "
        "display string"
    ),
    "intensities": "mode string, kwh_per_km double, kg_co2_per_km double",
    "survey_forms": "survey_name string, ordinal int, xml string",
    "daily_metrics": (
        "date date, metric string, field string, field_value string, value double, "
        "last_updated timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).trips``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def read_csv_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read an exported CSV file with a header row (quoted fields may span
    lines).  With ``name`` the table's declared schema is applied; otherwise
    every column is read as text, never inferred."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    if name in SCHEMAS:
        return reader.schema(SCHEMAS[name]).csv(path)
    return reader.option("inferSchema", False).csv(path)
