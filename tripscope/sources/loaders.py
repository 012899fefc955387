"""Validated loads of exported tables: declared schema, checks, de-duplication,
quarantine of bad rows with a reason, and a partitioned typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripscope.functions.scalars import canonical_uuid
from tripscope.sources.store import VersionedTable
from tripscope.sources.tables import SCHEMAS, read_table

TRIP_COLUMNS = ["trip_id", "user_id", "write_ts", "start_ts", "end_ts", "year", "month", "day", "weekday",
                "distance", "duration", "user_input"]

ENTRY_COLUMNS = ["_id", "user_id", "key", "write_ts", "platform", "time_zone", "data_ts", "data"]


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failed check (a check is a must-be-true
    condition; NULL counts as failed), or NULL when all pass."""
    out = F.lit(None).cast("string")
    for ok, reason in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def real_date(year: Column, month: Column, day: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.try_to_date(text, "yyyy-MM-dd").isNotNull() & (year >= 1) & (year <= 9999)


def trip_checks() -> Column:
    c = F.col
    return first_failure([
        (c("trip_id").isNotNull(), "missing trip_id"),
        (c("user_id").isNotNull(), "missing user_id"),
        (c("start_ts").isNotNull() & c("end_ts").isNotNull(), "missing start or end time"),
        (c("end_ts") >= c("start_ts"), "ends before it starts"),
        (real_date(c("year"), c("month"), c("day")), "not a calendar date"),
        (c("weekday").between(0, 6), "weekday out of range"),
        (c("distance").isNull() | (c("distance") >= 0), "negative distance"),
        (c("duration").isNull() | (c("duration") >= 0), "negative duration"),
    ])


def validate_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid trips once per trip_id, invalid rows with ``reason``)."""
    tagged = trips.withColumn("reason", trip_checks())
    valid = tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(["trip_id"])
    return valid, tagged.filter(F.col("reason").isNotNull())


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip export with its declared schema, quarantine invalid rows,
    drop repeats and write the typed trip table partitioned by local year and
    month (a new committed version per run).  Returns the written table."""
    valid, bad = validate_trips(read_table(spark, data_dir, "trips"))
    VersionedTable.for_input(spark, "trips_quarantine", data_dir).write(bad)
    path = VersionedTable.for_input(spark, "trips", data_dir).write(valid.hint("rebalance", "year", "month"), ["year", "month"])
    return spark.read.parquet(path).select(*TRIP_COLUMNS)


def read_loaded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table that the last ``load_trips`` of ``data_dir`` wrote, with all columns."""
    trips = VersionedTable.for_input(spark, "trips", data_dir).read()
    if trips is None:
        raise ValueError(f"no trips are loaded from {data_dir}; run load_trips first")
    return trips


def entry_checks() -> Column:
    c = F.col
    obj = F.try_parse_json(c("data"))
    return first_failure([
        (c("metadata").isNotNull() & c("metadata.key").isNotNull(), "missing metadata key"),
        (c("metadata.write_ts").isNotNull(), "missing write time"),
        (F.schema_of_variant(obj).startswith("OBJECT"), "data is not a JSON object"),
        (c("data_ts").isNotNull(), "data has no numeric ts"),
    ])


def validate_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid entries once per _id with typed fields, invalid rows with ``reason``)."""
    ts = F.try_variant_get(F.try_parse_json("data"), "$.ts", "variant")
    numeric = F.schema_of_variant(ts).rlike("^(BIGINT|FLOAT|DOUBLE|DECIMAL)")
    typed = (entries
             .withColumn("data_ts", F.when(numeric, F.from_json("data", "struct<ts: double>")["ts"]))
             .withColumn("reason", entry_checks()))
    valid = (typed.filter(F.col("reason").isNull()).dropDuplicates(["_id"])
             .select("_id", "user_id", F.col("metadata.key").alias("key"),
                     F.col("metadata.write_ts").alias("write_ts"),
                     F.col("metadata.platform").alias("platform"),
                     F.col("metadata.time_zone").alias("time_zone"), "data_ts", "data"))
    return valid, typed.filter(F.col("reason").isNotNull()).drop("data_ts")


def ingest_device_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the raw phone-entry export into a typed, de-duplicated table
    partitioned by entry key and UTC year and month of the write time;
    malformed entries are quarantined with a reason."""
    valid, bad = validate_entries(read_table(spark, data_dir, "device_entries"))
    VersionedTable.for_input(spark, "device_entries_quarantine", data_dir).write(bad)
    when = F.timestamp_seconds("write_ts")
    out = valid.withColumn("write_year", F.year(when)).withColumn("write_month", F.month(when))
    path = VersionedTable.for_input(spark, "device_entries", data_dir).write(
        out.hint("rebalance", "key", "write_year", "write_month"), ["key", "write_year", "write_month"])
    return spark.read.parquet(path).select(*ENTRY_COLUMNS)


def validate_survey_export(spark: SparkSession, export: str) -> tuple[DataFrame, DataFrame]:
    """(typed responses with ``user_id``, lines that do not fit with ``reason``) of the
    enrolment survey's CSV files.

    The files have a header line and double quotes around fields with commas,
    quotes or line breaks.  Every field is read as text, character for character,
    and then converted, so a line with one bad field reaches the quarantine whole.
    Empty text is NULL.
    """
    fields = StructType.fromDDL(SCHEMAS["entry_survey"]).fields
    text = StructType([*(StructField(f.name, StringType()) for f in fields), StructField("line", StringType())])
    rows = (spark.read.schema(text).option("header", True).option("multiLine", True).option("escape", '"')
            .option("columnNameOfCorruptRecord", "line").csv(export))
    rows = rows.select(*[F.nullif(f.name, F.lit("")).alias(f.name) for f in fields], "line")
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in fields}
    checks = [(F.col("line").isNull(), "wrong number of fields"), (F.col("response_id").isNotNull(), "missing response_id")]
    checks += [(F.col(f.name).isNull() | typed[f.name].isNotNull(), f"{f.name} is not of type {f.dataType.simpleString()}")
               for f in fields if f.dataType != StringType()]
    tagged = rows.withColumn("reason", first_failure(checks))
    valid = tagged.filter("reason is null").select(*[c.alias(name) for name, c in typed.items()],
                                                   canonical_uuid("user_ref").alias("user_id"))
    return valid, tagged.filter("reason is not null")


def load_entry_survey(spark: SparkSession, export: str) -> DataFrame:
    """Load the enrolment survey's CSV export (a file or folder) into a typed table with a
    canonical user id; lines that do not fit are quarantined with a reason."""
    valid, bad = validate_survey_export(spark, export)
    VersionedTable.for_input(spark, "entry_survey_quarantine", export).write(bad)
    return spark.read.parquet(VersionedTable.for_input(spark, "entry_survey", export).write(valid))
