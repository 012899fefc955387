"""Loads an exported document database: one JSON document a line, of all kinds together.

A document has an ``_id``, the ``user_id`` it belongs to, ``metadata`` (its key, when it was written,
and by which phone) and ``data``.  Its key tells trips, label edits and phone entries apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripscope.sources.loaders import first_failure
from tripscope.sources.store import VersionedTable
from tripscope.sources.tables import SCHEMAS

TRIP_KEY, EDIT_KEYS = "analysis/confirmed_trip", "manual/"
METADATA = "struct<key: string, write_ts: double, platform: string, time_zone: string>"
SLICES = 64  # of each month's trips, so that no task holds a whole month
OUTSIDE_DATA = ("trip_id", "input_id", "_id", "user_id", "key", "write_ts", "metadata")


def _document_schema() -> str:
    """Of all documents: ``data`` may hold the fields of any kind of them."""
    fields = {f.name: f.dataType.simpleString() for name in ("trips", "manual_inputs", "device_entries")
              for f in StructType.fromDDL(SCHEMAS[name]).fields if f.name not in OUTSIDE_DATA}
    data = ", ".join(f"{name}: {kind}" for name, kind in fields.items())
    return f"_id struct<`$oid`: string>, user_id struct<`$uuid`: string>, metadata {METADATA}, data struct<{data}>, broken string"


def read_documents(spark: SparkSession, export: str) -> DataFrame:
    """The documents of an export (a file or folder) with the text ``line`` of each and the
    ``reason`` why it cannot be used, null for good ones."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"}
    lines = spark.read.option("lineSep", "\n").text(export).filter(F.trim("value") != "")
    docs = lines.select(F.col("value").alias("line"), F.from_json("value", _document_schema(), options).alias("d"))
    return docs.select("line", F.col("d._id.`$oid`").alias("id"), F.col("d.user_id.`$uuid`").alias("user_id"),
                       "d.metadata", "d.data", first_failure([
                           (F.col("d").isNotNull() & F.col("d.broken").isNull(), "not a document of the declared form"),
                           (F.col("d._id.`$oid`").isNotNull(), "missing _id"),
                           (F.col("d.user_id.`$uuid`").isNotNull(), "missing user_id"),
                           (F.col("d.metadata.key").isNotNull(), "missing key")]).alias("reason"))


def _table(docs: DataFrame, name: str, of_kind: Column, key: str, by: tuple[str, ...] = ()) -> DataFrame:
    """The good documents of one kind in the form of the table ``name``, each once.  The shuffle that
    brings repeated documents together also brings rows together that are equal in ``by``."""
    place = {key: F.col("id"), "user_id": F.col("user_id"), "key": F.col("metadata.key"),
             "write_ts": F.col("metadata.write_ts"), "metadata": F.col("metadata")}
    columns = [place.get(f.name, F.col(f"data.{f.name}")).alias(f.name) for f in StructType.fromDDL(SCHEMAS[name]).fields]
    rows = docs.filter(F.col("reason").isNull() & of_kind).select(*columns)
    if not by:
        return rows.dropDuplicates([key])
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(SLICES)))
    return rows.repartition(*by, "_slice").dropDuplicates([*by, "_slice", key]).drop("_slice")


def tables_of(docs: DataFrame) -> dict[str, DataFrame]:
    """``trips``, ``manual_inputs`` and ``device_entries`` from the documents."""
    kind = F.col("metadata.key")
    trip, edit = kind == TRIP_KEY, kind.startswith(EDIT_KEYS)
    return {"trips": _table(docs, "trips", trip, "trip_id", ("year", "month")), "manual_inputs": _table(docs, "manual_inputs", edit, "input_id"),
            "device_entries": _table(docs, "device_entries", ~trip & ~edit, "_id")}


def load_database_export(spark: SparkSession, export: str, store: str | None = None) -> DataFrame:
    """Write the trips, label edits and phone entries of an export as typed tables, and its
    broken lines with a reason to a quarantine; return the trips.  Each table is a new committed
    version that replaces the previous load of the same ``store`` (any name; the export's path by default)."""
    docs = read_documents(spark, export)
    write = lambda name, df, by=None: VersionedTable.for_input(spark, f"restored_{name}", store or export).write(df, by)
    write("quarantine", docs.filter(F.col("reason").isNotNull()).select("line", "reason"))
    tables = tables_of(docs)
    write("manual_inputs", tables["manual_inputs"])
    write("device_entries", tables["device_entries"])
    path = write("trips", tables["trips"], ["year", "month"])
    return spark.read.schema(SCHEMAS["trips"]).parquet(path).select(*StructType.fromDDL(SCHEMAS["trips"]).names)
