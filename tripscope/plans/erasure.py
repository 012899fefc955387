"""Erasing people from all tables at once.

The tables without them are written as one set, which counts only once its last part, the record of
what was removed, is committed.  Readers take all tables from the newest such set (``remaining_tables``),
so nobody is ever missing from some tables and present in others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.scalars import canonical_uuid, is_tester
from tripscope.session import output_root
from tripscope.sources.store import VersionedTable, data_key, list_dirs
from tripscope.sources.tables import Tables, table_path

PERSONAL_TABLES = ("participants", "profiles", "trips", "manual_inputs", "processing_state", "device_entries", "entry_survey")
RECORD = "removed"


def _owner(table: str) -> Column:
    """The person a row belongs to.  Survey responses name theirs in several spellings."""
    return canonical_uuid("user_ref") if table == "entry_survey" else F.col("user_id")


def _sets_root(spark: SparkSession, data_dir: str) -> str:
    return f"{output_root(spark)}/stores/{data_key(data_dir)}/without_erased"


def _complete_sets(spark: SparkSession, root: str) -> list[str]:
    return [f"{root}/{d}" for d in list_dirs(spark, root) if VersionedTable(spark, f"{root}/{d}/{RECORD}").current_path()]


def remaining_tables(spark: SparkSession, data_dir: str) -> Tables:
    """The tables of ``data_dir`` without the people erased so far.  Reports use them when set as
    the ``tables`` of their ``Inputs``."""
    tables = Tables(spark, data_dir)
    for newest in _complete_sets(spark, _sets_root(spark, data_dir))[-1:]:
        for name in PERSONAL_TABLES:
            setattr(tables, name, VersionedTable(spark, f"{newest}/{name}").read())
    return tables


def _removed_rows(people: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows per person and table, 0 where there are none."""
    found = reduce(DataFrame.unionByName, [
        rows.select(_owner(name).alias("user_id")).join(people, "user_id", "left_semi")
        .groupBy("user_id").agg(F.count("*").alias("removed")).withColumn("source_table", F.lit(name))
        for name, rows in tables.items()])
    return people.withColumn("source_table", F.explode(F.array(*map(F.lit, tables)))) \
        .join(found, ["user_id", "source_table"], "left") \
        .select("user_id", "source_table", F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"))


def erase_participants(spark: SparkSession, data_dir: str, people: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Erase every record of ``people`` (ids, or a table with user_id; default: all testers) and
    return how many rows each of them had in each table.

    The first run starts from the tables of ``data_dir``, later runs from the newest set.  All other rows
    stay as they are, with every column.  A run that stopped is completed by calling it
    again with the same people: tables that it finished are kept.  People who are erased already
    keep the counts of that run, and nothing is written for them.  Run one erasure at a time.
    """
    if people is None:
        people = spark.read.parquet(table_path(data_dir, "participants")).filter(is_tester("token"))
    elif not isinstance(people, DataFrame):
        people = spark.createDataFrame([(p,) for p in people], "user_id string")
    people = people.select("user_id").filter(F.col("user_id").isNotNull()).distinct().checkpoint()

    root = _sets_root(spark, data_dir)
    done = _complete_sets(spark, root)
    record = VersionedTable(spark, f"{done[-1]}/{RECORD}").read() if done else \
        spark.createDataFrame([], "user_id string, source_table string, removed bigint")
    fresh = people.join(record, "user_id", "left_anti")
    n, mark = fresh.agg(F.count("*"), F.sum(F.xxhash64("user_id").cast("decimal(38,0)"))).first()
    if n:
        # the same people over the same tables give the same folder, so a stopped run is found again
        target = f"{root}/s{len(done) + 1:06d}-{n}-{int(mark) % 16 ** 12:012x}"
        current = {name: VersionedTable(spark, f"{done[-1]}/{name}").read() if done
                   else spark.read.parquet(table_path(data_dir, name)) for name in PERSONAL_TABLES}
        erased = fresh.select(F.col("user_id").alias("_erased"))
        for name, rows in current.items():
            table = VersionedTable(spark, f"{target}/{name}")
            if table.current_path() is None:
                table.write(rows.join(erased, _owner(name) == F.col("_erased"), "left_anti"))
        whole = record.unionByName(_removed_rows(fresh, current))
        record = spark.read.parquet(VersionedTable(spark, f"{target}/{RECORD}").write(whole))
    return record.join(people, "user_id", "left_semi")
