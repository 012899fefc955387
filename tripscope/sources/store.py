"""Versioned tables and atomic publishing on a shared file system.

A table lives in a folder of numbered versions (``v000001``, ...).  A version
is visible once Spark's job commit has written its ``_SUCCESS`` marker, so a
reader never sees a half-written version, and a run stopped midway leaves
only an invisible folder that later runs skip.  Nothing is overwritten or
deleted: every write goes to a new version and readers pick the newest
committed one.

The file system calls go through Hadoop's ``FileSystem`` API, so the same code
works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tripscope.session import output_root

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def data_key(data_dir: str) -> str:
    """A short stable key for an input folder, so stores of different inputs
    never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def _next_number(spark: SparkSession, root: str) -> int:
    """The number of the next folder of a table, whole (v) or of some periods (p)."""
    return max((int(d[1:]) for d in list_dirs(spark, root) if d[:1] in "vp" and d[1:].isdigit()), default=0) + 1


class VersionedTable:
    """A table stored as numbered, atomically committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, name: str, data_dir: str) -> "VersionedTable":
        return cls(spark, f"{output_root(spark)}/stores/{data_key(data_dir)}/{name}")

    def committed(self) -> list[str]:
        return [d for d in list_dirs(self.spark, self.root)
                if d.startswith("v") and exists(self.spark, f"{self.root}/{d}/{MARKER}")]

    def current_path(self) -> str | None:
        versions = self.committed()
        return f"{self.root}/{versions[-1]}" if versions else None

    def read(self, fmt: str = "parquet") -> DataFrame | None:
        path = self.current_path()
        if not path:
            return None
        return self.spark.read.format(fmt).option("header", True).load(path) if fmt != "parquet" \
            else self.spark.read.parquet(path)

    def write(self, df: DataFrame, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
        """Write ``df`` as the next version and return its path.  A folder left
        by a stopped run (no marker) gets the next number and is ignored.
        Nothing is deleted: superseded versions stay until a retention job
        outside this library removes them."""
        path = f"{self.root}/v{_next_number(self.spark, self.root):06d}"
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.save(path)
        return path


def publish(df: DataFrame, dest: str, partition_by: list[str], fmt: str = "parquet") -> str:
    """Publish ``df`` as the next committed version of the table at ``dest``
    (partitioned by ``partition_by``) and return the version's path.

    The new version replaces the previous run's table for readers, who take
    the latest committed version; a reader never sees a mix of two runs, and
    a run stopped midway leaves only an uncommitted folder that is ignored.
    ``fmt`` is parquet, csv or json."""
    return VersionedTable(df.sparkSession, dest).write(df, partition_by, fmt)


def publish_periods(df: DataFrame, dest: str, periods: Sequence[str]) -> str:
    """Publish new rows of some periods of the table at ``dest``; the files of all other
    periods stay in force.  A period without rows in ``df`` becomes empty.  Read such a table
    with ``read_published``."""
    spark = df.sparkSession
    # a period's mark makes its folder exist, so that no older rows show through
    marks = spark.createDataFrame([(p,) for p in periods], "period string").withColumn("is_row", F.lit(False))
    path = f"{dest.rstrip('/')}/p{_next_number(spark, dest):06d}"
    df.withColumn("is_row", F.lit(True)).unionByName(marks, allowMissingColumns=True) \
        .hint("rebalance", "period").write.partitionBy("period").parquet(path)
    return path


def read_published(spark: SparkSession, dest: str) -> DataFrame | None:
    """The table at ``dest``, each period from the newest committed run that wrote it; None
    if no run wrote the whole table yet."""
    base = VersionedTable(spark, dest).current_path()
    if base is None:
        return None
    whole = spark.read.parquet(base)
    schema = StructType([*whole.schema.fields, StructField("is_row", BooleanType())])
    newer = [d for d in list_dirs(spark, dest) if d.startswith("p") and int(d[1:]) > int(base[-6:])]
    parts, replaced = [], set()
    for path in (f"{dest}/{d}" for d in reversed(newer) if exists(spark, f"{dest}/{d}/{MARKER}")):
        fresh = {d.split("=", 1)[1] for d in list_dirs(spark, path) if "=" in d} - replaced
        if fresh:
            parts.append(spark.read.schema(schema).parquet(path).filter(F.col("is_row") & F.col("period").isin(*fresh)).drop("is_row"))
            replaced |= fresh
    return reduce(DataFrame.unionByName, parts, whole.filter(~F.col("period").isin(*replaced)) if replaced else whole)
