"""Intermediate tables in the cluster's shared folder, and distributed running totals."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripscope.session import shared_dir

BUCKETS = 4096


def with_fields(schema: StructType, extra: str) -> StructType:
    """``schema`` followed by the fields that ``extra`` declares."""
    return StructType([*schema.fields, *StructType.fromDDL(extra).fields])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    It cuts the lineage: later steps reread the files instead of recomputing,
    also after executors are lost.  The folder stays for the retention policy of
    the checkpoint folder, since lazy results may still read it.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(table: DataFrame, out: str) -> DataFrame:
    """Add ``out``, a number that no other row has and that stays the same however often
    the table is read: the row's file and its place in it.

    ``table`` is one Parquet table as read.  A table without files is stored first.
    """
    try:
        files = table.select(F.col("_metadata.file_path").alias("__file"))
    except AnalysisException:
        table = stored(table, "rows")
        files = table.select(F.col("_metadata.file_path").alias("__file"))
    names = sorted(r[0] for r in files.distinct().collect())
    numbers = table.sparkSession.createDataFrame(list(zip(names, range(len(names)))), "__file string, __number long")
    return table.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__at")) \
        .join(F.broadcast(numbers), "__file") \
        .select(*table.columns, (F.col("__number") * 2 ** 40 + F.col("__at")).alias(out))


def running_total(df: DataFrame, groups: list[str], keys: list[str], value: str, out: str,
                  seed: int = 0, ties: list[str] | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group that come
    before this one, in a fixed pseudo-random order of ``keys``.

    Rows are dealt to BUCKETS buckets by a hash of the keys; a bucket is sorted
    in one task, and the totals of whole buckets (at most BUCKETS rows a group)
    are added up beforehand.  A group of any size thus spreads over all tasks.
    The order depends on the keys and the seed alone.  Rows that are equal in all
    keys come in the order of ``ties``, or are interchangeable.  ``df`` is read twice: pass a stored table.
    """
    groups_in = [f"__group_{i}" for i in range(len(groups))]
    df = df.withColumn("__bucket", F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(BUCKETS)).cast("int"))
    for name, g in zip(groups_in, groups):
        df = df.withColumn(name, F.struct(F.col(g)))  # a struct is never null, so null groups join
    by = [*groups_in, "__bucket"]
    totals = df.groupBy(*by).agg(F.sum(value).alias("__total"))
    before = Window.partitionBy(*(groups_in or [F.lit(0)])).orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*by, F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy(*by).orderBy(*keys, *(ties or [])).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("__within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return df.join(totals, by).withColumn(out, F.col("__before") + F.col("__within")) \
        .drop(*by, "__before", "__within")
