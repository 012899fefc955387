"""Reproducible shuffle of a table into shards of equal row counts.

Each row gets a global row number; a keyed Feistel network permutes the numbers
0 to n - 1, walking on along its cycle while a result lies outside that range.
The permuted number p gives shard p mod k and slot p div k, so a row's place can be
computed from its number alone and the counts of two shards differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.tables import running_total, stored

ROUNDS = 6
MAX_WALK = 64


def _feistel(x: Column, bits: int, seed: int) -> Column:
    """A bijection of the numbers below 2**bits."""
    low = bits // 2
    masks = [(1 << (bits - low)) - 1, (1 << low) - 1]  # even rounds change the high half

    def one(halves: Column, i: Column) -> Column:
        even = i % 2 == 0
        change = F.xxhash64(F.when(even, halves["low"]).otherwise(halves["high"]), i, F.lit(seed))
        return F.struct(
            F.when(even, halves["high"].bitwiseXOR(change.bitwiseAND(F.lit(masks[0])))).otherwise(halves["high"])
            .alias("high"),
            F.when(even, halves["low"]).otherwise(halves["low"].bitwiseXOR(change.bitwiseAND(F.lit(masks[1]))))
            .alias("low"))

    start = F.struct(F.shiftright(x, low).alias("high"), x.bitwiseAND(F.lit(masks[1])).alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one,
                       lambda h: F.shiftleft(h["high"], low) + h["low"])


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place of ``number`` in a fixed permutation of 0 to n - 1.

    The network's range is less than twice n, so a step of the walk ends outside
    with a chance below one half; a walk beyond MAX_WALK steps (chance below
    2**-64 a row) raises an error instead of giving a wrong place.
    """
    bits = max(2, (max(n, 1) - 1).bit_length())
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_WALK)), _feistel(number.cast("long"), bits, seed),
                       lambda at, _: F.when(at < n, at).otherwise(_feistel(at, bits, seed)))
    return F.when(walk < n, walk).otherwise(F.raise_error(F.lit("no place found in the permutation")).cast("long"))


def shard_rows(rows: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    ``keys`` fix the row order behind the row numbers: the result depends on them,
    the row count and the seed, not on the files or the cluster.  Null keys are
    allowed; rows equal in all keys are interchangeable.  An empty table gives an
    empty result.  ``rows`` is read several times: pass a stored, narrow table.
    """
    n = rows.count()
    numbered = running_total(rows.withColumn("__one", F.lit(1)), [], keys, "__one", "__number", seed)
    placed = numbered.withColumn("__place", permuted(F.col("__number"), n, seed))
    return placed.withColumn("shard", (F.col("__place") % shards).cast("int")) \
        .withColumn("slot", F.floor(F.col("__place") / shards).cast("long")) \
        .drop("__one", "__number", "__place")


def shard_documents(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """The place of each document: doc_id, size (UTF-8 bytes plus a separator of 8),
    text_crc32, shard and slot.  A null text counts as empty.  Texts are read once;
    only these narrow columns are shuffled."""
    narrow = stored(documents.select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")), "shard-rows")
    return shard_rows(narrow, ["doc_id", "size", "text_crc32"], shards, seed)
