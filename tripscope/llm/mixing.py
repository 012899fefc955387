"""Mixing sources to target weights with a low-discrepancy schedule.

Each source is shuffled and cut into blocks of equal word counts.  Slot t of the mix
draws the point frac(t * golden ratio); the point's place among the cumulative target
weights names the source, and the slot's rank among that source's slots names the
block.  So every stretch of the mix holds the sources close to their weights.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.columns import words
from tripscope.llm.tables import running_total, stored

BLOCK_WORDS = 1024
GOLDEN = 0x9E3779B97F4A7C15  # frac(golden ratio) in units of 2**-64
WEIGHTS = (3, 1, 2)


def targets(sizes: dict[str | None, int], weights: dict[str | None, int], share: float,
            most: int = 2) -> dict[str | None, float]:
    """Words that the mix takes from each source: ``share`` times all words, split by
    weight.  A target stops at ``most`` times its source's size; what is over is shared
    again by weight among the others until none is above."""
    left = Fraction(share) * sum(sizes.values())
    open_, out = {s for s in sizes if sizes[s] > 0}, {s: 0.0 for s in sizes}
    while open_:
        whole = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] > most * sizes[s] * whole}
        for s in full or open_:
            out[s] = float(most * sizes[s]) if full else float(left * weights[s] / whole)
        if not full:
            break
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return out


def cycled_weights(sources: list[str | None]) -> dict[str | None, int]:
    """3, 1, 2, 3, ... by the order of the names' code points, a null name last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(ordered)}


def measured(documents: DataFrame, *more: str) -> DataFrame:
    """doc_id, source, size (words of the whole text; 0 for a null) and the columns
    ``more``, stored."""
    return stored(documents.select("doc_id", "source", F.size(words("text")).cast("long").alias("size"), *more), "sizes")


def schedule(plan: DataFrame, slots: int) -> DataFrame:
    """``source``, ``rank`` and ``slot`` for every block that the mix takes.

    ``plan`` has a row per source: ``low`` and ``high`` (its part of the range of 64-bit
    points) and ``blocks`` (how many it gives).  Slots beyond a source's blocks are
    left out; blocks for which the first ``slots`` slots hold no place come last.
    """
    spark = plan.sparkSession
    drawn = spark.range(slots).select(F.col("id").alias("slot"), F.expr(
        f"cast((cast(id as decimal(20,0)) * {GOLDEN}) % 18446744073709551616 as decimal(20,0))").alias("point"))
    named = stored(drawn.join(F.broadcast(plan), (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
                   .select("source", "slot", F.lit(1).alias("one"), F.floor(F.col("slot") / 65536).alias("chunk")), "slots")
    counts = named.groupBy("source").agg(F.count("slot").alias("have"))
    ranked = _ranked(named)
    late = plan.join(counts, plan["source"].eqNullSafe(counts["source"]), "left") \
        .select(plan["source"], "blocks", F.coalesce("have", F.lit(0)).alias("have")).filter("have < blocks") \
        .select("source", "have", F.explode(F.sequence("have", F.col("blocks") - 1)).alias("rank")) \
        .select("source", "rank", (F.col("rank") - F.col("have") + slots).alias("slot"))
    kept = ranked.join(F.broadcast(plan.select(F.struct("source").alias("s"), "blocks")),
                       F.struct("source") == F.col("s")).filter("rank < blocks").select("source", "rank", "slot")
    return kept.unionByName(late)


def _ranked(named: DataFrame) -> DataFrame:
    """The rank of each slot among the slots of its source, chunk by chunk."""
    chunks = named.groupBy("source", "chunk").agg(F.count("slot").alias("n"))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(F.struct("source", "chunk").alias("key"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "chunk").orderBy("slot")
    return named.withColumn("in", F.row_number().over(within) - 1) \
        .join(chunks, F.struct("source", "chunk") == F.col("key")) \
        .select("source", "slot", (F.col("before") + F.col("in")).alias("rank"))


def mix(sizes: DataFrame, share: float = 1.5, weights: dict[str | None, int] | None = None,
        block: int = BLOCK_WORDS, seed: int = 0) -> tuple[DataFrame, dict, dict]:
    """The mix as pieces of documents, with the sources' sizes and targets.

    ``sizes`` is the result of ``measured``.  A piece has slot (its place in the mix),
    source, doc_id, size, epoch (how often the source was used up before), first
    and last (words first to last - 1 of the document).  Sources without words and
    empty documents give no piece; a null source is a source of its own.  The
    pieces depend on the documents, weights, block and seed alone.  Further columns
    of ``sizes`` order documents of equal doc_id and size, and are kept.
    """
    more = [c for c in sizes.columns if c not in ("doc_id", "source", "size")]
    spark = sizes.sparkSession
    total = {r["source"]: r["n"] for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    target = targets(total, weights or cycled_weights(list(total)), share)
    taken = {s: round(t) for s, t in target.items()}
    everything, low, rows = sum(taken.values()), 0, []
    for s in sorted(taken, key=lambda s: (s is None, s or "")):
        if taken[s]:
            high = low + taken[s]
            rows.append((s, total[s], taken[s], str(low * 2 ** 64 // everything), str(high * 2 ** 64 // everything),
                         -(-taken[s] // block)))
            low = high
    plan = spark.createDataFrame(rows, "source string, total long, taken long, low string, high string, blocks long") \
        .withColumn("low", F.col("low").cast("decimal(20,0)")).withColumn("high", F.col("high").cast("decimal(20,0)"))
    slots = schedule(plan, -(-everything // block))
    placed = running_total(sizes.filter("size > 0"), ["source"], ["doc_id", "size"], "size", "start", seed, more)
    uses = placed.join(F.broadcast(plan.select(F.struct("source").alias("s"), "total", "taken")),
                       F.struct("source") == F.col("s")).drop("s") \
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("total")).cast("int")))) \
        .withColumn("from", F.col("start") + F.col("epoch") * F.col("total")) \
        .withColumn("to", F.least(F.col("from") + F.col("size"), "taken")).filter("from < to")
    pieces = uses.withColumn("rank", F.explode(F.sequence(F.floor(F.col("from") / block),
                                                          F.floor((F.col("to") - 1) / block)))) \
        .withColumn("first", F.greatest(F.col("rank") * block, "from") - F.col("from")) \
        .withColumn("last", F.least((F.col("rank") + 1) * block, "to") - F.col("from"))
    joined = pieces.withColumn("block", F.struct("source", "rank")) \
        .join(slots.select(F.struct("source", "rank").alias("block"), "slot"), "block")
    return joined.select("slot", "source", "doc_id", "size", "epoch", "first", "last", *more), total, target
