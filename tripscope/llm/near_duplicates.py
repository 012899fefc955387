"""Near-duplicate documents by MinHash bands, odd sketches and full shingle sets.

1. Each text becomes the set of its word shingles; texts with the same set form a
   class, and one document of each class goes on.
2. The MinHash samples of a set are banded into bucket keys and folded into a parity
   bitmap (odd sketch): the number of bits in which two bitmaps differ estimates a
   high similarity closely.
3. Within each bucket, all members are compared by their sketches in numpy.  Members
   that may reach the threshold stay together; the result is one row per member,
   never a row per pair.
4. Each such cluster is checked on the full sets, again without a row per pair, and
   the confirmed links are joined to components.

Large buckets and clusters are cut into blocks, and every two blocks meet in one task,
so a task's memory is bounded and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.components import components
from tripscope.llm.tables import stored
from tripscope.llm.wordhash import MULTIPLIER, hashed_words, mix

SAMPLES = 128
SKETCH_WORDS = 4  # 64-bit words of a sketch
MISS = 1e-6  # the chance that two sets at the threshold share no bucket
SLACK = 6.0  # standard deviations by which a sketch's estimate may fall short
BUCKET_BLOCK = 1024
SET_BLOCK = 512

_rng = np.random.default_rng(7)
_A = _rng.integers(1, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_B = _rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32)


def band_rows(threshold: float) -> int:
    """The most samples a band for which pairs at the threshold still meet."""
    fits = [r for r in range(1, 17) if (1 - threshold ** r) ** (SAMPLES // r) <= MISS]
    return max(fits, default=1)


def least_estimate(threshold: float) -> float:
    return threshold - SLACK * (threshold * (1 - threshold) / SAMPLES) ** 0.5


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text (A-Z folded to a-z)."""
    words, counts = hashed_words(column)
    ends = np.cumsum(counts)
    joined = words.copy()
    for k in range(1, size):
        joined[:len(words) - k] = mix(joined[:len(words) - k] * np.uint64(MULTIPLIER) + words[k:])
    for end, n in zip(ends, counts):
        if 0 < n < size:
            whole = np.array([n], np.uint64)
            for at in range(end - n, end):
                whole = mix(whole * np.uint64(MULTIPLIER) + words[at:at + 1])
            yield whole
        else:
            yield np.unique(joined[end - n:max(end - n, end - size + 1)])


def signature(shingles: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(out, (low[at:at + 1024, None] * _A + _B).min(0), out=out)
    return out


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Parity bitmaps: sample k with value v flips one bit chosen by (k, v)."""
    n, bits = len(signatures), 64 * SKETCH_WORDS
    place = mix(signatures.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    place = (place % np.uint64(bits)).astype(np.int64) + np.arange(n)[:, None] * bits
    odd = (np.bincount(place.ravel(), minlength=n * bits) & 1).astype(np.uint8).reshape(n, bits)
    return np.packbits(odd, axis=1)


def most_different_bits(threshold: float) -> float:
    """Two sketches that differ in more bits are below the threshold."""
    bits = 64 * SKETCH_WORDS
    return bits / 2 * (1 - np.exp(-4 * SAMPLES * (1 - least_estimate(threshold)) / bits))


SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"


def _sign(size: int, rows: int):
    names = ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                sets = list(shingle_sets(batch.column("text"), size))
                lengths = np.array([len(s) for s in sets], np.int64)
                keys = np.array([[mix(s).sum(), mix(s ^ np.uint64(MULTIPLIER)).sum()] for s in sets], np.uint64)
                signed = np.stack([signature(s) for s in sets])
                banded = signed[:, :SAMPLES // rows * rows].reshape(len(sets), -1, rows).astype(np.uint64)
                key = np.arange(banded.shape[1], dtype=np.uint64)[None, :] + np.zeros((len(sets), 1), np.uint64)
                for r in range(rows):
                    key = mix(key * np.uint64(MULTIPLIER) + banded[:, :, r])
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sets) + 1) * banded.shape[1], pa.int32()), pa.array(key.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").cast(pa.int64()), pa.array(lengths), pa.array(keys[:, 0].view(np.int64)),
                    pa.array(keys[:, 1].view(np.int64)),
                    pa.array([s.tobytes() for s in odd_sketches(signed)], pa.binary()), bands], names)

    return run


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member that each of 0 to n - 1 reaches over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold whole groups of the column ``group``, by which rows are sorted."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([*kept, batch])
            group = rows.column("group").to_numpy()
            last = int(np.searchsorted(group, group[-1]))
            if last:
                yield rows.slice(0, last)
            kept = rows.slice(last).to_batches()
    if kept:
        yield pa.Table.from_batches(kept)


def _star(ids: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    linked = label != np.arange(len(ids))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], ["a", "b"])


def _compare_sketches(most: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(batches):
            ids, group = (rows.column(c).to_numpy() for c in ("doc_id", "group"))
            sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH_WORDS)
            found, at, step = [], np.arange(len(ids)), 1
            while True:  # compares every row with the step-th after it in the same group
                at = at[at + step < len(ids)]
                at = at[group[at] == group[at + step]]
                if not len(at):
                    break
                differ = np.bitwise_count(sketch[at] ^ sketch[at + step]).sum(1)
                near = at[differ <= most]
                found.append(np.stack([near, near + step]))
                step += 1
            if found:
                yield _star(ids, _labels(len(ids), *np.concatenate(found, axis=1)))

    return run


def _links(sets: list[np.ndarray], threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with 100 * intersection >= threshold * union, by products of the 0/1
    matrix of sets and the shingles that at least two of them share."""
    n = len(sets)
    size = np.array([len(s) for s in sets], np.int64)
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), size)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.r_[True, values[1:] != values[:-1]]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    both = np.zeros((n, n), np.float64)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, (1 << 21) // n))
    for at in range(0, columns, width):
        a, b = np.searchsorted(column, [at, at + width])
        held = np.zeros((n, width), np.float32)
        held[owner[a:b], column[a:b] - at] = 1
        both += held @ held.T
    both = np.rint(both).astype(np.int64)
    union = size[:, None] + size[None, :] - both
    return np.nonzero(np.triu(100 * both >= threshold * union, 1))


def _confirm(size: int, threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(batches):
            rows = rows.combine_chunks()
            group = rows.column("group").to_numpy()
            cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = rows.slice(a, b - a)
                if part.num_rows > 1:
                    text = part.column("text").combine_chunks()
                    sets = list(shingle_sets(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text, size))
                    yield _star(part.column("doc_id").to_numpy(), _labels(len(sets), *_links(sets, threshold)))

    return run


def _met_in_blocks(rows: DataFrame, keys: list[str], block: int) -> DataFrame:
    """Rows of keys that occur more than once, with the number ``group`` of the task
    group.  A key with more than ``block`` rows is cut into blocks by a hash of the
    id, and every two blocks form a group.  ``rows`` is read twice."""
    many = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    rows = rows.join(many, keys)  # unlike a window, a join can deal a large key's rows to several tasks
    blocks = F.ceil(F.col("__n") / block).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    met = F.when(blocks == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), blocks - 1))
    return rows.withColumn("__own", own).withColumn("__other", F.explode(met)) \
        .withColumn("group", F.xxhash64(*keys, F.least("__own", "__other"), F.greatest("__own", "__other"))) \
        .drop("__n", "__own", "__other", *keys)


def _in_groups(rows: DataFrame) -> DataFrame:
    return rows.repartition("group").sortWithinPartitions("group")


def near_duplicates(documents: DataFrame, shingle: int = 5, threshold: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if 100 * (shared shingles) >= threshold * (shingles of
    both together); component_id is the smallest doc_id that links reach, and the
    document with that id is kept.  A text with fewer words than a shingle counts
    as one shingle; one without words, and a null, is linked with nothing.  Rows
    that repeat a doc_id are each judged by their text.  A row without a doc_id is
    dropped only if a document with an id has the same shingles.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = band_rows(threshold / 100)
    signed = stored(texts.mapInArrow(_sign(shingle, rows), SIGNED), "signatures")
    named = signed.filter("doc_id is not null and n_shingles > 0")
    same = ["set_a", "set_b", "n_shingles"]
    classes = stored(named.groupBy(*same).agg(F.min(F.struct("doc_id", "sketch", "bands")).alias("x"))
                     .select(*same, "x.*"), "classes")
    banded = classes.select("doc_id", "sketch", F.explode("bands").alias("band"))
    maybe = _in_groups(_met_in_blocks(banded, ["band"], BUCKET_BLOCK)) \
        .mapInArrow(_compare_sketches(most_different_bits(threshold / 100)), "a long, b long")
    clusters = components(maybe).select(F.col("node").alias("doc_id"), F.col("root").alias("cluster"))
    unsure = texts.join(_met_in_blocks(clusters, ["cluster"], SET_BLOCK).hint("shuffle_hash"), "doc_id")
    sure = components(_in_groups(unsure).mapInArrow(_confirm(shingle, threshold), "a long, b long"))
    found = classes.select("doc_id", *same).join(sure.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select(*same, F.coalesce("root", "doc_id").alias("component_id"))
    return signed.select("doc_id", *same).join(found, same, "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id")) \
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
