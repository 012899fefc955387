"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into PARTS equal parts of whole numbers, and each part position has a codebook
of ENTRIES vectors, fitted in ROUNDS rounds of nearest-entry assignment and averaging.  The
assignments are exact, but few distances are computed:

* Once, every task arranges the parts of its vectors in metric trees, from the middle out:
  anchors take the points nearest to them, then each anchor's ball is parted further in the
  same way, and neighbouring balls are joined upwards until one holds all points.  A ball knows
  its number of points, their sum and its radius.
* In each round, a ball inherits the entries that may own points of its parent and drops those
  that are too far off.  When one entry is left, the ball's sum and count are added to it as a
  whole; only points of balls that stay undecided are compared one by one.

The trees are written once to the shared checkpoint folder.  Between rounds only sums for each
entry travel, so neither the driver nor a task holds more than a block of vectors and the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.tables import stored, with_fields

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
BLOCK = 4096  # vectors in one tree
LEAF = 128  # points of a ball that is not parted further
GROUPS = 64


class Tree(NamedTuple):
    """Balls over the points of one part position; a ball's points lie in a row."""
    order: np.ndarray  # the vector that each point belongs to
    points: np.ndarray  # whole numbers, a row a point
    first: np.ndarray  # of each ball: its first point,
    size: np.ndarray  # its number of points,
    child: np.ndarray  # its first of two children, or 0,
    radius: np.ndarray  # the largest distance of a point from the mean,
    total: np.ndarray  # and the sum of its points


TYPES = {"order": pa.int32(), "points": pa.int64(), "first": pa.int32(), "size": pa.int32(), "child": pa.int32(),
         "radius": pa.float64(), "total": pa.int64()}
TREE = "struct<order: array<int>, points: array<bigint>, first: array<int>, size: array<int>, child: array<int>, " \
       "radius: array<double>, total: array<bigint>>"


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """The points (by number) that each of about sqrt(n) anchors owns.  A new anchor is the
    point farthest from its own; it can only win points that lie at least half as far from
    their anchor as the two anchors are apart."""
    anchors = [points[0]]
    owner, away = np.zeros(len(points), np.int64), np.sqrt(_squares(points, points[0]))
    while len(anchors) < isqrt(len(points) - 1) + 1 and away.max() > 0:
        new = points[away.argmax()]
        apart = np.sqrt(_squares(np.array(anchors), new))
        open_to_it = np.flatnonzero(2 * away >= apart[owner])
        distance = np.sqrt(_squares(points[open_to_it], new))
        nearer = distance < away[open_to_it]
        owner[open_to_it[nearer]], away[open_to_it[nearer]] = len(anchors), distance[nearer]
        anchors.append(new)
    return [np.flatnonzero(owner == i) for i in range(len(anchors))]


Ball = tuple  # (points by number,) of a leaf, or (left, right)


def _joined(balls: list[Ball], centres: np.ndarray, radii: np.ndarray) -> Ball:
    """Join the two balls that fit into the smallest common one, until one is left."""
    around = lambda i: np.sqrt(_squares(centres, centres[i])) + radii + radii[i]
    common = np.array([around(i) for i in range(len(balls))])
    np.fill_diagonal(common, np.inf)
    for _ in range(len(balls) - 1):
        i, j = divmod(int(common.argmin()), len(balls))
        apart = np.sqrt(_squares(centres[i], centres[j]))
        wide = max((apart + radii[i] + radii[j]) / 2, radii[i], radii[j])
        if apart > 0:
            centres[i] = centres[i] + (centres[j] - centres[i]) * min(1.0, max(0.0, (wide - radii[i]) / apart))
        balls[i], radii[i] = (balls[i], balls[j]), wide
        gone = np.isinf(common[i]) & np.isinf(common[j])
        common[j], common[:, j] = np.inf, np.inf
        row = np.where(gone, np.inf, around(i))
        row[[i, j]] = np.inf
        row[np.isinf(common).all(1) & (np.arange(len(balls)) != i)] = np.inf
        common[i], common[:, i] = row, row
        last = i
    return balls[last] if len(balls) > 1 else balls[0]


def _arranged(points: np.ndarray, numbers: np.ndarray) -> Ball:
    if len(numbers) <= LEAF:
        return (numbers,)
    groups = _anchors(points[numbers])
    if len(groups) == 1:  # all points are equal
        return (numbers,)
    means = np.array([points[numbers[g]].mean(0) for g in groups])
    radii = np.array([np.sqrt(_squares(points[numbers[g]], m).max()) for g, m in zip(groups, means)])
    return _joined([_arranged(points, numbers[g]) for g in groups], means, radii)


def plant(points: np.ndarray) -> Tree:
    """The tree over one part position of a block of vectors."""
    root = _arranged(points.astype(np.float64), np.arange(len(points)))
    order, first, size, child, waiting = [], [], [], [], [root]
    for ball in waiting:  # breadth first, so children come in pairs behind their parents
        child.append(len(waiting) if len(ball) == 2 else 0)
        waiting += ball if len(ball) == 2 else ()
    size, place = np.zeros(len(child), np.int64), np.zeros(len(child), np.int64)
    for i in range(len(child) - 1, -1, -1):
        size[i] = size[child[i]] + size[child[i] + 1] if child[i] else len(waiting[i][0])
    for i, c in enumerate(child):
        if c:
            place[c], place[c + 1] = place[i], place[i] + size[c]
    order = np.empty(len(points), np.int64)
    for i, c in enumerate(child):
        if not c:
            order[place[i]:place[i] + size[i]] = waiting[i][0]
    points = points[order]
    upto = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, 0)])
    total = upto[place + size] - upto[place]
    radius = [np.sqrt(_squares(points[a:a + n], t / n).max()) for a, n, t in zip(place, size, total)]
    return Tree(order, points, place, size, np.array(child), np.array(radius), total)


def owners(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each point of the tree, in the tree's order (the lower
    one of equals), and for each entry the number and the sum of its points."""
    code = np.zeros(len(tree.order), np.int64)
    count, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    between = np.sqrt(_squares(entries[:, None].astype(np.float64), entries))
    lengths = (entries ** 2).sum(1)
    largest = max(int(np.abs(entries).max(initial=0)), int(np.abs(tree.points).max(initial=0)))
    # products of doubles are faster, and exact while every sum stays below 2 ** 53
    exact = np.float64 if 4 * entries.shape[1] * largest ** 2 < 2 ** 53 else np.int64
    twice, squares, points = 2 * entries.astype(exact), lengths.astype(exact), tree.points.astype(exact)
    undecided = np.zeros(len(code), bool)
    balls, may = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
    while len(balls):
        centre = tree.total[balls] / tree.size[balls, None]
        far = np.where(may, (centre ** 2).sum(1)[:, None] - 2 * centre @ entries.T + lengths, np.inf)
        near = far.argmin(1)
        least = far[np.arange(len(balls)), near][:, None]
        slack = 1e-9 * (1 + (centre ** 2).sum(1)[:, None] + lengths)  # for rounding; a spare entry does no harm
        may = far - least <= 2 * tree.radius[balls][:, None] * between[near] + slack
        whole = may.sum(1) == 1
        for b, e in zip(balls[whole], near[whole]):
            code[tree.first[b]:tree.first[b] + tree.size[b]] = e
        np.add.at(count, near[whole], tree.size[balls[whole]])
        np.add.at(total, near[whole], tree.total[balls[whole]])
        leaf = ~whole & (tree.child[balls] == 0)
        for b, open_to in zip(balls[leaf], may[leaf]):
            some, own = np.flatnonzero(open_to), slice(tree.first[b], tree.first[b] + tree.size[b])
            code[own] = some[(squares[some] - points[own] @ twice[some].T).argmin(1)]
            undecided[own] = True
        inner = ~whole & ~leaf
        balls = (tree.child[balls[inner]][:, None] + np.arange(2)).ravel()
        may = np.repeat(may[inner], 2, 0)
    np.add.at(count, code[undecided], 1)
    np.add.at(total, code[undecided], tree.points[undecided])
    return code, count, total


def _as_whole(vectors: pa.Array, size: int) -> np.ndarray:
    """Components times SCALE, rounded down.  Ones so large that a distance could overflow
    count as the largest that cannot (131,071 for 64 components)."""
    most = isqrt(2 ** 60 // size) - 1
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return np.clip(scaled, -most, most).astype(np.int64).reshape(-1, size)


def usable(vector: str | Column, size: int | None = None) -> Column:
    """Whether a vector holds finite numbers only and can be cut into equal parts; with
    ``size`` also whether it has as many components."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    fits = F.size(vector) == size if size else (F.size(vector) > 0) & (F.size(vector) % PARTS == 0)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return F.coalesce(fits & finite, F.lit(False))


def first_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """The rows of the ENTRIES smallest keys, nulls last and equal keys by vector.  Tasks
    send their smallest rows to GROUPS tasks first, so the last one gets a fixed number."""
    by = [F.col(key).asc_nulls_last(), F.col(vector)]
    ranked = vectors.select(key, vector, (F.spark_partition_id() % GROUPS).alias("__group")) \
        .withColumn("__rank", F.row_number().over(Window.partitionBy("__group").orderBy(*by)))
    return ranked.filter(F.col("__rank") <= ENTRIES).orderBy(*by).limit(ENTRIES).select(vector)


def _planted(vectors: DataFrame, vector: str, size: int) -> DataFrame:
    """One row for each block of vectors: the other columns of its rows, and the trees."""
    others = [c for c in vectors.columns if c != vector]
    row = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in vectors.select(*others).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            whole = _as_whole(table.column(vector).chunk(0), size)
            trees = [plant(part) for part in np.split(whole, PARTS, 1)]
            fields = [pa.array([np.ravel(getattr(t, f)).astype(kind.to_pandas_dtype()) for t in trees], pa.list_(kind))
                      for f, kind in TYPES.items()]
            rows = pa.StructArray.from_arrays([table.column(c).chunk(0) for c in others], others)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                     for x in (rows, pa.StructArray.from_arrays(fields, list(TYPES)))]
            return pa.RecordBatch.from_arrays(lists, ["rows", "trees"])

        waiting, n = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                waiting.append(batch.slice(at, BLOCK))
                n += waiting[-1].num_rows
                if n >= BLOCK:
                    table = pa.Table.from_batches(waiting)
                    yield block(table.slice(0, BLOCK))
                    waiting, n = table.slice(BLOCK).to_batches(), n - BLOCK
        if n:
            yield block(pa.Table.from_batches(waiting))

    return vectors.mapInArrow(run, f"rows array<struct<{row}>>, trees array<{TREE}>")


def _trees(value: pa.ListScalar, width: int) -> list[Tree]:
    fields = value.values
    columns = [[fields.field(f)[i].values.to_numpy() for f in TYPES] for i in range(len(fields))]
    trees = [Tree(*(c.astype(np.int64) if c.dtype != np.float64 else c for c in column)) for column in columns]
    return [t._replace(points=t.points.reshape(-1, width), total=t.total.reshape(-1, width)) for t in trees]


def _averaged(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its points, rounded down; one without points stays."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for value in batch.column(0):
                for part, tree in enumerate(_trees(value, width)):
                    _, count, total = owners(tree, codebooks[part])
                    sums[part] += np.column_stack([total, count])
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(sums.ravel()[place])], ["place", "value"])

    # at most one row for each number in the codebooks and each count
    found = blocks.select("trees").mapInArrow(run, "place int, value long").groupBy("place").agg(F.sum("value")).collect()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    sums[[r[0] for r in found]] = [r[1] for r in found]
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), codebooks)


def _coded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The rows of all blocks with ``code`` and ``error``."""
    width = codebooks.shape[2]
    row = blocks.schema["rows"].dataType.elementType
    hexes = np.array([f"{i:02x}" for i in range(codebooks.shape[1])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, value in zip(batch.column(0), batch.column(1)):
                n = len(rows.values)
                code, error = np.zeros((PARTS, n), np.int64), np.zeros(n, np.int64)
                for part, tree in enumerate(_trees(value, width)):
                    found, _, _ = owners(tree, codebooks[part])
                    code[part, tree.order] = found
                    error[tree.order] += _squares(tree.points, codebooks[part][found])
                texts = ["".join(x) for x in hexes[code.T].tolist()]
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), pa.array(texts), pa.array(error)],
                                                 [*row.names, "code", "error"])

    return blocks.mapInArrow(run, with_fields(row, "code string, error long"))


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` with ``code`` (two hexadecimal digits a part) and ``error`` (the
    squared distance from the coded vector, in units of 1 / SCALE) in place of the vector, and the
    codebooks: an array of parts, entries and components.

    The codebooks start with the vectors of the smallest keys.  Rows are left out whose vector
    is null, holds a null or a number that is not finite, is empty, cannot be cut into PARTS
    equal parts, or has another size than the first vector.  Repeated keys and rows count as
    often as they occur.  Without usable vectors both results are empty.  Columns called ``code``
    or ``error`` are replaced.
    """
    vectors = vectors.select(*[c for c in vectors.columns if c not in ("code", "error")])
    start = [r[0] for r in first_vectors(vectors.filter(usable(vector)), key, vector).collect()]
    size = len(start[0]) if start else PARTS
    start = pa.array([v for v in start if len(v) == size], pa.list_(pa.float64()))
    codebooks = np.stack(np.split(_as_whole(start, size), PARTS, 1))
    blocks = stored(_planted(vectors.filter(usable(vector, size)), vector, size), "metric-trees")
    if len(start):
        for _ in range(ROUNDS):
            codebooks = _averaged(blocks, codebooks)
    return _coded(blocks, codebooks), codebooks


def digest(codebooks: np.ndarray) -> str:
    """The SHA-256 of all numbers of the codebooks, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
