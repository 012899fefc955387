"""Vector codes against a plain fit with all distances."""

import hashlib
import tempfile

import numpy as np
import pytest

from tripscope.llm import jobs, vector_codes


@pytest.mark.parametrize("n, width, most", [(1, 4, 9), (40, 3, 2), (900, 4, 100), (700, 2, 0), (900, 4, 10 ** 7)])
def test_trees_find_the_nearest_entry_of_every_point(monkeypatch, n, width, most):
    monkeypatch.setattr(vector_codes, "LEAF", 8)
    draw = np.random.default_rng(n)
    points, entries = draw.integers(-most, most + 1, (n, width)), draw.integers(-most, most + 1, (60, width))
    tree = vector_codes.plant(points)
    assert (tree.points == points[tree.order]).all() and sorted(tree.order) == list(range(n))
    code, count, total = vector_codes.owners(tree, entries)
    nearest = ((tree.points[:, None] - entries) ** 2).sum(-1).argmin(1)
    assert code.tolist() == nearest.tolist() and count.tolist() == np.bincount(nearest, minlength=60).tolist()
    assert (total == [tree.points[nearest == i].sum(0) for i in range(60)]).all()


def _plain(rows):
    """The codes by comparing every part with every entry."""
    kept = [r for r in rows if r[1] is not None and len(r[1]) == 8 and all(x is not None and np.isfinite(x) for x in r[1])]
    parts = np.floor(np.array([r[1] for r in kept]) * 1024).astype(int).reshape(-1, 4, 2)
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, kept[i][1]))[:256]
    books = [parts[order, p] for p in range(4)]
    nearest = lambda: [((parts[:, p, None] - books[p]) ** 2).sum(-1).argmin(1) for p in range(4)]
    for _ in range(4):
        for p, near in enumerate(nearest()):
            books[p] = np.array([parts[near == i, p].sum(0) // max(1, (near == i).sum()) if (near == i).any() else e
                                 for i, e in enumerate(books[p])])
    codes = np.array(nearest()).T
    errors = [sum(((parts[i, p] - books[p][c]) ** 2).sum() for p, c in enumerate(code)) for i, code in enumerate(codes)]
    sha = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    of_label = lambda x: sum(e for e, r in zip(errors, kept) if r[2] == x)
    return [(r[0], "".join(f"{c:02x}" for c in code), e, of_label(r[2]), sha) for r, code, e in zip(kept, codes, errors)]


@pytest.mark.parametrize("n", [0, 3, 700])
def test_vector_codes(spark, monkeypatch, n):
    monkeypatch.setattr(vector_codes, "BLOCK", 90)
    monkeypatch.setattr(vector_codes, "LEAF", 10)
    draw = np.random.default_rng(n)
    vector = lambda: np.float32(draw.normal(size=8) * 0.2).tolist()
    rows = [(5 * i % 701, vector(), i % 3) for i in range(n)]
    if n > 3:
        odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0] * 7, [1.0] * 12]
        rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
        rows += [(None, vector(), None), (1, vector(), None), rows[0], rows[0]]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3) \
        .write.parquet(f"{folder}/embeddings.parquet")
    found = [tuple(r) for r in jobs.vector_codes_of_embeddings(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(_plain(rows) if n else [], key=repr)
