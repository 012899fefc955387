"""Periodic runs against a comparison of every word with the one a period later."""

import random

import numpy as np
import pytest

from tripscope.llm import repetition


def _plain(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            s = words[i:j + q]
            if j - i + q >= max(6, 4 * q) and not any(s[p:] == s[:-p] for p in range(1, q)):
                found.append((i, len(s), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _text(draw):
    """Random words with some repeated blocks among them."""
    words = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randrange(100))]
    for _ in range(draw.randrange(3)):
        block = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randrange(1, 12))]
        at = draw.randrange(len(words) + 1)
        words[at:at] = (block * 8)[:draw.randrange(1, 8 * len(block) + 1)]
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_those_of_a_plain_search(seed):
    draw = random.Random(seed)
    texts = [_text(draw) for _ in range(12)]
    texts += texts[:seed % 3]
    sizes = [len(t) for t in texts]
    found = repetition.runs_of(np.array([w for t in texts for w in t], np.int64), np.repeat(np.arange(len(texts)), sizes))
    want = [(start + sum(sizes[:i]), length, period) for i, t in enumerate(texts) for start, length, period in _plain(t)]
    assert list(zip(*(x.tolist() for x in found))) == want


def test_two_words_without_a_cube_have_no_run():
    words = np.array([bin(i).count("1") % 2 for i in range(1 << 13)], np.int64)  # the Thue-Morse sequence
    assert len(repetition.runs_of(words, np.zeros(len(words), np.int64))[0]) == 0


def test_collapsed_texts(spark, monkeypatch):
    monkeypatch.setattr(repetition, "SLICE_BYTES", 300)
    rows = [(1, "so ha ha ha ha ha ha ha end"), (2, "a b a b a b a b a"), (3, " one\n two\ttwo "), (4, None), (4, ""),
            (None, "x " * 5000), (5, "1 2 3 " * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' AS runs", "'old' AS size")
    found = repetition.collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "size", "runs", "collapsed"]
    assert sorted([(r.doc_id, r.collapsed, [tuple(x) for x in r.runs]) for r in found.collect()], key=repr) == sorted([
        (1, "so ha end", [(1, 7, 1)]), (2, "a b", [(0, 9, 2)]), (3, "one two two", []), (4, "", []), (4, "", []),
        (None, "x", [(0, 5000, 1)]), (5, "1 2 3 1 2 3 1 2 3", [])], key=repr)
    assert repetition.run_summaries(docs.limit(0)).count() == 0
