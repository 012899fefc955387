"""The array code behind the operators, against plain versions and other libraries."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tripscope.llm import byte_pairs, hidden_markov, near_duplicates
from tripscope.llm.wordhash import HashTable, hashed_words

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", None, " ", "a", " x  y\x1c\x1d z\x85", "don't we'll  \n\n  x\t", "naïve café 東京都 😀😀 ١٢٣ ½",
       "a" * 3000, "ab" * 700 + " " + "!?" * 500, "x \r\n\x0b\x0c y", "\x00\x01", "Ǻ" * 300]


def _coders():
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_pairs.BytePairs(ranks), tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_a_sequential_encoder_and_decodes_back():
    own, other = _coders()
    draw = random.Random(4)
    letters = "aábcdeé fgh  ijß\n\t12 3'st.,!中の  "
    texts = ODD + ["".join(draw.choice(letters) for _ in range(draw.randrange(200))) for _ in range(300)]
    ids, counts = own.encode(texts)
    assert counts.sum() == len(ids)
    for text, part in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert part.tolist() == other.encode_ordinary(text or "")
        assert own.decode(part)[0].tobytes().decode() == (text or "")


def test_encoding_survives_forgetting_pieces(monkeypatch):
    own, other = _coders()
    monkeypatch.setattr(byte_pairs, "KNOWN_PIECES", 20)
    monkeypatch.setattr(byte_pairs, "PIECES_AT_ONCE", 7)
    texts = [f"word{i} other{i % 3} and some more text {i}" for i in range(50)]
    ids, counts = own.encode(texts)
    assert ids.tolist() == [x for t in texts for x in other.encode_ordinary(t)]


def test_words_are_hashed_alike_wherever_they_stand(monkeypatch):
    monkeypatch.setattr("tripscope.llm.wordhash.PIECE_BYTES", 64)
    draw = random.Random(1)
    vocabulary = ["a", "B", "ünd", "the", "x" * 200, "É", "é", " q"]
    texts = [draw.choice([" ", "\n", ""]).join([]) if i % 7 == 0 else
             draw.choice(" \t\x0b").join(draw.choice(vocabulary) for _ in range(draw.randrange(40))) for i in range(60)]
    hashes, counts, tails = hashed_words(pa.array([*texts, None]), with_ends=True)
    plain = [w for t in texts for w in __import__("re").split(r"[\x20\x09-\x0D]+", t) if w]
    assert counts.sum() == len(plain) == len(hashes) and counts[-1] == 0
    fold = [w.translate({i: i + 32 for i in range(65, 91)}) for w in plain]
    of = {}
    for w, h in zip(fold, hashes.tolist()):
        assert of.setdefault(w, h) == h
    assert len(set(of.values())) == len(of)
    assert tails.tolist() == [(0 if len(b) < 2 else b[-2]) * 256 + b[-1] for b in (w.encode() for w in fold)]


@pytest.mark.parametrize("n", [0, 1, 5, 3000])
def test_hash_table(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64)
    keys[:1] = 0
    table = HashTable(keys, np.arange(n), -1)
    asked = np.r_[keys, np.array([12345, 99], np.uint64)]
    assert table(asked).tolist() == [*range(n), -1, -1]


def test_likelihood_is_the_sum_over_all_state_paths():
    draw = np.random.default_rng(0)
    k, m = hidden_markov.STATES, hidden_markov.SYMBOLS
    chain = hidden_markov.Chain.from_counts(draw.uniform(0, 5, k + k * k + k * m))
    texts = [np.array(t, np.uint16) for t in ([3], [1, 2], [5, 5, 0, 2047], [7, 1, 7])]
    for text, got in zip(texts, chain.likelihoods(texts)):
        paths = np.array(np.meshgrid(*[range(k)] * len(text))).reshape(len(text), -1)
        p = chain.start[paths[0]] * chain.emit[text[0], paths[0]]
        for t in range(1, len(text)):
            p = p * chain.move[paths[t - 1], paths[t]] * chain.emit[text[t], paths[t]]
        assert got == pytest.approx(np.log10(p.sum()))


def test_expected_counts_raise_the_likelihood_and_keep_totals():
    draw = np.random.default_rng(1)
    texts = [draw.integers(0, 6, n).astype(np.uint16) for n in (1, 4, 30, 700, 2)]
    k = hidden_markov.STATES
    chain = hidden_markov.Chain.from_counts(draw.uniform(0, 5, k + k * k + k * hidden_markov.SYMBOLS))
    counts = chain.expected(texts)
    assert counts[k + k * k:].sum() == pytest.approx(737)
    assert counts[:k].sum() == pytest.approx(5)
    assert counts[k:k + k * k].sum() == pytest.approx(737 - 5)
    better = hidden_markov.Chain.from_counts(counts)
    assert better.likelihoods(texts).sum() > chain.likelihoods(texts).sum()


@pytest.mark.parametrize("segment", [1, 3, 50])
def test_segments_change_no_expected_count(monkeypatch, segment):
    draw = np.random.default_rng(4)
    texts = [draw.integers(0, 6, n).astype(np.uint16) for n in (1, 40, 7, 151, 100, 3)]
    k = hidden_markov.STATES
    chain = hidden_markov.Chain.from_counts(draw.uniform(0, 5, k + k * k + k * hidden_markov.SYMBOLS))
    whole = chain.sums(texts)
    assert whole[-1] == pytest.approx(chain.likelihoods(texts).sum())
    monkeypatch.setattr(hidden_markov, "SEGMENT", segment)
    assert chain.sums(texts) == pytest.approx(whole)


def test_sketches_estimate_high_similarities():
    draw = np.random.default_rng(2)
    whole = draw.integers(0, 1 << 63, 2000, dtype=np.uint64)
    sets = [np.sort(whole), np.sort(whole[:1900]), np.sort(draw.integers(0, 1 << 63, 1500, dtype=np.uint64))]
    a, b, c = near_duplicates.odd_sketches(np.stack([near_duplicates.signature(s) for s in sets]))
    differ = lambda x, y: int(np.unpackbits(x ^ y).sum())
    assert differ(a, b) < near_duplicates.most_different_bits(0.85) < differ(a, c)
