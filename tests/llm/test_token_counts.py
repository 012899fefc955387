"""Token counts against the library that the vocabulary file belongs to."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tripscope.llm import token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    letters = "aábcdeé fgh ijß\n\t12 3'st.,!中 ΣΑΣ̧́ İ<|endoftext|>\x1c\x85\xa0"
    mixed = ["".join(draw.choice(letters) for _ in range(draw.randrange(200))) for _ in range(400)]
    few = ["".join(draw.choice("abcde") for _ in range(n)) for n in (300, 511, 512, 513, 3000)]
    every = ["".join(f"a{chr(c)}b{chr(c)}{chr(c)} " for c in range(at, at + 512) if not 0xD800 <= c < 0xE000)
             for at in range(0, 0x20000, 512)]
    return mixed + few + every + ["", " ", "a" * 3000, "x<|startoftext|><|endoftext|>y <|ENDOFTEXT|>", "ΟΔΟΣ don't we'll"]


def _expected(path, texts):
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("known, at_once", [(500_000, 200_000), (50, 7)])
def test_counts_equal_the_library_s(monkeypatch, path, texts, known, at_once):
    monkeypatch.setattr(token_counts, "KNOWN_PARTS", known)
    monkeypatch.setattr(token_counts, "PARTS_AT_ONCE", at_once)
    some = texts if known > 50 else texts[:120]
    with open(path, encoding="utf-8") as file:
        counter = token_counts.WordPairs(file.read())
    assert counter.count([t.encode() for t in some] + [None]).tolist() == [*_expected(path, some), 0]


def test_rows_and_columns_stay(spark, monkeypatch, path, texts):
    monkeypatch.setattr(token_counts, "SLICE_BYTES", 2000)
    rows = [*enumerate(texts[:200]), (1, texts[1]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' AS n_tokens", "doc_id AS size")
    found = token_counts.count_tokens(docs, token_counts.shared_vocabulary(spark, path))
    assert found.columns == ["doc_id", "text", "size", "n_tokens"]
    expected = _expected(path, [t or "" for _, t in rows])
    assert sorted(map(repr, found.select("doc_id", "n_tokens").collect())) == \
        sorted(f"Row(doc_id={i}, n_tokens={n})" for (i, _), n in zip(rows, expected))
