"""Token counts under a byte-pair vocabulary with word ends.

The vocabulary is a JSON file of the ``tokenizers`` library: a byte-pair model whose last
symbol of a word carries an ending, over texts in lower case without white space.  Texts are
parted at white space and each distinct part is counted once.  New parts are split by the file's
pattern into words, which lie one after another in flat arrays of symbols.  In each round every
word merges all its pairs of lowest rank at once; the symbols that survive are its tokens.
Results equal those of the library.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tripscope.llm.tables import with_fields
from tripscope.llm.wordhash import HashTable

NONE = np.int32(2 ** 31 - 1)
LONG = 512  # words with more bytes are merged by a heap, since each of their rounds would pass over all of them
KNOWN_PARTS = 500_000
PARTS_AT_ONCE = 200_000
SLICE_BYTES = 1 << 24
END, SPECIAL = "\n", "\r"  # stand for the end of a part and for a special token; parts hold neither
# A sigma at the end of a word is no exception here, and Python's own tables may lack the two others.
OTHER_LETTERS = {"\u03a3": "\u03c3", "\ua7cb": "\u0264", "\ua7dc": "\u019b"}


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it prints, else one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class WordPairs:
    """Counts tokens with one vocabulary file, given as JSON text."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        model = file["model"]
        ids, ending = model["vocab"], model["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        letters = _byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.last = np.array([ids[c + ending] for c in letters], np.int64)
        self.made = np.array([ids[a + b] for a, b in merges], np.int64)
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.uint64)
        self.ranks = dict(zip(pairs.tolist(), range(len(pairs))))
        self.rank = HashTable(pairs, np.arange(len(pairs), dtype=np.int32), NONE)
        special = sorted((t["content"] for t in file["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        pattern = file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.pattern = regex.compile(f"{pattern}|{END}|{SPECIAL}")
        self.known: dict[bytes, int] = {}

    def _survivors(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of symbols left of each word; ``symbols`` holds all words in a row."""
        left, word = np.zeros(len(sizes), np.int64), np.arange(len(sizes))
        while len(word):
            starts = np.cumsum(sizes) - sizes
            rank = np.full(len(symbols), NONE)
            rank[:-1] = self.rank(symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:].astype(np.uint64))
            rank[starts + sizes - 1] = NONE
            lowest = np.minimum.reduceat(rank, starts)
            over = lowest == NONE
            left[word[over]] = sizes[over]
            on = np.repeat(~over, sizes)
            symbols, rank, lowest, word, sizes = symbols[on], rank[on], lowest[~over], word[~over], sizes[~over]
            owner = np.repeat(np.arange(len(word)), sizes)
            at = np.flatnonzero(rank == lowest[owner])
            new = np.diff(at, prepend=-2) != 1  # of a row of equal symbols, every other pair is merged
            at = at[(np.arange(len(at)) - np.flatnonzero(new)[np.cumsum(new) - 1]) % 2 == 0]
            symbols[at] = self.made[rank[at]]
            symbols = np.delete(symbols, at + 1)
            sizes = sizes - np.bincount(owner[at], minlength=len(sizes))
        return left

    def _survivors_of_long(self, word: bytes) -> int:
        """The same for one long word, lowest pair first from a heap."""
        symbols = [*self.inner[np.frombuffer(word[:-1], np.uint8)].tolist(), int(self.last[word[-1]])]
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                a, b = symbols[i], symbols[after[i]]
                if (rank := self.ranks.get(a << 32 | b)) is not None:
                    heapq.heappush(heap, (rank, i, a, b))

        for i in range(len(symbols)):
            offer(i)
        count = len(symbols)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i], count = int(self.made[rank]), -1, after[j], count - 1
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return count

    def _learn(self, parts: list[bytes]) -> None:
        """Count the tokens of parts that are not known yet."""
        text = self.special.sub(SPECIAL, END.join(p.decode("utf-8", "replace") for p in parts) + END)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            for capital, small in OTHER_LETTERS.items():
                text = text.replace(capital, small)
        words = self.pattern.findall(text.lower())
        number = {w: i for i, w in enumerate(dict.fromkeys([END, SPECIAL, *words]))}
        coded = [w.encode() for w in number]
        sizes = np.array([len(c) for c in coded], np.int64)
        counts = np.ones(len(coded), np.int64)
        counts[number[END]] = 0
        short = np.flatnonzero((sizes <= LONG) & (np.arange(len(sizes)) > 1))
        data = np.frombuffer(b"".join(coded[i] for i in short), np.uint8)
        symbols, ends = self.inner[data], np.cumsum(sizes[short]) - 1
        symbols[ends] = self.last[data[ends]]
        counts[short] = self._survivors(symbols, sizes[short])
        for i in np.flatnonzero(sizes > LONG):
            counts[i] = self._survivors_of_long(coded[i])
        code = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        upto = np.cumsum(counts[code])[code == number[END]]
        self.known.update(zip(parts, np.diff(upto, prepend=0).tolist()))

    def _counted(self, texts: list[list[bytes]]) -> list[int]:
        """The number of tokens of texts that are given as parts."""
        if new := [p for p in dict.fromkeys(chain.from_iterable(texts)) if p not in self.known]:
            if len(self.known) + len(new) > KNOWN_PARTS:
                self.known.clear()
                new = list(dict.fromkeys(chain.from_iterable(texts)))
            self._learn(new)
        return [sum(map(self.known.__getitem__, parts)) for parts in texts]

    def count(self, texts: Sequence[bytes | None]) -> np.ndarray:
        """The number of tokens of each UTF-8 text; a null has none."""
        totals = np.zeros(len(texts), np.int64)
        which, waiting, n = [], [], 0
        for i, text in enumerate(texts):
            parts = (text or b"").split()
            for at in range(0, len(parts), PARTS_AT_ONCE):
                which.append(i)
                waiting.append(parts[at:at + PARTS_AT_ONCE])
                n += len(waiting[-1])
                if n >= PARTS_AT_ONCE:
                    np.add.at(totals, which, self._counted(waiting))
                    which, waiting, n = [], [], 0
        if waiting:
            np.add.at(totals, which, self._counted(waiting))
        return totals


_built: dict[int, WordPairs] = {}


def _counter(vocabulary) -> WordPairs:
    """One counter a worker process and broadcast value."""
    key = id(vocabulary.value)
    if key not in _built:
        _built.clear()
        _built[key] = WordPairs(vocabulary.value)
    return _built[key]


def shared_vocabulary(spark: SparkSession, path: str):
    """The text of a vocabulary file (a few MB) for every executor."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def count_tokens(documents: DataFrame, vocabulary, text: str = "text", out: str = "n_tokens",
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``out``, the number of tokens of each whole text.

    No begin or end tokens are added; a special token written out in a text counts as one.
    A null or empty text has none.  Every row is counted on its own, so repeated rows and
    ids stay.  ``keep`` names the columns to return besides (all by default); one that is
    called ``out`` already is replaced.
    """
    others = [c for c in (documents.columns if keep is None else keep) if c != out]
    schema = with_fields(documents.select(*others).schema, f"`{out}` long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            counts, rows = [], max(1, SLICE_BYTES * batch.num_rows // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, rows):
                counts.append(counter.count(batch.column(len(others)).slice(at, rows).cast(pa.binary()).to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate([np.empty(0, np.int64), *counts]))],
                                             [*others, out])

    return documents.select(*others, documents[text].alias("__text")).mapInArrow(run, schema)
