"""Periodic runs of words: stretches in which a group of words is said over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
identical), at least LEAST words and TIMES periods long, that no neighbouring word extends.
All runs of a text are found over a grammar of it:

1. Every four-word window of a run occurs again in it, so only stretches of such windows
   are looked at; most texts have none.
2. The words of these stretches are paired again and again, frequent pairs first: every
   pair becomes a symbol of its own, the same one wherever it occurs.  Once no pair occurs
   twice, neighbours are paired in order, so each stretch ends as one symbol.
3. A run lies across the boundary of the smallest symbol that holds it.  The runs across a
   boundary are sought once for each distinct symbol, then moved to all its places.
4. A symbol may cut a run off at its ends; of nested stretches with one period the longest
   is the run.

The texts of a batch share one grammar, so copies are worked on once.  Words are compared
exactly, long stretches by two 31-bit polynomial hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.tables import with_fields

LEAST, TIMES = 6, 4
WINDOW = 4  # with LEAST and TIMES as above, every window of this many words recurs in its run
PRIME, BASES = 2 ** 31 - 1, (1_000_003_769, 1_618_033_991)
PAIRS_AT_ONCE = 1 << 21
SLICE_BYTES = 1 << 22
RUN = "struct<start: long, length: long, period: long>"

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]  # first word, number of words, period


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` items its own number and the numbers 0 to count - 1."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) - (np.cumsum(counts) - counts)[which]


class _Stretches:
    """Compares stretches of one sequence of word ids in constant time."""

    def __init__(self, words: np.ndarray):
        self.words, self.hashes = words, []
        for base in BASES:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                step = int(powers[-1]) * base % PRIME
                powers = np.concatenate([powers, powers * step % PRIME])
            values = (words * (base // 3) + 12345) % PRIME
            self.hashes.append((powers, np.r_[0, np.cumsum(values * powers[:len(words)] % PRIME)]))

    def equal(self, at: np.ndarray, apart: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``at`` equal those ``apart`` words later."""
        same = np.ones(len(at), bool)
        for powers, sums in self.hashes:
            first = (sums[at + size] - sums[at]) % PRIME
            same &= first * powers[apart] % PRIME == (sums[at + apart + size] - sums[at + apart]) % PRIME
        return same

    def extent(self, at: np.ndarray, apart: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on (``step`` 1) or before it (-1) equal the words
        ``apart`` later, one after another, ``most`` at most."""
        found = np.zeros(len(at), np.int64)
        size = 1 << int(most.max(initial=0)).bit_length()
        while size := size >> 1:
            fits = np.flatnonzero(found + size <= most)
            begin = at[fits] + (found[fits] if step > 0 else -found[fits] - size)
            found[fits] += size * self.equal(begin, apart[fits], np.full(len(fits), size))
        return found


def _recurring(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where a window starts that occurs at least twice in its text."""
    n = len(words) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, bool)
    key = text[:n].astype(np.uint64)
    for k in range(WINDOW):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n].astype(np.uint64)
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(n, bool)
    place = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
    return (twice[place] == key) & (text[:n] == text[WINDOW - 1:])


def _chosen(kind: np.ndarray, often: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which pairs become symbols in this round: ``kind`` numbers the distinct pairs,
    ``often`` counts each, ``place`` is where a pair stands.  Of overlapping pairs the
    more frequent one is taken; in a row of equal words every other pair."""
    if often.max(initial=0) < 2:
        new = np.r_[True, np.diff(place) != 1]
        return (np.arange(len(place)) - np.flatnonzero(new)[np.cumsum(new) - 1]) % 2 == 0
    tie = np.arange(len(often), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(8)
    rank = np.where(often > 1, np.frexp(often)[1], 0).astype(np.uint64) << np.uint64(57) | tie
    breaks = np.diff(place) != 1
    first = np.flatnonzero(np.r_[True, (np.diff(kind) != 0) | breaks])
    alike = rank[kind[first]]
    joined = ~np.r_[True, breaks][first]  # follows the pair before it without a gap
    over = np.r_[True, ~joined[1:] | (alike[1:] > alike[:-1])]
    under = np.r_[~joined[1:] | (alike[:-1] > alike[1:]), True]
    size = np.diff(np.r_[first, len(kind)])
    group, inside = _spread(size)
    return (over & under & (often[kind[first]] > 1))[group] & (inside % 2 == 0)


def _symbols(words: np.ndarray, piece: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair the words of each ``piece`` until one symbol is left of it.  ``at`` is a word's
    place in the text.  Yields for each round the number of words of its new symbols, those
    of their left halves, the symbol at each place, and the places."""
    symbol, size = np.unique(words, return_inverse=True)[1].astype(np.int64), np.ones(len(words), np.int64)
    total = int(symbol.max(initial=-1)) + 1
    while len(place := np.flatnonzero(piece[1:] == piece[:-1])):
        pairs = symbol[place] << 32 | symbol[place + 1]
        _, kind, often = np.unique(pairs, return_inverse=True, return_counts=True)
        taken = _chosen(kind, often, place)
        left, kind = place[taken], kind[taken]
        _, first, kind = np.unique(kind, return_index=True, return_inverse=True)
        yield size[left[first]] + size[left[first] + 1], size[left[first]], kind, at[left]
        symbol[left], size[left] = total + kind, size[left] + size[left + 1]
        total += len(first)
        stay = np.ones(len(symbol), bool)
        stay[left + 1] = False
        symbol, size, piece, at = symbol[stay], size[stay], piece[stay], at[stay]


def _across(text: _Stretches, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs across ``middle`` within ``begin`` to ``end``: number of the boundary, first
    word, number of words, period.  Such a run holds two periods on one side of it."""
    words, parts = text.words, []
    periods = (end - begin) // TIMES
    cuts = np.searchsorted(np.cumsum(periods), np.arange(0, periods.sum(), PAIRS_AT_ONCE))
    for a, b in zip(cuts, np.r_[cuts[1:], len(periods)]):
        which, q = _spread(periods[a:b])
        which, q = which + a, q + 1
        for start in (middle[which], middle[which] - 2 * q):
            fits = np.flatnonzero((start >= begin[which]) & (start + 2 * q <= end[which]))
            s, p, w = start[fits], q[fits], which[fits]
            likely = (words[s] == words[s + p]) & (words[s + p - 1] == words[s + 2 * p - 1])
            s, p, w = s[likely], p[likely], w[likely]
            square = text.equal(s, p, p)
            s, p, w = s[square], p[square], w[square]
            before = text.extent(s, p, s - begin[w], -1)
            after = text.extent(s + p, p, end[w] - s - 2 * p, 1)
            first, length = s - before, before + 2 * p + after
            whole = (length >= np.maximum(LEAST, TIMES * p)) & (first < middle[w]) & (first + length > middle[w])
            parts.append(np.stack([w, first, length, p])[:, whole])
    found = np.concatenate(parts, 1) if parts else np.empty((4, 0), np.int64)
    found = found[:, np.lexsort(found[::-1])]
    fresh = np.r_[True, (np.diff(found[:3]) != 0).any(0)][:found.shape[1]]  # the smallest period of each stretch
    return tuple(found[:, fresh])


def runs_of(words: np.ndarray, text: np.ndarray) -> Runs:
    """All runs in ``words``, a row of word ids with the number of the ``text`` that each
    belongs to, in order of first word and period."""
    marks = np.r_[False, _recurring(words, text), False]
    opened, closed = np.flatnonzero(marks[1:] & ~marks[:-1]), np.flatnonzero(marks[:-1] & ~marks[1:])
    size = closed - opened + WINDOW - 1
    opened, size = opened[size >= LEAST], size[size >= LEAST]
    piece, inside = _spread(size)
    at = opened[piece] + inside
    stretches, parts = _Stretches(words) if len(at) else None, []
    for whole, left, symbol, places in _symbols(words[at], piece, at):
        order = np.argsort(symbol, kind="stable")
        often = np.bincount(symbol, minlength=len(whole))
        begin = np.cumsum(often) - often
        large = np.flatnonzero(whole >= LEAST)
        first = places[order[begin[large]]]
        which, start, length, period = _across(stretches, first, first + left[large], first + whole[large])
        copy, k = _spread(often[large[which]])
        moved = places[order[begin[large[which]][copy] + k]] - first[which][copy]
        parts.append(np.stack([period[copy], start[copy] + moved, length[copy]]))
    found = np.concatenate(parts, 1) if parts else np.empty((3, 0), np.int64)
    period, start, length = found[:, np.lexsort((-found[2], found[1], found[0]))]
    reach = start + length + period * (len(words) + 1)  # grows with the period, so groups stay apart
    longest = reach > np.r_[-1, np.maximum.accumulate(reach)[:-1]] if len(reach) else np.zeros(0, bool)
    period, start, length = period[longest], start[longest], length[longest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def said_again(runs: Runs, n: int) -> np.ndarray:
    """Which of ``n`` words a run holds after its first period."""
    start, length, period = runs
    change = np.bincount(start + period, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _collapsed(texts: list[bytes | None]) -> tuple[np.ndarray, Runs, list[bytes]]:
    """For a batch of texts: runs of each, all runs, and the texts without the words said again."""
    split = [(t or b"").split() for t in texts]  # at space, tab, line feed, \v, \f and carriage return
    sizes = np.array([len(s) for s in split], np.int64)
    known: dict[bytes, int] = {}
    numbers, number = count(), known.setdefault
    ids = np.concatenate([np.fromiter(map(number, s, numbers), np.int64, len(s)) for s in split])
    ends = np.cumsum(sizes)
    runs = runs_of(ids, np.repeat(np.arange(len(split)), sizes))
    owner = np.searchsorted(ends, runs[0], "right")
    again = said_again(runs, len(ids))
    out = [b" ".join(s) for s in split]
    for i in np.unique(owner).tolist():
        out[i] = b" ".join(compress(split[i], ~again[ends[i] - sizes[i]:ends[i]]))
    return np.bincount(owner, minlength=len(split)), (runs[0] - (ends - sizes)[owner], runs[1], runs[2]), out


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about SLICE_BYTES each, one row at least."""
    at, rows = 0, max(1, SLICE_BYTES * batch.num_rows // max(1, batch.nbytes))
    while at < batch.num_rows:
        yield batch.slice(at, rows)
        at += rows


def collapse_runs(documents: DataFrame, text: str = "text", runs: str = "runs", out: str = "collapsed") -> DataFrame:
    """Add the periodic runs of each whole text and the text without their repetitions.

    ``runs`` lists each run's first word (numbered from 0), number of words and period, in
    order of first word and period.  ``out`` holds the words that stay, parted by single
    spaces: a word goes if any run holds it after the run's first period.  A null, empty or
    blank text has no runs and collapses to an empty one.  Every row is treated on its own,
    so repeated rows and ids are kept; a column already called ``runs`` or ``out`` is replaced
    (``out`` may be the text's own column).
    """
    others = [c for c in documents.columns if c not in (runs, out)]
    schema = with_fields(documents.select(*others).schema, f"`{runs}` array<{RUN}>, `{out}` string")
    given = documents.select(*others, *([] if text in others else [text]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _slices(whole):
                counts, found, texts = _collapsed(batch.column(text).cast(pa.binary()).to_pylist())
                fields = pa.StructArray.from_arrays([pa.array(x) for x in found], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), fields)
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], lists, pa.array(texts, pa.string())],
                                                 [*others, runs, out])

    return given.mapInArrow(run, schema)


def strongest(runs: str | Column) -> Column:
    """The run with the most repetitions for its period; the first one of equals, null without runs."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    return F.aggregate(runs, F.get(runs, F.lit(0)),
                       lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))


def run_summaries(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): the number of periodic runs, the
    strongest one with its number of repetitions in thousandths, and digests of all runs and of
    the collapsed text.  A text without runs has nulls for the strongest one."""
    found = collapse_runs(documents.select("doc_id", "text"), out="text").withColumn("best", strongest("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("text", 256).alias("collapsed_sha256"))
