"""A hidden Markov language model over whole documents.

Each word has a symbol: the most frequent words one each, all others one of a few
hundred classes by their last two bytes.  A Markov chain over latent states emits the
symbols; within a class, a word has its smoothed share of the class's training words.
The probability of a text is the exact likelihood of its symbols, by the scaled forward
recursion, times the shares of its words.  The number of parameters of the chain is
fixed; the word counts behind the shares grow with the corpus and stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.tables import stored
from tripscope.llm.wordhash import HashTable, hashed_words

STATES = 8
OWN = 1024  # words with a symbol of their own
CLASSES = 1023
END = OWN + CLASSES
SYMBOLS = END + 1
FREQUENT = 1 << 16  # words whose counts every task holds; all others are joined
SEGMENT = 1024  # in training, longer documents are read as segments of so many words, side by side
PARTS = 8  # of the training documents; the chain is renewed after each
RISE = 0.01  # training ends when a pass raises the mean log10 probability of a token by less
BINS = 64  # of word counts, for each doubling


def _class(tails: np.ndarray) -> np.ndarray:
    return tails * 40503 % 65521 % CLASSES


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, _, tails = hashed_words(batch.column("text"), with_ends=True)
        word, at, n = np.unique(words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(_class(tails[at])),
                                          pa.array(n.astype(np.int64))], ["word", "class", "n"])


def _read(shared):
    """Per text: its symbols, what is known of its words without a join, and the rest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        rank = HashTable(v["words"], np.arange(len(v["words"]), dtype=np.int64), -1)
        count, share = np.log10(v["counts"] + 0.5), v["class_log"]
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                words, counts, tails = hashed_words(batch.column("text"), with_ends=True)
                place, kind = rank(words), _class(tails)
                rare, own = place < 0, (place >= 0) & (place < OWN)
                symbols = np.where(own, place, OWN + kind).astype(np.uint16)
                log = np.where(rare, 0.0, count[place] if len(count) else 0.0)
                ends = np.r_[0, np.cumsum(counts)]
                total = lambda x: np.diff(np.r_[0, np.cumsum(x)][ends])
                n = batch.num_rows
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(total(rare))].astype(np.int32)),
                                                 pa.array(words[rare].view(np.int64)))
                tokens = np.insert(symbols, ends[1:], END)
                cuts = ends + np.arange(n + 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), batch.column("doc_id"), batch.column("held_out"),
                    pa.array(counts.astype(np.int64) + 1), pa.array(total(~rare).astype(np.int64)),
                    pa.array(total(log)), pa.array(total(np.where(own, 0.0, log - share[kind]))), lists,
                    pa.array([tokens[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    ["row", "doc_id", "held_out", "n_tokens", "known", "log", "class_log", "rare", "symbols"])
                row += n

    return run


READ = ("row long, doc_id long, held_out boolean, n_tokens long, known long, log double, class_log double, "
        "rare array<long>, symbols binary")


class Chain:
    """Start, transition and emission probabilities."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit  # emit: SYMBOLS x STATES

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Chain":
        """Smoothed shares of expected counts, laid out start, move, emit."""
        start, move, emit = np.split(counts, [STATES, STATES + STATES * STATES])
        start, move, emit = start + 0.1, move.reshape(STATES, STATES) + 0.1, emit.reshape(SYMBOLS, STATES) + 0.01
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of the exact probability of each symbol row; all rows advance together."""
        size = np.array([len(t) for t in texts])
        order = np.argsort(-size, kind="stable")
        flat, begin = np.concatenate(texts), (np.cumsum(size) - size)[order]
        active = np.searchsorted(-size[order], -np.arange(size.max()), "left")
        out, now = np.zeros(len(texts)), np.tile(self.start, (len(texts), 1))
        for t, m in enumerate(active):
            now = (now[:m] @ self.move if t else now[:m]) * self.emit[flat[begin[:m] + t]]
            scale = now.sum(1)
            now /= scale[:, None]
            out[:m] += np.log10(scale)
        result = np.empty(len(texts))
        result[order] = out
        return result

    def _messages(self, parts: list[np.ndarray], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the segments of long texts know of each other: the state probabilities at the
        end of the segment before, and the weight of each state at the end given all that follows.
        ``first`` marks segments that begin a text; a text's segments lie in a row."""
        n = len(parts)
        before, after = np.zeros((n, STATES)), np.ones((n, STATES))
        long = np.flatnonzero(~first | np.r_[~first[1:], False])
        long = long[np.argsort([-len(parts[i]) for i in long], kind="stable")]
        if not len(long):
            return before, after
        size = np.array([len(parts[i]) for i in long])
        flat, begin = np.concatenate([parts[i] for i in long]), np.cumsum(size) - size
        whole = np.where(first[long, None, None], np.eye(STATES), self.move)  # state before to state at the end
        for t, m in enumerate(np.searchsorted(-size, -np.arange(size.max()), "left")):
            now = whole[:m].copy() if t == 0 else (whole[:m].reshape(-1, STATES) @ self.move).reshape(m, STATES, STATES)
            now *= self.emit[flat[begin[:m] + t]][:, None]
            whole[:m] = now if t % 16 else now / now.max((1, 2), keepdims=True)  # before it gets too small for a double
        at = np.empty(n, np.int64)
        at[long] = np.arange(len(long))
        long.sort()
        for i in long:
            if not first[i]:
                now = (self.start if first[i - 1] else before[i - 1]) @ whole[at[i - 1]]
                before[i] = now / now.sum()
        for i in long[::-1]:
            if not first[i]:
                now = whole[at[i]] @ after[i]
                after[i - 1] = now / now.sum()
        return before, after

    def sums(self, texts: list[np.ndarray]) -> np.ndarray:
        """Expected counts of starts, moves and emissions, and the log10 probability of all texts."""
        parts = [t[i:i + SEGMENT] for t in texts for i in range(0, len(t), SEGMENT)]
        first = np.concatenate([np.arange(0, len(t), SEGMENT) == 0 for t in texts])
        before, after = self._messages(parts, first)
        size = np.array([len(p) for p in parts])
        order = np.argsort(-size, kind="stable")
        size, first, before, after = size[order], first[order, None], before[order], after[order]
        flat, begin = np.concatenate([parts[i] for i in order]), np.cumsum(size) - size
        active = np.searchsorted(-size, -np.arange(size.max()), "left")
        ahead, scales, seen, now = [], [], [], np.where(first, self.start, before @ self.move)
        for t, m in enumerate(active):
            seen.append(flat[begin[:m] + t])
            now = (now[:m] @ self.move if t else now[:m]) * self.emit[seen[t]]
            scales.append(now.sum(1)[:, None])
            now = now / scales[t]
            ahead.append(now)
        move, back = np.zeros((STATES, STATES)), np.empty((0, STATES))
        for t in range(len(active) - 1, -1, -1):
            ending = after[len(back):active[t]]
            back = np.concatenate([back, ending / (ahead[t][len(back):] * ending).sum(1, keepdims=True)])
            held = back * self.emit[seen[t]] / scales[t]
            move += (ahead[t - 1][:active[t]] if t else before).T @ held
            ahead[t] *= back
            back = held @ self.move.T
        held, symbols = np.concatenate(ahead), np.concatenate(seen)
        emit = np.stack([np.bincount(symbols, held[:, k], SYMBOLS) for k in range(STATES)], 1)
        return np.concatenate([(ahead[0] * first).sum(0), (move * self.move).ravel(), emit.ravel(),
                               [np.log10(np.concatenate(scales)).sum()]])

    def expected(self, texts: list[np.ndarray]) -> np.ndarray:
        """The expected counts alone."""
        return self.sums(texts)[:-1]


def _symbol_rows(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """The symbol rows of a batch, about a million symbols at a time."""
    some, n = [], 0
    for value in batch.column("symbols"):
        some.append(np.frombuffer(value.as_py(), np.uint16))
        n += len(some[-1])
        if n >= 1 << 20:
            yield some
            some, n = [], 0
    if some:
        yield some


def _expect(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0.0
        for batch in batches:
            for texts in _symbol_rows(batch):
                sums = sums + shared.value.sums(texts)
        if np.ndim(sums):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["at", "n"])

    return run


def learn(read: DataFrame, totals: np.ndarray) -> Chain:
    """Baum-Welch over all training documents.

    ``totals`` counts the symbols of all training texts; the chain starts from them, differing
    at random between states.  The documents are read in PARTS parts, and expected counts are summed
    over the tasks of a part.  After each part its counts replace those of the pass before, so every
    document weighs the same and the chain improves several times a pass.  Passes go on until the
    mean likelihood stops rising.
    """
    spark, context = read.sparkSession, read.sparkSession.sparkContext
    files = sorted(read.inputFiles())
    parts = [spark.read.schema(read.schema).parquet(*files[i::PARTS]).filter("not held_out").select("symbols")
             for i in range(min(PARTS, len(files)))]
    draw = np.random.default_rng(3).uniform(0.5, 1.5, (SYMBOLS, STATES))
    chain = Chain.from_counts(np.concatenate([np.ones(STATES), (np.eye(STATES) * 20 + 1).ravel(), (totals[:, None] * draw).ravel()]))
    sums, level, first_pass = {}, -np.inf, True
    while totals.sum():
        for i, part in enumerate(parts):
            # a fixed number of rows, whatever the corpus
            rows = part.mapInArrow(_expect(context.broadcast(chain)), "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
            sums.pop(i, None)
            if rows.num_rows:
                sums[i] = np.zeros(rows.num_rows)
                sums[i][rows.column("at").to_numpy()] = rows.column("n").to_numpy()
            recent = list(sums.values())[len(sums) // 2 if first_pass else 0:]  # the first parts met a chain that knew little
            if recent:
                chain = Chain.from_counts(sum(recent)[:-1] * len(sums) / len(recent))
        risen, level = sum(s[-1] for s in sums.values()) / totals.sum() - level, sum(s[-1] for s in sums.values()) / totals.sum()
        first_pass = False
        if risen < RISE:
            break
    return chain


def _likely(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = np.concatenate([shared.value.likelihoods(texts) for texts in _symbol_rows(batch)]
                                  or [np.empty(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(done)], [*batch.schema.names[:-1], "chain"])

    return run


def _frequent(counts: DataFrame) -> DataFrame:
    """The most frequent words, FREQUENT at most: those from the least count on that a
    histogram of all counts allows."""
    bins = counts.groupBy(F.floor(F.log2("n") * BINS).alias("bin")).agg(F.count("word").alias("words"))
    upto = Window.partitionBy(F.lit(0)).orderBy(F.desc("bin"))  # some thousand rows
    least = bins.withColumn("upto", F.sum("words").over(upto)).filter(F.col("upto") <= FREQUENT).agg(F.min("bin")).first()[0]
    return counts.select("word", "class", "n").filter(F.floor(F.log2("n") * BINS) >= (least if least is not None else 1 << 30))


def score_documents(documents: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Score every text by a model of those that are not held out.

    ``documents`` has doc_id, text and the Boolean ``held_out``.  Tokens are the words of
    the text (A-Z folded to a-z) and one end.  Returns per row doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (an
    add-one-half unigram model) and score (log10 of the text's probability under
    the chain).  Null and empty texts consist of the end alone.  Without training
    documents every word is unknown.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                 F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = documents.filter("not held_out")
    counts = stored(training.select("text").mapInArrow(_count, "word long, class long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n"), F.min("class").alias("class")), "word-counts")
    ends = training.count()
    words, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    total, known = words + ends, kinds + (ends > 0)
    top = _frequent(counts).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    frequent = {"words": top.column("word").to_numpy().view(np.uint64), "counts": top.column("n").to_numpy()}
    per_class = np.zeros((2, CLASSES))
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("word").alias("v")).collect():
        per_class[:, r["class"]] = r["n"], r["v"]
    own = top.slice(0, OWN)
    np.subtract.at(per_class[0], own.column("class").to_numpy(), own.column("n").to_numpy())
    np.subtract.at(per_class[1], own.column("class").to_numpy(), 1)
    frequent["class_log"] = np.log10(per_class[0] + 0.5 * (per_class[1] + 1))
    read = stored(documents.mapInArrow(_read(spark.sparkContext.broadcast(frequent)), READ), "symbols")
    totals = np.zeros(SYMBOLS)
    totals[:own.num_rows], totals[OWN:END], totals[END] = own.column("n").to_numpy(), per_class[0], ends
    chain = spark.sparkContext.broadcast(learn(read, totals))
    rare = read.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("word").alias("times")) \
        .join(counts.select("word", "n"), "word", "left") \
        .groupBy("row").agg(F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("rare_known"),
                            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"))
    columns = ["row", "doc_id", "held_out", "n_tokens", "known", "log", "class_log"]
    likely = read.select(*columns, "symbols").mapInArrow(
        _likely(chain), READ.split(", rare")[0] + ", chain double")
    end = float(np.log10(ends + 0.5))
    denominator = float(np.log10(total + 0.5 * (known + 1)))
    return likely.join(rare, "row", "left").fillna(0, ["rare_known", "rare_log"]).select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.col("rare_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log") + F.col("rare_log") + end - F.col("n_tokens") * denominator).alias("base_score"),
        (F.col("chain") + F.col("class_log") + F.col("rare_log")).alias("score"))
