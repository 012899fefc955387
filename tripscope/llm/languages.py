"""Language identification in two steps: the family, then the language within it.

Both steps decide by one-versus-one linear support vector machines over the shares of
hashed byte trigrams, which are counted over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.tables import stored, with_fields
from tripscope.llm.wordhash import _LOWER, PIECE_BYTES, text_bytes

# Families of common languages by ISO 639-1 code; others form a family of their own.
FAMILIES = {
    "germanic": "en de nl sv da no is af fy lb".split(),
    "romance": "fr es it pt ro ca gl oc".split(),
    "slavic": "ru uk be pl cs sk bg sr hr sl mk".split(),
    "baltic": "lt lv".split(),
    "uralic": "fi et hu".split(),
    "turkic": "tr az kk uz ky tk".split(),
    "semitic": "ar he mt am".split(),
    "indo-aryan": "hi bn ur mr ne gu pa si".split(),
}
SAMPLE = 800  # documents of each language that the machines learn from, at most
PARTS = 64  # a language's documents are ranked in so many parts first
SNIPPET = 80  # each of them also trains by a passage of so many bytes
FEATURES = 1 << 13
STEPS = 150
PENALTY = 1e-3
STEEPNESS = 3.0


def family(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs), lang)


def trigrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(features, texts)`` of pieces of the batch: the feature of each byte trigram
    and the number of its text.  Texts begin and end with a blank; A-Z count as a-z."""
    data, offsets = text_bytes(pc.binary_join_element_wise(
        *(x if isinstance(x, pa.Array) else pa.scalar(x, pa.large_string())
          for x in (" ", column.cast(pa.large_string()).fill_null(""), " ", ""))))
    for at in range(0, max(0, len(data) - 2), PIECE_BYTES):
        part = _LOWER[data[at:at + PIECE_BYTES + 2]].astype(np.uint32)
        code = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        place = np.arange(at, at + len(code))
        text = np.searchsorted(offsets, place, "right") - 1 if len(offsets) < 3 else \
            np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, at, at + len(code))))
        inside = place + 2 < offsets[text + 1]
        yield ((code[inside] * np.uint32(2654435761)) >> np.uint32(32 - 13)).astype(np.int64), text[inside]


def _shares(column: pa.Array) -> np.ndarray:
    out = np.zeros((len(column), FEATURES), np.float32)
    for feature, text in trigrams(column):
        out += np.bincount(text * FEATURES + feature, minlength=out.size).reshape(out.shape)
    return out / np.maximum(out.sum(1, keepdims=True), 1)


def _separate(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine for classes 1 and -1: accelerated gradient
    steps on the squared hinge loss, both classes weighing the same."""
    scale = 1 / np.sqrt(x.mean(0) + 1e-5)
    x = np.c_[x * scale, np.ones(len(x), np.float32)].astype(np.float32)
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    v = np.random.default_rng(0).normal(size=x.shape[1]).astype(np.float32)
    for _ in range(12):
        v = x.T @ (weight * (x @ v))
        top = np.linalg.norm(v)
        v /= top
    step = 1 / (2 * top + PENALTY)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(STEPS):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + step * (2 * x.T @ (weight * y * slack) - PENALTY * ahead)
        ahead, w = new + i / (i + 3) * (new - w), new
    return w[:-1] * scale, float(w[-1])


def _train(keys: dict[str, tuple[list[str], list[str]]]):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        machine = key[0].as_py()
        text = rows.column("text").combine_chunks()
        text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
        y = np.where(np.isin(rows.column("lang").to_pylist(), keys[machine][0]), 1, -1).astype(np.float32)
        middle = pa.array([t[len(t) // 2:len(t) // 2 + SNIPPET] for t in text.to_pylist()], pa.string())
        w, bias = _separate(np.r_[_shares(text), _shares(middle)], np.r_[y, y])
        return pa.table({"machine": [machine], "weights": [w.astype(np.float32).tobytes()], "bias": [bias]})

    return run


def fit(examples: DataFrame) -> dict:
    """Machines for the languages of ``examples`` (text, lang), from at most SAMPLE
    different texts a language.  Each machine is trained in a task of its own."""
    spark = examples.sparkSession
    examples = examples.filter("text is not null and lang is not null")
    drawn = examples.select("lang", F.xxhash64("text").alias("draw")).distinct() \
        .withColumn("part", F.pmod("draw", F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):  # so that no task ranks a whole language
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("draw"))
        drawn = drawn.withColumn("rank", rank).filter(F.col("rank") <= SAMPLE)
    drawn = drawn.select("lang", "draw")
    sample = stored(examples.withColumn("draw", F.xxhash64("text")).join(F.broadcast(drawn), ["lang", "draw"])
                    .dropDuplicates(["lang", "draw"]).select("lang", "text"), "language-sample")
    langs = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    families: dict[str, list[str]] = {}
    for lang in langs:
        families.setdefault(family(lang), []).append(lang)
    sides = {f"{a}|{b}": (families[a], families[b]) for a, b in combinations(families, 2)}
    sides |= {f"{a}|{b}": ([a], [b]) for members in families.values() for a, b in combinations(members, 2)}
    model = {"families": families, "machines": {}}
    if sides:
        rows = [(name, lang) for name, (a, b) in sides.items() for lang in [*a, *b]]
        of = spark.createDataFrame(rows, "machine string, lang string")
        trained = sample.join(F.broadcast(of), "lang").groupBy("machine") \
            .applyInArrow(_train(sides), "machine string, weights binary, bias double").collect()
        model["machines"] = {r["machine"]: (np.frombuffer(r["weights"], np.float32), r["bias"]) for r in trained}
    return model


def _decide(options: list[str], margin: dict[str, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The option with the most duels won, then the largest summed margin, and the
    chance by which it wins its closest duel."""
    votes, least = np.zeros((len(options), n)), np.full((len(options), n), np.inf)
    for (i, a), (j, b) in combinations(enumerate(options), 2):
        m = margin[f"{a}|{b}"]
        for k, own in ((i, m), (j, -m)):
            votes[k] += (own > 0) + np.tanh(own) * 1e-3
            least[k] = np.minimum(least[k], own)
    best = votes.argmax(0)
    return best, 1 / (1 + np.exp(-STEEPNESS * least[best, np.arange(n)]))


def predict(documents: DataFrame, model: dict) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score`` (0 to 1); other columns stay.
    A null text, or one without a letter, is ``und`` with score 0."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)
    others = [c for c in documents.columns if c != "text"]
    schema = with_fields(documents.select(*others).schema, "lang_pred string, score double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        families, machines = shared.value["families"], shared.value["machines"]
        names = list(machines)
        weights = np.stack([machines[m][0] for m in names], 1) if names else np.zeros((FEATURES, 0), np.float32)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                n = batch.num_rows
                sums, count = np.zeros((n, len(names))), np.zeros(n)
                for feature, text in trigrams(batch.column("text")):
                    count += np.bincount(text, minlength=n)
                    for k in range(len(names)):
                        sums[:, k] += np.bincount(text, weights[feature, k], n)
                margin = {m: sums[:, k] / np.maximum(count, 1) + machines[m][1] for k, m in enumerate(names)}
                which, sure = _decide(list(families), margin, n) if families else (np.zeros(n, int), np.zeros(n))
                lang = np.full(n, "und", object)
                for i, members in enumerate(families.values()):
                    best, own = _decide(members, margin, n)
                    lang[which == i] = np.array(members, object)[best[which == i]]
                    sure = np.where(which == i, sure * own, sure)
                letters = batch.column("__letters").to_numpy(zero_copy_only=False).astype(bool)
                lang[~letters], sure[~letters] = "und", 0.0
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(lang, pa.string()),
                                                  pa.array(sure)], [*others, "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.withColumn("__letters", letters).mapInArrow(run, schema)
