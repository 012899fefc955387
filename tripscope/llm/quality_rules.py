"""Quality rules for documents: a table of thresholds compiled into one projection.

``measures`` gives the counts of a text, ``RULES`` names the ratio of two of them and
the range in which a document passes.  ``verdict`` turns any such table into one
Boolean column, so adding a rule is adding a row.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.columns import let, positions, text_or_empty, words

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
the of and to in is that for it with as was on are be by this at from or an have not but
der die das und ist nicht ein eine den dem des zu mit von auf für im sich auch als
le la les et est un une des du de en que qui dans pour pas sur au avec par
el los las y es una que del por con para se no su lo como más al
""".split()

WINDOW = 3


class Rule(NamedTuple):
    """A document passes if ``low <= part / whole <= high``.  With ``languages`` the rule
    holds for documents of these languages, and of an unknown one (null), only."""
    name: str
    part: str
    whole: str
    low: float
    high: float
    languages: tuple[str, ...] = ()


RULES = [
    Rule("mean word length", "word_chars", "n_words", 2.0, 14.0),
    Rule("symbols per word", "n_symbols", "n_words", 0.0, 0.15),
    Rule("stop words", "n_stop_words", "n_words", 0.08, 1.0, ("en", "de", "fr", "es")),
    Rule("repeated lines", "n_dup_lines", "n_lines", 0.0, 0.5),
]


def _repeated_words(hashed: Column) -> Column:
    """Words inside a window of WINDOW words that the text holds at least twice."""
    windows = F.transform(positions(F.size(hashed) - (WINDOW - 1)), lambda i: F.struct(
        F.xxhash64(*[F.get(hashed, i + k) for k in range(WINDOW)]).alias("key"), i.alias("at")))

    def places(s: Column) -> Column:
        same = lambda x, i: (F.get(s, i)["key"] == x["key"])
        return F.sort_array(F.transform(
            F.filter(s, lambda x, i: F.coalesce(same(x, i + 1), F.lit(False)) | F.coalesce(same(x, i - 1), F.lit(False))),
            lambda x: x["at"]))

    def covered(acc: Column, at: Column) -> Column:
        return F.struct((acc["n"] + at + WINDOW - F.greatest(acc["end"], at)).alias("n"),
                        (at + WINDOW).alias("end"))

    return let(windows, lambda w: F.when(
        F.size(F.array_distinct(F.transform(w, lambda x: x["key"]))) == F.size(w), F.lit(0)).otherwise(
        F.aggregate(let(F.sort_array(w), places), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                    covered, lambda acc: acc["n"])))


def measures(text: str | Column = "text") -> list[Column]:
    """The counts that rules refer to; a null or empty text has 0 in each."""
    text = text_or_empty(text)
    counted = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        let(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).cast("long").alias("n_repeat_words")))
    lines = let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")
    return [counted.alias("__words"), lines.alias("__lines"), symbols.alias("n_symbols")]


def verdict(rules: list[Rule] = RULES) -> Column:
    """True where every rule of the table holds; a ratio with nothing below the line is 0."""
    def holds(r: Rule) -> Column:
        whole = F.col(r.whole)
        passed = F.when(whole > 0, F.col(r.part) / whole).otherwise(F.lit(0.0)).between(r.low, r.high)
        return passed | ~F.coalesce(F.col("lang"), F.lit(r.languages[0])).isin(*r.languages) if r.languages else passed

    return reduce(lambda a, b: a & b, map(holds, rules), F.lit(True))


def judge_documents(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Counts and verdict per document, in one pass without a shuffle.

    ``base_failed``: fewer than 50 words, or more than half of the words lie in
    repeated three-word windows.  ``kept``: not base_failed, and all rules hold.
    Every row gives one row, whatever its nulls; other columns are ignored.
    """
    counted = documents.select("doc_id", "lang", *measures("text")).select("doc_id", "lang", "__words.*", "__lines.*", "n_symbols")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules)).drop("lang")
