"""Secret scanning with a ledger of scanned contents.

Each version of a document is addressed by the SHA-256 of its text.  The ledger holds
the findings per content and rule version, so a run scans only contents that this
rule table has not seen and joins the findings back to every document with that text.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.columns import let, text_or_empty
from tripscope.llm.tables import stored
from tripscope.sources.store import exists


class Secret(NamedTuple):
    """A pattern; of its matches only those with ``shortest`` characters or more in
    ``group`` count (0: the whole match)."""
    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


# A private key runs from its BEGIN line over header and base64 lines to its END line.  The
# lines may be quoted, indented, commented out or joined by a written \n.  Without an END line the
# key ends with its base64 lines: runs of 24 characters or more and a shorter last line.
# Possessive repeats keep the matcher from recursing over long keys.
_GAP = r"""(?:\\++[nrt]?|[\s"'+,>#*|;-])"""
_HEADER = rf"""(?:{_GAP}*+(?:Proc-Type:\x20*+4,[A-Z-]++|DEK-Info:\x20*+[A-Za-z0-9-]++(?:,[0-9A-Fa-f]++)?""" \
          r"""|[A-Z][A-Za-z0-9-]*+:\x20[^\r\n\\]*+(?=[\r\n\\])))*+"""
_TO_END = r"""(?:[A-Za-z0-9+/=\s\\"',>#*|;]++|-(?!----)|\.{2,}+)*+-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----"""
_LINES = rf"""(?:{_GAP}*+[A-Za-z0-9+/]{{24,}}+={{0,2}}+)++""" \
         rf"""(?:{_GAP}++[A-Za-z0-9+/]++(?:={{1,2}}+|(?=["',;\x20\t]*+(?:[\r\n\\]|\z))))?+"""
PRIVATE_KEY = rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_HEADER}(?:{_TO_END}|{_LINES}))?+"

SECRETS = [
    Secret("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
           2, 6),
    # The longest run decides in both, so the least length can stand in the pattern.
    Secret("access", r"AKIA[A-Z0-9]{16,}"),
    Secret("hex", r"[0-9a-f]{24,}"),
    Secret("private_key", PRIVATE_KEY),
    Secret("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Secret("service_token", r"(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})"),
]

SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def rule_version(rules: list[Secret] = SECRETS) -> str:
    """Changes with any change of the table, so that old findings no longer count."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def _spans(text: Column, rule: Secret, rank: int) -> Column:
    """Where the rule matches, from left to right without overlap, in code points.

    The text between the matches (``split``) and the matches themselves alternate,
    so their lengths give every start and end.
    """
    def located(found: Column) -> Column:
        gaps = F.transform(F.split(text, rule.pattern), lambda g: F.length(g))

        def step(acc: Column, pair: Column) -> Column:
            start = acc["at"] + pair["gap"]
            end = start + F.length(pair["match"])
            value = F.regexp_extract(pair["match"], rule.pattern, rule.group) if rule.group else pair["match"]
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                            end.alias("end"))
            return F.struct(end.alias("at"), F.when(F.length(value) >= rule.shortest, F.array_append(acc["spans"], span))
                            .otherwise(acc["spans"]).alias("spans"))

        pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                           lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")), step,
                           lambda acc: acc["spans"])

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
               lambda found: F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(located(found)))


def secret_spans(text: str | Column, rules: list[Secret] = SECRETS) -> Column:
    """All spans of a text by start, then in the order of the rule table."""
    text = text_or_empty(text)
    return F.sort_array(F.concat(*[_spans(text, r, i) for i, r in enumerate(rules)]))


def read_ledger(documents: DataFrame, path: str) -> DataFrame:
    """The ledger's rows: blob, rules (version) and spans; empty before the first scan."""
    spark = documents.sparkSession
    schema = f"blob string, rules string, spans {SPAN}"
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def scan_documents(documents: DataFrame, ledger_path: str, rules: list[Secret] = SECRETS) -> DataFrame:
    """Findings per document: doc_id, blob and spans.

    Contents new to the ledger under this rule version are scanned, one row for each
    content however many documents share it, and appended to the ledger in one Spark
    commit.  A null text counts as empty.  Repeated rows and null ids each keep
    their row.  Running again over the same documents scans nothing.
    """
    version = rule_version(rules)
    blob = F.sha2(text_or_empty("text"), 256)
    paths = stored(documents.select("doc_id", blob.alias("blob")), "secret-paths")
    seen = read_ledger(documents, ledger_path).filter(F.col("rules") == version).select("blob")
    # grouped before the join, so copies of a frequent text are merged before they are shuffled
    unseen = paths.groupBy("blob").agg(F.min(F.struct("doc_id")).alias("first")) \
        .join(seen, "blob", "left_anti").select("first")
    texts = documents.select(F.struct("doc_id").alias("first"), text_or_empty("text").alias("text"))
    fresh = texts.join(unseen.hint("shuffle_hash"), "first", "left_semi") \
        .select(F.sha2("text", 256).alias("blob"), F.lit(version).alias("rules"),
                secret_spans("text", rules).alias("spans"))
    fresh.write.mode("append").parquet(ledger_path)
    found = read_ledger(documents, ledger_path).filter((F.col("rules") == version) & (F.size("spans") > 0)) \
        .dropDuplicates(["blob"]).select("blob", "spans")
    return paths.join(found, "blob", "left") \
        .withColumn("spans", F.coalesce("spans", F.array().cast(SPAN)))


def masked(text: str | Column, spans: str | Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans give one mask."""
    text = text_or_empty(text)
    spans = F.col(spans) if isinstance(spans, str) else spans

    def step(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(span["start"] - acc["at"], F.lit(0)))
        apart = (span["start"] > acc["at"]) | (acc["at"] == 0)
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(acc["out"], gap, F.lit(mask))).otherwise(acc["out"]).alias("out"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
