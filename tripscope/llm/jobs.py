"""Jobs over the ``documents`` table of a data folder, one row per document, and over its
``embeddings`` table, one row per vector.

Each is ``fn(spark, data_dir) -> DataFrame`` and runs an operator of this package with
its production parameters over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import (byte_pairs, hidden_markov, languages, mixing, near_duplicates, perplexity,
                           quality_rules, secrets, sharding, token_counts, vector_codes)
from tripscope.llm.tables import numbered, stored
from tripscope.session import output_root
from tripscope.sources.store import data_key

SHARDS = 24
RANKS = "byte_bpe_multi_50k.tiktoken"
VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
BASE_SECRETS = ["assign", "access", "hex"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return quality_rules.judge_documents(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "n_lines")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle, with row counts of
    the shards at most one apart."""
    return sharding.shard_documents(documents(spark, data_dir), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document: counts of the base kinds and all spans as
    ``kind:start:end``.  The ledger of a data folder is kept between runs, so a later
    run scans new contents only."""
    ledger = f"{output_root(spark)}/secret-ledger/{data_key(data_dir)}"
    found = secrets.scan_documents(documents(spark, data_dir), ledger)
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_SECRETS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_SECRETS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"), "blob")


def _remainder(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, repeats counted, and
    the first slot of the mix that holds it (null if none does).  The mix has one and a
    half times the words of the corpus."""
    docs = numbered(documents(spark, data_dir), "row")  # a doc_id may be null or repeated
    sizes = mixing.measured(docs.withColumn("content", F.xxhash64("text")), "content", "row")
    pieces, total, target = mixing.mix(sizes)
    taken = pieces.groupBy("row") \
        .agg(F.sum(F.col("last") - F.col("first")).alias("taken"), F.min("slot").alias("slot"))
    rows = [(s, total[s], target[s]) for s in total]
    of_source = spark.createDataFrame(rows, "name string, source_size long, target double")
    return sizes.join(taken, "row", "left") \
        .join(of_source, F.struct("source") == F.struct("name"), "left") \
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source", "slot")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of each document: texts that share at least 85 percent
    of their three-word shingles, directly or through others."""
    return near_duplicates.near_duplicates(documents(spark, data_dir), shingle=3, threshold=85)


def token_ids(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of each text's token ids and of the text decoded from them.  The rank
    file is ``ranks_path`` or the multilingual one in the folder TOKENIZER_DIR."""
    ranks = byte_pairs.shared_ranks(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    coded = byte_pairs.encode(documents(spark, data_dir).select("doc_id", "text"), ranks).drop("text")
    return byte_pairs.decode(coded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_totals(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Bytes and tokens of each text, and whether it has more tokens than TOKEN_LIMIT.  The
    vocabulary file is ``vocabulary_path`` or the one in the folder TOKENIZER_DIR."""
    vocabulary = token_counts.shared_vocabulary(spark, vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = documents(spark, data_dir).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return token_counts.count_tokens(docs, vocabulary, keep=["doc_id", "n_bytes"]) \
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document, learned from two thirds of them."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", (_remainder(3) == 1).alias("held_out"))
    model = languages.fit(docs.filter("not held_out").select("text", "lang"))
    return languages.predict(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of each document under a hidden Markov language model learned
    from four fifths of them, beside a unigram model's."""
    docs = documents(spark, data_dir).select("doc_id", "text", (_remainder(5) == 1).alias("held_out"))
    return hidden_markov.score_documents(docs)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The doc_id of documents that reviewers labelled good and not toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet") \
        .filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like trusted text of their language."""
    return perplexity.judge_documents(documents(spark, data_dir), trusted_documents(spark, data_dir))


def vector_codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of each vector of the ``embeddings`` table (vec_id, embedding, label), its
    error and that of all vectors with the same label (null being a label of its own)."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compress(vectors)
    coded = stored(coded, "vector-codes")
    of_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))
