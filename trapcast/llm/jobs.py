"""The corpus operators applied to the tables of a folder, each as a job of ``(spark, base_dir)``."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.llm import bpe, chat, decontaminate, html_text, language, negatives, periodic, quality, scoring, sharding, simhash, substrings
from trapcast.llm.plans import computed_once
from trapcast.session import materialize

SHARDS = 40


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def quality_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for every document."""
    found = quality.with_ledger(_table(spark, base_dir, "documents"))
    base = quality.passes("base")
    return found.select("doc_id", "ledger.n_words", "ledger.word_chars", "ledger.n_symbols", "ledger.n_dup_lines",
                        "ledger.n_repeat_words", (~base).alias("base_failed"), (base & quality.passes("2")).alias("kept"),
                        "ledger.failed")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, and whether it is certain enough to keep the document."""
    docs = _table(spark, base_dir, "documents")
    found = language.identify(docs, *language.fit_pairs(docs))
    return found.select("doc_id", F.col("lang").alias("declared"), "found.language", "found.probability",
                        F.col("found.certain").alias("kept"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every page, from its main text, its markup and its address.

    The byte pairs are learned from the labelled documents, so what a page declares is evidence alone.
    """
    host = language.host_of("url")
    pages = _table(spark, base_dir, "pages").select(
        "page_id", html_text.extracted("html").alias("text"), language.declared_in("html").alias("declared"),
        host.alias("host"), language.suffix_of(host).alias("suffix"))
    found = language.identify(materialize(spark, pages, "page-texts"), *language.fit_pairs(_table(spark, base_dir, "documents")),
                              declared="declared", host="host", suffix="suffix")
    return found.select("page_id", "declared", "host", "suffix", "found.language", "found.probability", F.col("found.certain").alias("kept"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    found = sharding.assign_shards(_table(spark, base_dir, "documents"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_digests(encoded: DataFrame, ranks: dict[bytes, int], *more: str) -> DataFrame:
    """Number of tokens and SHA-256 of ids and decoded bytes for each row of ``encoded``, and columns ``more``."""
    numbers = encoded.sparkSession.sparkContext.broadcast([str(i) for i in range(max(ranks.values()) + 1)])

    @F.pandas_udf("string")
    def digest(column: pd.Series) -> pd.Series:
        text = numbers.value
        return column.map(lambda ids: hashlib.sha256(" ".join([text[i] for i in ids.tolist()]).encode()).hexdigest())

    return bpe.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *more)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and bytes."""
    ranks = bpe.default_ranks()
    return token_digests(bpe.encode(_table(spark, base_dir, "documents"), ranks), ranks)


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    docs = _table(spark, base_dir, "documents")
    found = docs.select("doc_id", decontaminate.occurrences(docs, _table(spark, base_dir, "benchmark")).alias("found"))
    hit = decontaminate.covered(F.col("found"))
    return found.select("doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and the least document it is connected with."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from about six of seven documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = scoring.score_texts(_table(spark, base_dir, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations as read back from their formatted tokens, with digests of all turns and of the loss."""
    ranks = bpe.default_ranks()
    return chat.read_back(chat.format_turns(turns, ranks), ranks).withColumnRenamed("conversation", "conv_id")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", html_text.extracted("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of every document, with digests of all runs and of the text without them."""
    found = computed_once(docs.select("doc_id", periodic.periodic_runs(docs).alias("found")), "found").select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    by_length = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"], r["period"])))
    return found.withColumn("longest", by_length).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", (-F.col("longest.shortness")).alias("length"),
        "longest.period", F.expr("-1000 * longest.shortness div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"), "n_words")


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth embedding and its five closest ones of the same label."""
    return negatives.hard_negatives(negatives.usable(embeddings), F.col("id") % 50 == 0)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document occurs again in the corpus, and a digest of the rest."""
    found = substrings.repeats(_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", F.length("content").cast("bigint").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), F.sha2(substrings.kept(), 256).alias("kept_sha256"))
