"""Prepare a corpus for training: from raw documents to token ids.

Each stage reads what the stage before has kept. All but the last return documents with the columns
they came with. Rows with equal or null keys are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.llm import bpe, decontaminate, jobs, language, quality, simhash
from trapcast.session import materialize


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def own_columns(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``found`` with the columns of ``docs`` alone."""
    return found.select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    ledger = unused(docs, "ledger")
    return own_columns(quality.with_ledger(docs, to=ledger).where(quality.passes("2", f"{ledger}.failed")), docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is certain; the model is fitted on the labels of ``docs``."""
    found = unused(docs, "found")
    return own_columns(language.identify(docs, *language.fit_pairs(docs), to=found).where(f"{found}.certain"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least key.

    A row is told from others by key and text, as keys can be null or repeated. Of rows that are equal
    in both, one stays.
    """
    name = unused(docs, "row")
    rows = docs.withColumn(name, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest")))
    first = simhash.near_duplicates(rows, name).select(F.col("component_id").alias(name)).distinct()
    return own_columns(rows.join(first, name, "left_semi").dropDuplicates([name]), docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = unused(docs, "found")
    return own_columns(docs.withColumn(found, decontaminate.occurrences(docs, benchmark)).where(F.size(f"{found}.spans") == 0), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and digests of them and of the text decoded from them.

    The ids are written before they are decoded, so a task never needs a Python worker for each at once.
    """
    ranks = bpe.default_ranks()
    return jobs.token_digests(materialize(spark, bpe.encode(docs, ranks), "token-ids"), ranks, "ids")


STAGES = [
    ("quality rules", keep_quality),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-level BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), "corpus")
    return docs
