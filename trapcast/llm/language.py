"""Identify the language of documents from their text and what is declared around it.

Evidence is combined by Bayes' rule: how likely each language makes the bytes of the text, the
language that its markup declares, the suffix of its address, and what is usual on its host. Host
habits are counted over all documents and smoothed: a host leans on its suffix, a suffix on all
documents, the more the fewer documents it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.llm.plans import computed_once
from trapcast.operators.joins import broadcast_if_small
from trapcast.session import materialize

PAIRS = 1 << 16
# Bytes of a text that are looked up at once.
AT_ONCE = 1 << 20
# Byte pairs of one text that count as independent; the others say the same again.
INDEPENDENT = 50.0
# Documents that a level's own counts need to weigh as much as the level above.
LEAN = 20.0
# Probability that markup declares the right language.
DECLARED_RIGHT = 0.9
# Least probability of the best language.
LEAST_CERTAIN = 0.5
# Share of the labelled texts of a language whose bytes are too unlikely to tell it from an unknown one.
UNLIKELY = 0.001


def declared_in(page: str | Column) -> Column:
    """The language that the ``<html>`` tag of a page declares, without its region; null for none."""
    tag = F.regexp_extract(page, r"(?i)<html(?=\s)([^>]*)>", 1)
    return F.nullif(F.lower(F.regexp_extract(tag, r"""(?i)\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]+)""", 1)), F.lit(""))


def host_of(address: str | Column) -> Column:
    """The host of a web address in small letters, or null."""
    return F.nullif(F.lower(F.regexp_extract(address, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1)), F.lit(""))


def suffix_of(host: str | Column) -> Column:
    """What follows the last dot of a host name; null for numeric addresses and names without a dot."""
    return F.nullif(F.regexp_extract(host, r"\.([^.0-9][^.]*)\.?$", 1), F.lit(""))


def byte_pairs(text: str | None) -> Iterator[np.ndarray]:
    """Numbers of the byte pairs of ``text``, A-Z lowered, in arrays of bounded length."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8).astype(np.uint16)
    for at in range(0, len(data) - 1, AT_ONCE):
        run = data[at:at + AT_ONCE + 1]
        yield (run[:-1] << 8) | run[1:]


def fit_pairs(docs: DataFrame, text: str = "text", label: str = "lang") -> tuple[list[str], np.ndarray, list[float]]:
    """The languages of ``label``, log10 P(byte pair | language), and the least mean of it that a text needs.

    All labelled documents teach; null and empty labels don't. What reaches the driver is one count for
    each pair of bytes and language, and one number for each language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, t in zip(batch["lang"], batch["t"]):
                own = found.setdefault(lang, np.zeros(PAIRS, np.int64))
                for pairs in byte_pairs(t):
                    own += np.bincount(pairs, minlength=PAIRS)
        for lang, own in found.items():
            pairs = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "pair": pairs, "n": own[pairs]})

    rows = (docs.select(F.col(label).alias("lang"), F.col(text).alias("t")).where("lang != '' and t is not null")
            .mapInPandas(count, "lang string, pair int, n bigint").groupBy("lang", "pair").agg(F.sum("n").alias("n")))
    found = rows.toPandas()
    languages = sorted(found["lang"].unique())
    if not languages:
        return [], np.zeros((PAIRS, 0), np.float32), []
    counts = np.full((PAIRS, len(languages)), 0.1)
    counts[found["pair"], found["lang"].map({x: i for i, x in enumerate(languages)})] += found["n"]
    pairs = np.log10(counts / counts.sum(axis=0)).astype(np.float32)
    own = F.get("seen.means", F.array_position(F.array(*map(F.lit, languages)), F.col(label)).cast("int") - 1)
    labelled = docs.where(F.col(label) != "").select(label, text_evidence(docs, languages, pairs, text).alias("seen"))
    least = dict(labelled.groupBy(label).agg(F.percentile_approx(own, UNLIKELY, round(10 / UNLIKELY))).collect())
    return languages, pairs, [least[x] if least.get(x) is not None else 0.0 for x in languages]


def text_evidence(docs: DataFrame, languages: list[str], pairs: np.ndarray, text: str = "text") -> Column:
    """A column for ``docs``: ``means``, the mean log10 P(byte pair) of each language, and the number of ``pairs``.

    The means are null for a text without a pair.
    """
    model = docs.sparkSession.sparkContext.broadcast(pairs)

    @F.pandas_udf("struct<means:array<double>,pairs:bigint>")
    def means(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            total, n = np.zeros(len(languages)), 0
            for seen in byte_pairs(t):
                total, n = total + model.value[seen].sum(axis=0, dtype=np.float64), n + len(seen)
            rows.append(((total / n).tolist() if n else None, n))
        return pd.DataFrame(rows, columns=["means", "pairs"])

    return means(F.col(text))


def _posterior(logs: list[Column]) -> Column:
    """Probabilities that are in proportion to the exponents of ``logs``."""
    most = F.greatest(*logs) if len(logs) > 1 else logs[0]
    odds = [F.exp(x - most) for x in logs]
    total = sum(odds[1:], odds[0])
    return F.array(*(x / total for x in odds))


def identify(docs: DataFrame, languages: list[str], pairs: np.ndarray, least: list[float], text: str = "text",
             declared: str | None = "lang", host: str | None = "source", suffix: str | None = None,
             to: str = "found") -> DataFrame:
    """``docs`` with a struct ``to``: ``language``, its ``probability``, and whether it is ``certain``.

    ``declared``, ``host`` and ``suffix`` name columns of evidence, or are None. Where one is null, or
    declares a language that the model doesn't know, it says nothing. A text without two bytes has
    no language and isn't certain, nor is one whose bytes are less likely in its language than those of
    nearly all texts it was learned from. A short text weighs as much as it has pairs. Without any known language, no row has one. A column that is already called ``to`` is
    replaced.
    """
    columns = [c for c in docs.columns if c != to]
    if not languages:
        none = F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability")
        return docs.select(*(F.col(f"`{c}`") for c in columns), F.struct(*none, F.lit(False).alias("certain")).alias(to))
    part = lambda name: F.col(f"`{name}`").cast("string") if name else F.lit(None).cast("string")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col(text).alias("t"),
                       part(declared).alias("declared"), part(host).alias("host"), part(suffix).alias("suffix"))
    rows = computed_once(rows.withColumn("seen", text_evidence(rows, languages, pairs, "t")).drop("t"), "seen")
    rows = rows.select("*", "seen.means", F.least("seen.pairs", F.lit(INDEPENDENT)).alias("weight")).drop("seen")
    size = float(len(languages))
    likely = [F.col("means")[i] * F.col("weight") * float(np.log(10)) for i in range(len(languages))]
    by_text = rows.where("means is not null").select("host", "suffix", _posterior(likely).alias("p"))
    sums = [F.sum(F.col("p")[i]).alias(f"n{i}") for i in range(len(languages))]
    by_host = materialize(docs.sparkSession, by_text.groupBy("suffix", "host").agg(*sums), "hosts")
    again = [F.sum(f"n{i}").alias(f"n{i}") for i in range(len(languages))]
    counts = lambda row: [row[f"n{i}"] or 0.0 for i in range(len(languages))]
    every = counts(by_host.agg(*again).first())
    overall = [(n + 1) / (sum(every) + size) for n in every]

    def smoothed(prefix: str, above: list[Column], names: str) -> list[Column]:
        own = [F.coalesce(F.col(f"n{i}"), F.lit(0.0)) for i in range(len(languages))]
        total = sum(own[1:], own[0])
        return [((n + LEAN * a) / (total + LEAN)).alias(f"{names}{i}") for i, (n, a) in enumerate(zip(own, above))]

    by_suffix = by_host.where("suffix is not null").groupBy("suffix").agg(*again)
    by_suffix = by_suffix.select("suffix", *smoothed("n", [F.lit(x) for x in overall], "s"))
    above = [F.coalesce(F.col(f"s{i}"), F.lit(overall[i])) for i in range(len(languages))]
    hosts = by_host.join(by_suffix, "suffix", "left").select("suffix", "host", *smoothed("n", above, "h"))
    hosts = hosts.select(F.struct("suffix", "host").alias("known"), F.array(*(f"h{i}" for i in range(len(languages)))).alias("prior"))
    rows = rows.withColumn("place", F.struct("suffix", "host")).join(
        broadcast_if_small(hosts), F.col("place").eqNullSafe(F.col("known")), "left")
    told = F.col("declared").isin(languages)
    logs = [likely[i] + F.log(F.coalesce(F.col("prior")[i], F.lit(overall[i]))) + F.when(
        told, F.log(F.when(F.col("declared") == lang, DECLARED_RIGHT).otherwise((1 - DECLARED_RIGHT) / max(size - 1, 1)))
    ).otherwise(0.0) for i, lang in enumerate(languages)]
    rows = computed_once(rows.withColumn("p", _posterior(logs)), "p")
    best = F.array_position("p", F.array_max("p")).cast("int")
    likely_enough = F.get("means", best - 1) >= F.get(F.array(*map(F.lit, least)), best - 1)
    certain = F.coalesce((F.array_max("p") >= LEAST_CERTAIN) & likely_enough, F.lit(False))
    return rows.select(*(F.col("row")[c].alias(c) for c in columns), F.struct(
        F.get(F.array(*map(F.lit, languages)), best - 1).alias("language"), F.array_max("p").alias("probability"),
        certain.alias("certain")).alias(to))
