"""Near-duplicate documents by SimHash fingerprints and the generalised pigeonhole principle.

Fingerprints are linked when at most ``distance`` of their 64 bits differ. To find the links, the
bits are cut into parts, each with a threshold of its own: if the thresholds add up to
``distance - parts + 1``, two linked fingerprints differ in some part by no more than its
threshold. Bits that vary together share a part, and the thresholds are those with the lowest
estimate of candidates, by dynamic programming. Fingerprints meet on the bits of a part and are
then compared in full.

Where many fingerprints share the bits of a part, comparing all pairs would be quadratic. These
meet on whole fingerprints with one bit flipped instead: two fingerprints that differ by one or two
bits have such a neighbour in common, and at most 65 have the same one. This finds every link, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.llm.words import folded_words
from trapcast.session import materialize

BITS = 64
SEED = 42
SHINGLE = 3
DISTANCE = 2
# Fingerprints with the same bits in a part that are still compared pair by pair.
PAIRED = 64
# Cost of one row that is sent to look for candidates, in comparisons of two fingerprints.
PROBE_COST = 4.0
# Hashes whose bits are counted at once.
COUNTED = 65_536


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of the word shingles of ``text``: unsigned, zero without words."""
    words = folded_words(text)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), COUNTED):
        octets = hashes[at:at + COUNTED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> Column:
    """A column for ``docs``: the fingerprint of ``text`` as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return simhash(docs[text])


def _together(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many of them have bits i and j both set."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            octets = batch["fp"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            total, n = total + bits.T @ bits, n + len(bits)
        if n:
            yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(total.ravel(), n).astype(np.int64)})

    rows = prints.mapInPandas(products, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(BITS * BITS + 1)
    for r in rows:
        found[r["cell"]] = r["n"]
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def correlated_parts(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of nearly equal size, correlated bits in the same one."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(share * (1 - share)) + 1e-9
    strength = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(strength, 0)
    free, found = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [max(sorted(free), key=lambda b: strength[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < -(-(len(free) + len(group)) // left):
            group.append(max(sorted(free), key=lambda b: strength[b, group].sum()))
            free.remove(group[-1])
        found.append(sorted(group))
    return found


def allocate(costs: list[list[float]], budget: int) -> list[int]:
    """Thresholds from -1 for each part, adding up to ``budget``, with the lowest sum of costs.

    ``costs[i][t + 1]`` is the cost of threshold t in part i; a part with -1 is not searched.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, more in enumerate(part, -1):
                option = (cost + more, [*chosen, t])
                if total + t not in grown or option < grown[total + t]:
                    grown[total + t] = option
        best = grown
    return best[budget][1]


def _mask(bits: list[int]) -> int:
    return int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0])


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that change up to ``most`` of ``bits``."""
    masks = {0}
    for _ in range(most):
        masks |= {m ^ (1 << b) for m in masks for b in bits if not m >> b & 1}
    return [int(x) for x in np.array(sorted(masks), np.uint64).view(np.int64)]


def plan(prints: DataFrame, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """Parts of the bits and their thresholds for the distinct fingerprints ``fp`` of ``prints``.

    Pairs that agree in a part are counted; those that differ there by some bits are estimated from
    this count and the share of set bits. The number of parts is that with the lowest estimate.
    """
    n, together = _together(prints)
    share = np.diag(together) / max(n, 1)
    equal = share ** 2 + (1 - share) ** 2
    options = {m: correlated_parts(n, together, m) for m in range(2, distance + 3)}
    groups = [(m, i, bits) for m, found in options.items() for i, bits in enumerate(found)]
    keys = F.explode(F.array(*(F.struct(F.lit(g).alias("g"), F.col("fp").bitwiseAND(_mask(bits)).alias("k"))
                               for g, (_, _, bits) in enumerate(groups))))
    counts = prints.select(keys.alias("x")).groupBy("x").count()
    pairs = dict(counts.groupBy("x.g").agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2)).collect())
    costs: dict[int, list[list[float]]] = {m: [] for m in options}
    for g, (m, _, bits) in enumerate(groups):
        odds = (1 - equal[bits]) / equal[bits]
        by_distance = [1.0]  # pairs at each distance in this part, in terms of those that agree
        for o in odds:
            by_distance = [a + o * b for a, b in zip([*by_distance, 0.0], [0.0, *by_distance])][:distance + 1]
        agree = max(pairs.get(g, 0.0), n * n / 2 * float(np.prod(equal[bits])))
        costs[m].append([0.0, *(agree * sum(by_distance[:t + 1]) + PROBE_COST * n * len(_flips(bits, t))
                                for t in range(distance + 1))])
    chosen = {m: allocate(costs[m], distance - m + 1) for m in options}
    m = min(options, key=lambda m: sum(c[t + 1] for c, t in zip(costs[m], chosen[m])))
    return [(bits, t) for bits, t in zip(options[m], chosen[m]) if t >= 0]


def _looked_up(parts: list[tuple[list[int], int]]) -> Column:
    """For a fingerprint, the parts and bits under which others look for it or it looks for others."""

    def looks(part: int, bits: list[int], threshold: int) -> Column:
        own = F.col("fp").bitwiseAND(_mask(bits))
        return F.transform(F.array(*map(F.lit, _flips(bits, threshold))), lambda flip: F.struct(
            F.lit(part).alias("part"), own.bitwiseXOR(flip).alias("bits"), (flip == 0).alias("own")))

    return F.flatten(F.array(*(looks(i, bits, t) for i, (bits, t) in enumerate(parts))))


def links(prints: DataFrame, distance: int = DISTANCE, paired: int = PAIRED) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all of the distinct fingerprints ``fp`` within ``distance``.

    Every pair is a link. Among many alike, not each link is returned, but a way from each of them
    to each other over links is.
    """
    if not 1 <= distance <= 2:
        raise ValueError("a flipped bit on each side bridges one or two bits")
    looks = prints.select("fp", F.explode(_looked_up(plan(prints, distance))).alias("x")).select("fp", "x.*")
    many = looks.groupBy("part", "bits").count().where(F.col("count") > paired).select("part", "bits")
    few = looks.join(many, ["part", "bits"], "left_anti")
    own = few.where("own").select("part", "bits", F.col("fp").alias("b"))
    near = few.withColumnRenamed("fp", "a").join(own, ["part", "bits"]).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")
    flips = _flips(list(range(BITS)), 1)
    alike = looks.join(many, ["part", "bits"], "left_semi").select("fp").distinct()
    balls = (alike.select("fp", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
             .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("centre"))
             .agg(F.collect_list("fp").alias("all"), F.min("fp").alias("least")).where(F.size("all") > 1))
    if distance == 1:  # only the centre itself is within one bit of all
        balls = balls.withColumn("least", F.col("centre")).where(F.array_contains("all", F.col("centre")))
    stars = balls.select(F.col("least").alias("a"), F.explode("all").alias("b")).where("a != b")
    return near.unionByName(stars).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for every node of ``a``-``b``.

    Neighbours are hung on the least node around them, in turn for larger and for smaller ones,
    until the edges stay the same. Each round is written, so a lost executor repeats one round.
    """
    spark = edges.sparkSession
    state = lambda e: tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = materialize(spark, edges, "links")
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a and b != m").select(F.col("m").alias("a"), "b").distinct()
        larger = materialize(spark, larger, "links")
        least = larger.groupBy("b").agg(F.min("a").alias("m"))
        hung = larger.join(least, "b").where("a != m").select(F.col("m").alias("a"), F.col("a").alias("b"))
        edges = materialize(spark, hung.unionByName(least.select(F.col("m").alias("a"), "b")).distinct(), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """``key``, ``fp`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the least key that can be reached over links, the row's own included. Rows
    with a null, empty or blank text have fingerprint zero and are linked like all others. Null keys
    keep their rows and count as a component's id only where it has no other key. Columns besides
    ``key`` and ``text`` are left out.
    """
    spark = docs.sparkSession
    rows = materialize(spark, docs.select(F.col(key).alias("k"), fingerprints(docs, text, shingle).alias("fp")),
                       "fingerprints")
    prints = materialize(spark, rows.groupBy("fp").agg(F.min("k").alias("k")), "fingerprints")
    found = connected(links(prints.select("fp"), distance))
    rooted = prints.join(found.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("k").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(F.col("k").alias(key), "fp", "component_id")
