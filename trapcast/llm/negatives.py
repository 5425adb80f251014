"""Hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Anchors that point the same way are put into a cluster. For each cluster the candidates are sorted
once by an upper bound on their inner product with any member: with the angle between candidate and
centre, less the widest angle between a member and the centre, no member can score higher. Every
member walks this shared list from the top and stops when the bound certifies that nothing further
on can change its result. Candidates stay where they are read; anchors come to them in blocks of
bounded size, and only the best rows of each task are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trapcast.session import materialize

# Positives of each anchor, and negatives of each positive.
POSITIVES = 5
NEGATIVES = 3
# A negative scores at least and at most these percentages of the positive.
BAND = (50, 95)
# Anchors that are sent to the tasks at once, members of a cluster, and candidates sorted at once.
ANCHORS = 32_768
MEMBERS = 256
CANDIDATES = 16_384
# Candidates scored between two looks at the bound.
STEP = 1_024


def usable(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows without a null or a component that isn't finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(key).cast("bigint").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of one matrix, shorter ones followed by zeros."""
    found = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        found[i, :len(v)] = v
    return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def clusters(vectors: np.ndarray, members: int = MEMBERS, rounds: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector its cluster; for each cluster its centre and the widest angle to a member."""
    units, count = _unit(vectors), max(1, len(vectors) // members)
    centres = units[np.linspace(0, len(units) - 1, count).astype(int)]
    for _ in range(rounds):
        own = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        centres = np.where(sums.any(axis=1, keepdims=True), _unit(sums), centres)
    own = np.argmax(units @ centres.T, axis=1)
    widest = np.zeros(count)
    np.maximum.at(widest, own, np.arccos(np.clip((units * centres[own]).sum(axis=1), -1, 1)))
    return own, centres, widest


class _Best:
    """The best rows so far of each list: those with the highest scores, then the least ids."""

    def __init__(self, lists: int, size: int, floor: np.ndarray):
        self.score = np.full((lists, size), -np.inf)
        self.id = np.zeros((lists, size), np.int64)
        self.floor = floor  # no row below it is wanted

    def needed(self, lists: np.ndarray | slice) -> np.ndarray:
        """The score that a further row must reach."""
        return np.maximum(self.score[lists, -1], self.floor[lists])

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        changed, place = np.unique(lists, return_inverse=True)
        size = self.score.shape[1]
        place = np.concatenate([np.repeat(np.arange(len(changed)), size), place])
        scores = np.concatenate([self.score[changed].ravel(), scores])
        ids = np.concatenate([self.id[changed].ravel(), ids])
        order = np.lexsort((ids, -scores, place))
        begin = np.searchsorted(place[order], np.arange(len(changed)))
        first = order[begin[:, None] + np.arange(size)]
        self.score[changed], self.id[changed] = scores[first], ids[first]


def _search(rows: DataFrame, anchors: pd.DataFrame, width: int, same: bool, size: int) -> DataFrame:
    """The best rows of each task for every list of ``anchors``.

    An anchor has one list for each pair in ``low`` and ``high``, the least and greatest score its rows
    may have. ``same`` asks for rows of the anchor's label, else for those of any other.
    """
    vectors = _matrix(anchors["vector"], width)
    own, centres, widest = clusters(vectors)
    sent = rows.sparkSession.sparkContext.broadcast((
        anchors["id"].to_numpy(), anchors["label"].to_numpy(), vectors, np.stack(anchors["low"]), np.stack(anchors["high"]),
        own, centres, widest))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, labels, vectors, low, high, own, centres, widest = sent.value
        lists = low.shape[1]
        best = _Best(low.size, size, low.ravel())
        lengths = np.linalg.norm(vectors, axis=1)
        for batch in batches:
            for begin in range(0, len(batch), CANDIDATES):
                part = batch.iloc[begin:begin + CANDIDATES]
                found, ids, kinds = _matrix(part["vector"], width), part["id"].to_numpy(), part["label"].to_numpy()
                norms = np.linalg.norm(found, axis=1)
                # Sums of whole numbers are exact in this type, in any order.
                exact = np.float32 if norms.max() * lengths.max() < 2 ** 24 else np.float64
                angles = np.arccos(np.clip(_unit(found) @ centres.T, -1, 1))
                for c in range(len(centres)):
                    members = np.flatnonzero(own == c)
                    # The small additions outweigh rounding, so the bound stays one.
                    bound = norms * (np.cos(np.maximum(angles[:, c] - widest[c] - 1e-6, 0)) + 1e-9)
                    order = np.argsort(-bound)
                    for at in range(0, len(order), STEP):
                        needed = best.needed(slice(None)).reshape(-1, lists)[members].min(axis=1)
                        walking = np.where(bound[order[at]] > 0, lengths[members], 0) * bound[order[at]] + 1e-6 >= needed
                        members, needed = members[walking], needed[walking]
                        if not len(members):
                            break
                        chunk = order[at:at + STEP]
                        scores = vectors[members].astype(exact) @ found[chunk].astype(exact).T
                        m, x = np.nonzero((scores >= needed[:, None]) & ((labels[members][:, None] == kinds[chunk]) == same))
                        scores, m, x = scores[m, x].astype(np.float64), members[m], chunk[x]
                        for i in range(lists):
                            fits = (scores >= best.needed(m * lists + i)) & (scores <= high[m, i]) & (names[m] != ids[x])
                            if fits.any():
                                best.add(m[fits] * lists + i, scores[fits], ids[x[fits]])
        place, rank = np.nonzero(best.score > -np.inf)
        yield pd.DataFrame({"anchor": names[place // lists], "list": place % lists,
                            "id": best.id[place, rank], "score": best.score[place, rank].astype(np.int64)})

    found = rows.mapInPandas(walk, "anchor bigint, list int, id bigint, score bigint")
    order = Window.partitionBy("anchor", "list").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _in_blocks(rows: DataFrame, anchors: DataFrame, width: int, same: bool, size: int, block: int) -> DataFrame:
    """:func:`_search` for all anchors, one written table for each block of them."""
    spark = rows.sparkSession
    blocks = max(1, math.ceil(anchors.count() / block))
    found = None
    for b in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toPandas()
        if len(some):
            part = materialize(spark, _search(rows, some, width, same, size), "negatives")
            found = part if found is None else found.unionByName(part)
    return found if found is not None else spark.createDataFrame([], "anchor bigint, list int, id bigint, score bigint, rank int")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND, block: int = ANCHORS) -> DataFrame:
    """Negatives for each anchor and each of its closest rows of the same label.

    ``rows`` has the columns of :func:`usable`, with vectors of whole numbers; ``is_anchor`` is a
    condition on them. Rows are compared by inner product, the higher first, equal ones by id. A
    negative's score lies within ``band``, in percent of the positive's. Anchors without a positive,
    and positives without a negative, have no row in the result.

    Shorter vectors count as if zeros followed. Of rows that share the id of an anchor, the least one is
    the anchor and none is its own positive; elsewhere each repeated row counts. Scores are exact up to 2^53.
    """
    spark = rows.sparkSession
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    asked = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x")).select("id", "x.*")
    asked = materialize(spark, asked, "anchors")
    anyhow = asked.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    closest = _in_blocks(rows, anyhow, width, True, positives, block)
    limits = closest.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("near"))
    # Whole numbers, so the limits can be rounded to the scores that keep them. Lists without a positive take no row.
    limit = lambda percent, up: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(
        (F.ceil if up else F.floor)(F.get("near", i)["score"] * percent / 100).cast("double"), F.lit(float("inf" if up else "-inf"))))
    banded = asked.join(limits.withColumnRenamed("anchor", "id"), "id").select(
        "id", "label", "vector", limit(band[0], True).alias("low"), limit(band[1], False).alias("high"))
    found = _in_blocks(rows, materialize(spark, banded, "anchors"), width, False, negatives, block)
    pairs = closest.select("anchor", (F.col("rank") - 1).alias("list"), F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor", "list"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
