"""Passages that occur again anywhere in a corpus, byte by byte, and texts without them.

Every string of ``length`` bytes (a window) that starts twice is found in three steps:

1. A window belongs to the gram in it with the least hash, so equal windows belong to the same gram.
   Neighbouring windows of one gram form a piece of text. Pieces whose gram occurs once can't hold
   a repeated window and go no further; equal pieces are counted and sent once.
2. The pieces of a gram meet in a task. They are indexed in shards, each as a Burrows-Wheeler
   transform over blocks of ``STRIDE`` bytes. The transforms are merged by refining their interleaving:
   each pass orders all suffixes by one block more, and shows where their common prefixes end. After
   ``length / STRIDE`` passes, each interval without such an end holds the places of one window.
3. Windows that start twice go back to all places of their piece.

A gram with very many different pieces, such as the border of a passage that countless texts share,
would fill a task. Its windows are counted one by one in a shuffle instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.session import materialize

LENGTH = 200
GRAM = 40
STRIDE = 50
# Bytes of a text that are cut into pieces at once; grams are told apart by more bits than this takes.
CHUNK = 1 << 18
# Windows of the longest piece; only a text that repeats itself has longer ones.
WINDOWS = 1_000
# Bytes that are indexed as one shard, and bytes whose shards are merged; small ones stay in the caches.
SHARD = 1 << 17
BLOCK = 1 << 18
# Bytes of the pieces of one gram that a task can still merge; it needs about 200 times as much memory. Beyond
# that the windows are counted, which sends a row for each of them.
CROWDED = 1 << 21
# Values that hold at least one in so many rows are joined by broadcast, so there are at most that many.
FREQUENT = 10_000

FACTOR = np.uint64(0x9E3779B97F4A7C15)
SPAN = "struct<start:int,stop:int>"
# A row of the corpus, known by two hashes of its key and text.
ROW = ["row", "check"]


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse modulo 2^64."""
    inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
    steps = np.ones((2, 2 * CHUNK), np.uint64)
    steps[0, 1:], steps[1, 1:] = FACTOR, inverse
    return tuple(np.multiply.accumulate(steps, axis=1))


def _sums(octets: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any part can be taken."""
    found = np.zeros(len(octets) + 1, np.uint64)
    np.cumsum((octets + np.uint64(1)) * _powers()[0][:len(octets)], out=found[1:])
    return found


def _hashes(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    found = (sums[stop] - sums[start]) * _powers()[1][start]
    found = (found ^ (found >> np.uint64(32))) * FACTOR
    return found ^ (found >> np.uint64(29))


def _grams(octets: np.ndarray, size: int) -> np.ndarray:
    """The hash of each ``size`` neighbouring bytes."""
    found = []
    for begin in range(0, len(octets) - size + 1, CHUNK):
        sums = _sums(octets[begin:begin + CHUNK + size - 1])
        place = np.arange(len(sums) - size)
        found.append(_hashes(sums, place, place + size))
    return np.concatenate(found)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def pieces(text: bytes, length: int = LENGTH, gram: int = GRAM) -> Iterator[tuple[np.ndarray, ...]]:
    """The pieces of ``text``: start, number of windows, hash of the gram, own hash, and whether the gram occurs in it again."""
    for begin in range(0, len(text) - length + 1, CHUNK - length):
        octets = np.frombuffer(text, np.uint8, min(CHUNK - 1, len(text) - begin), begin)
        grams = _grams(octets, gram)
        low = np.uint64(CHUNK - 1)
        least = _least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
        at = (least & low).astype(np.int64)
        moved = np.flatnonzero(np.diff(at, prepend=-1))
        keys = grams[at[moved]]
        changed = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        again = np.diff(changed, append=len(moved)) > 1
        start, keys = moved[changed], keys[changed]
        windows = np.diff(start, append=len(at))
        parts = -(-windows // WINDOWS)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(start, parts) + nth * WINDOWS
        windows = np.minimum(np.repeat(windows, parts) - nth * WINDOWS, WINDOWS)
        own = _hashes(_sums(octets), start, start + windows + length - 1)
        yield start + begin, windows, np.repeat(keys, parts).view(np.int64), own.view(np.int64), np.repeat(again, parts)


def _order(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of names below 2^32, and the names in it."""
    # Sorting names with their places appended is much faster than argsort.
    found = names.astype(np.uint64) << np.uint64(32) | np.arange(len(names), dtype=np.uint64)
    found.sort()
    halves = found.view(np.uint32).reshape(-1, 2)
    return halves[:, 0].astype(np.int64), halves[:, 1]


def _named(hashes: np.ndarray) -> np.ndarray:
    """Numbers from 0 for ``hashes``, the same for equal ones."""
    low = _order(hashes & np.uint64(0xFFFFFFFF))[0]
    order = low[_order((hashes >> np.uint64(32))[low])[0]]
    names = np.empty(len(hashes), np.uint32)
    names[order] = np.cumsum(np.diff(hashes[order], prepend=hashes[order[:1]]) != 0)
    return names


def merge(transforms: list[np.ndarray], passes: int) -> tuple[np.ndarray, np.ndarray]:
    """The interleaving of sorted shards, and where suffixes begin that differ from the one before.

    ``transforms`` holds for each shard the block before each suffix, in the shard's own order. The result
    gives for each suffix its place in the shards laid end to end, where suffixes of a shard keep their order.
    """
    blocks = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms)), [len(t) for t in transforms])
    interval, place = np.zeros(len(blocks), np.uint32), np.arange(len(blocks))
    for _ in range(passes):
        order, block = _order(blocks[place])
        before = interval[order]
        differs = np.append(True, (block[1:] != block[:-1]) | (before[1:] != before[:-1]))
        interval = np.cumsum(differs, dtype=np.uint32)
        if len(transforms) > 1:
            shard = shard[order]
            place[_order(shard)[0]] = np.arange(len(blocks))
    return place, np.flatnonzero(differs)


def repeated_windows(texts: list[bytes], counts: np.ndarray, length: int = LENGTH, stride: int = STRIDE, shard: int = SHARD) -> list[np.ndarray]:
    """For each text, where windows start that start elsewhere, too. A text counts ``counts`` times."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    octets = np.frombuffer(b"".join(texts) + bytes(stride - 1), np.uint8)
    place, own = np.arange(ends[-1]), np.repeat(np.arange(len(texts)), sizes)
    within = place - (ends - sizes)[own]
    # The block before the first one of a text is its last one, so each suffix is preceded by one other.
    before = np.where(within >= stride, place - stride, place - stride + sizes[own])
    names = _named(_grams(octets, stride))
    orders = []
    for some in np.split(place, np.flatnonzero(np.diff(((ends - sizes) // shard)[own])) + 1):
        for _ in range(length // stride):
            some = before[some]
            some = some[_order(names[some])[0]]
        orders.append(some)
    merged, first = merge([names[before[o]] for o in orders], length // stride)
    suffix = np.concatenate(orders)[merged]
    starts = within + length <= sizes[own]
    times = np.add.reduceat(np.where(starts, counts[own], 0)[suffix], first)
    again = np.zeros(len(place), bool)
    again[suffix] = np.repeat(times > 1, np.diff(first, append=len(place)))
    return [np.flatnonzero(a) for a in np.split(again & starts, ends[:-1])]


def _spans(starts: np.ndarray, length: int) -> list[dict[str, int]]:
    """What windows at ``starts`` cover."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    return [{"start": a, "stop": b + length} for a, b in zip(starts[np.append(0, gap + 1)].tolist(), starts[np.append(gap, -1)].tolist())]


def _looked_up(rows: DataFrame, table: DataFrame, on: list[str], times: str) -> DataFrame:
    """``rows`` joined with ``table``, which has each value of ``on`` once and how many ``rows`` hold it.

    Both are written tables. Rows of frequent values stay where they are, so no task gets all of them.
    """
    total = table.agg(F.sum(times)).first()[0] or 0
    frequent = F.col(times) > total / FREQUENT
    some = F.broadcast(table.where(frequent))
    rest = rows.join(F.broadcast(table.where(frequent).select(*on)), on, "left_anti").join(table.where(~frequent), on)
    return rows.join(some, on).unionByName(rest)


def _cut(rows: DataFrame, length: int, gram: int) -> DataFrame:
    """The pieces of the binary column ``content``, with the other columns of ``rows``."""
    others = [c for c in rows.columns if c != "content"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, *chunk) for i, text in enumerate(batch["content"]) for chunk in pieces(text, length, gram)]
            if found:
                of = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                columns = [np.concatenate(c) for c in list(zip(*found))[1:]]
                yield batch[others].iloc[of].assign(**dict(zip(["start", "windows", "gram", "digest", "again"], columns)))

    kept_types = ", ".join(f"{c} {t}" for c, t in rows.select(*others).dtypes)
    return rows.mapInPandas(cut, f"{kept_types}, start int, windows int, gram bigint, digest bigint, again boolean")


def _merged(texts: DataFrame, length: int) -> DataFrame:
    """Repeated spans within the pieces ``content`` of each gram, by merging their transforms."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for _, some in batch.groupby("gram", sort=False):
                if size >= BLOCK and some["gram"].iat[0] != held[-1]["gram"].iat[0]:
                    yield pd.concat(held)
                    held, size = [], 0
                held.append(some)
                size += int(some["content"].map(len).sum())
        if held:
            yield pd.concat(held)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            found = repeated_windows(block["content"].tolist(), block["times"].to_numpy(), length)
            yield block[["gram", "digest", "times"]].assign(spans=[_spans(f, length) for f in found])

    together = texts.repartition("gram").sortWithinPartitions("gram")
    return together.mapInPandas(search, f"gram bigint, digest bigint, times bigint, spans array<{SPAN}>")


def _counted(texts: DataFrame, length: int) -> DataFrame:
    """What :func:`_merged` returns, by counting each window in a shuffle."""
    spark, piece = texts.sparkSession, ["piece", "piece_digest", "times"]
    named = texts.withColumnsRenamed({"gram": "piece", "digest": "piece_digest"})
    windows = materialize(spark, _cut(named, length, length).drop("digest", "again"), "windows")
    counts = windows.groupBy("piece", "gram").agg(F.sum("times").alias("all"), F.count("*").alias("rows"), F.max("windows").alias("most"))
    again = materialize(spark, counts.where("all > 1 or most > 1").select("piece", "gram", "rows"), "windows")
    span = F.struct("start", (F.col("start") + F.col("windows") + length - 1).cast("int").alias("stop"))
    found = _looked_up(windows, again, ["piece", "gram"], "rows").groupBy(*piece).agg(F.collect_list(span).alias("spans"))
    return found.withColumnsRenamed({"piece": "gram", "piece_digest": "digest"})


def _joined(spans: str) -> Column:
    """Spans in order, those that overlap or touch as one."""

    def join(some) -> list[dict[str, int]]:
        found = []
        for start, stop in sorted((s["start"], s["stop"]) for s in some):
            if found and start <= found[-1]["stop"]:
                found[-1]["stop"] = max(found[-1]["stop"], stop)
            else:
                found.append({"start": start, "stop": stop})
        return found

    @F.pandas_udf(f"array<{SPAN}>")
    def joined(column: pd.Series) -> pd.Series:
        return column.map(join)

    return joined(spans)


def repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """``key``, ``content`` and ``spans`` for each row of ``docs``.

    ``content`` is the text in UTF-8, empty for null. ``spans`` are the bytes of it, from ``start`` to before
    ``stop``, that lie in a string of ``length`` bytes which also starts elsewhere in the corpus, be it in
    the same text; they are apart and in order. Texts shorter than ``length`` have none. Rows count one by one,
    so the text of a repeated row is a repeated passage, whatever its key. ``length`` is a multiple of STRIDE.
    Texts of any length are read whole, in chunks. Other columns are left out.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    named = docs.select(F.col(key).alias("key"), content.alias("content"))
    rows = named.select("*", F.xxhash64("key", "content").alias("row"), F.xxhash64("content", F.lit(1), "key").alias("check"))
    cut = materialize(spark, _cut(rows.drop("key"), length, GRAM), "pieces")
    grams = cut.groupBy("gram").agg(F.count("*").alias("rows"), F.max("again").alias("again"))
    grams = materialize(spark, grams.where("rows > 1 or again").select("gram", "rows"), "grams")
    alike = materialize(spark, _looked_up(cut.drop("again"), grams, ["gram"], "rows").drop("rows"), "pieces")

    first = F.min(F.struct(*ROW, "start", "windows")).alias("first")
    kinds = alike.groupBy("gram", "digest").agg(F.count("*").alias("times"), first).select("gram", "digest", "times", "first.*")
    asked = kinds.groupBy(*ROW).agg(F.collect_list(F.struct("gram", "digest", "times", "start", "windows")).alias("asked"))
    parts = F.transform("asked", lambda a: F.struct(a["gram"].alias("gram"), a["digest"].alias("digest"), a["times"].alias("times"), F.substring(
        F.col("content"), a["start"] + 1, a["windows"] + length - 1).alias("content")))
    texts = materialize(spark, rows.join(asked, ROW).select(F.inline(parts)), "kinds")

    sizes = texts.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum(F.length("content")).alias("size"))
    apart = materialize(spark, sizes.where(F.col("size") > crowded), "grams")
    found = _merged(texts.join(apart, "gram", "left_anti"), length)
    if not apart.isEmpty():
        found = found.unionByName(_counted(_looked_up(texts, apart, ["gram"], "kinds").drop("kinds", "size"), length))
    found = materialize(spark, found.where(F.size("spans") > 0), "spans")

    moved = F.transform("spans", lambda s: F.struct((s["start"] + F.col("start")).alias("start"), (s["stop"] + F.col("start")).alias("stop")))
    spans = _looked_up(alike, found, ["gram", "digest"], "times").select(*ROW, moved.alias("spans"))
    spans = spans.groupBy(*ROW).agg(F.flatten(F.collect_list("spans")).alias("spans")).withColumn("spans", _joined("spans"))
    return rows.join(spans, ROW, "left").select(
        F.col("key").alias(key), "content", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))


def kept() -> Column:
    """The bytes of ``content`` outside all ``spans``."""
    starts = F.concat(F.array(F.lit(0)), F.col("spans.stop"))
    stops = F.concat(F.col("spans.start"), F.array(F.length("content")))
    part = lambda start, stop: F.substring(F.col("content"), start + 1, stop - start).cast("string")
    return F.array_join(F.zip_with(starts, stops, part), "").cast("binary")
