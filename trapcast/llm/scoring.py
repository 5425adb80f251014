"""Score texts with a two-word language model that is learned from the corpus itself.

A word's probability mixes how often it follows the word before it with how often it occurs at all:
``P(w | v) = (c(v, w) + LEAN * P(w)) / (c(v) + LEAN)``. The numerator needs only counts of ``w`` and
the denominator only that of ``v``, so all words are dealt out once, by the word: the task of a word
has its counts and answers for every block of documents, and the answers are summed for each document.
A block sends each of its pairs of words once, with their number, so a pair that is everywhere takes
no more room in its task than one entry for each block.

In a task, the counts are a trie of two levels, words and the words before them. Its numbers ascend
and are kept in Elias-Fano form in memory-mapped files, with quantised log probabilities beside.
Words of very many tokens are dealt out by the word before as well. As such words are few, every
task is told their counts.

Words are told apart by a 64-bit hash, and those before the same word by 40 bits.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.llm.words import folded_words
from trapcast.session import materialize

# Tokens whose pairs go to one task; its memory follows this.
SHARD_TOKENS = 2_500_000
BLOCK_TOKENS = 1_500_000
# Occurrences of the word before that weigh as much as the word's share of all tokens.
LEAN = 100.0
# Log probabilities are kept in steps of this size.
STEP = 1 / 1024
CONTEXT_BITS = 40
SEED = 7
END = xxhash.xxh64_intdigest(b"", SEED)
# A white space is no word, so this is the hash of none.
BEGIN = xxhash.xxh64_intdigest(b" ", SEED)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _packed(*columns: tuple[np.ndarray, int]) -> bytes:
    """Columns of numbers with the octets that each needs, equal places side by side."""
    return zstandard.compress(b"".join(
        np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1)[:, :octets].T).tobytes() for x, octets in columns), 1)


def _unpacked(data: bytes, n: int, *kinds: tuple[str, int]) -> list[np.ndarray]:
    """The ``n`` rows of what ``_packed`` made, as columns of ``kinds``."""
    octets, columns, at = np.frombuffer(zstandard.decompress(data), np.uint8), [], 0
    for kind, size in kinds:
        wide = np.zeros((n, np.dtype(kind).itemsize), np.uint8)
        wide[:, :size] = octets[at:at + size * n].reshape(size, n).T
        columns.append(wide.view(kind).reshape(-1))
        at += size * n
    return columns


class EliasFano:
    """Ascending numbers below ``limit``: low bits side by side, high bits in unary, in mapped files."""

    def __init__(self, values: np.ndarray, limit: int, folder: str, name: str):
        self.n = len(values)
        self.low_bits = max(0, (limit // max(self.n, 1)).bit_length() - 1)
        low = (values & np.uint64((1 << self.low_bits) - 1)).astype("<u8")
        octets = -(-self.low_bits // 8)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64) if self.low_bits < 64 else np.zeros(self.n, np.int64)
        ones = high + np.arange(self.n)
        length = self.n + (int(high[-1]) if self.n else 0) + 2
        bits = np.zeros(-(-length // 64) * 64, np.uint8)
        bits[ones] = 1
        self.low = self._map(low.view(np.uint8).reshape(-1, 8)[:, :octets], folder, f"{name}-low")
        self.high = self._map(np.packbits(bits, bitorder="little").reshape(-1, 8), folder, f"{name}-high")
        set_bits = bits.reshape(-1, 64).sum(axis=1, dtype=np.int64)
        self.zeros = self._map(np.concatenate([[0], np.cumsum(64 - set_bits)]), folder, f"{name}-zeros")
        self.most = int(high[-1]) if self.n else -1

    @staticmethod
    def _map(data: np.ndarray, folder: str, name: str) -> np.ndarray:
        path = os.path.join(folder, f"{name}.npy")
        np.save(path, data)
        return np.load(path, mmap_mode="r" if data.size else None)

    def _below(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have high bits below ``high``: ones before the zero that ends them."""
        wanted = np.clip(high, 0, self.most + 1)
        word = np.searchsorted(self.zeros, wanted, side="left") - 1
        word = np.maximum(word, 0)
        rest = wanted - self.zeros[word]
        clear = 1 - np.unpackbits(self.high[word], axis=1, bitorder="little")
        at = np.argmax(np.cumsum(clear, axis=1, dtype=np.uint8) >= rest[:, None], axis=1)
        return np.where(wanted > 0, word * 64 + at + 1 - wanted, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each of ``values``, or -1: the successor is searched among equal high bits."""
        found = np.full(len(values), -1, np.int64)
        for at in range(0, len(values) if self.n else 0, 1 << 16):
            wanted = values[at:at + (1 << 16)]
            high = (wanted >> np.uint64(self.low_bits)).astype(np.int64)
            low = wanted & np.uint64((1 << self.low_bits) - 1)
            first, last = self._below(high), self._below(high + 1)
            end = np.where(high <= self.most, last, first)
            left, right = first.copy(), end.copy()
            while (open_ := left < right).any():
                middle = (left + right) // 2
                less = open_ & (self._low(np.minimum(middle, self.n - 1)) < low)
                left, right = np.where(less, middle + 1, left), np.where(open_ & ~less, middle, right)
            hit = (left < end) & (self._low(np.minimum(left, self.n - 1)) == low)
            found[at:at + (1 << 16)] = np.where(hit, left, -1)
        return found

    def _low(self, at: np.ndarray) -> np.ndarray:
        octets = np.zeros((len(at), 8), np.uint8)
        octets[:, :self.low.shape[1]] = self.low[at]
        return octets.view("<u8").reshape(-1)


class Trie:
    """Counts of words, and log10 of the mixed counts of words after others."""

    def __init__(self, words: np.ndarray, before: np.ndarray, times: np.ndarray, known: dict[int, int], share: float, folder: str):
        """``words`` and ``before`` are pairs seen ``times`` in training, sorted; ``known`` has counts from outside."""
        starts = _starts(words)
        own = words[starts]
        counts = np.add.reduceat(times, starts)
        for i in np.flatnonzero(np.isin(own, np.array(list(known), np.uint64))):
            counts[i] = known[int(own[i])]
        self.words = EliasFano(own, 1 << 64, folder, "words")
        rank = np.repeat(np.arange(len(own), dtype=np.uint64), np.diff(np.append(starts, len(words))))
        pairs = rank << np.uint64(CONTEXT_BITS) | before
        starts = _starts(pairs)
        pairs, times = pairs[starts], np.add.reduceat(times, starts)
        self.pairs = EliasFano(pairs, max(1, len(own)) << CONTEXT_BITS, folder, "pairs")
        self.counts = EliasFano._map(counts, folder, "counts")
        mixed = np.log10(times + LEAN * share * counts[(pairs >> np.uint64(CONTEXT_BITS)).astype(np.int64)])
        self.mixed = EliasFano._map(np.round(mixed / STEP).astype(np.int32), folder, "mixed")

    def look_up(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted pairs, the count of each word and log10 of its mixed count, nan for new pairs."""
        starts = _starts(words)
        sizes = np.diff(np.append(starts, len(words)))
        rank = np.repeat(self.words.find(words[starts]), sizes)
        counts, mixed = np.zeros(len(words), np.int64), np.full(len(words), np.nan)
        old = np.flatnonzero(rank >= 0)
        counts[old] = self.counts[rank[old]]
        pair = self.pairs.find(rank[old].astype(np.uint64) << np.uint64(CONTEXT_BITS) | before[old])
        hit = pair >= 0
        mixed[old[hit]] = self.mixed[pair[hit]] * STEP
        return counts, mixed


def _hashes(text: str | None) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([BEGIN, *(digest(w, SEED) for w in folded_words(text)), END], np.uint64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words: Counter = Counter()
        for text in batch["t"]:
            words.update(folded_words(text))
        words[b""] = len(batch)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, SEED) for w in words), np.uint64, len(words))
        yield pd.DataFrame({"word": hashes.view(np.int64), "n": np.fromiter(words.values(), np.int64, len(words))})


def deal_pairs(keys: list, learned: list[bool], texts: list[np.ndarray], hot: dict[int, int], shards: int) -> Iterator[pd.DataFrame]:
    """A block of texts as rows for the tasks of ``shards``: its distinct pairs of words with their number
    in training, and one row with ``n`` 0 that has the pair of every token."""
    words = np.concatenate([x[1:] for x in texts])
    before = np.concatenate([x[:-1] for x in texts]) >> np.uint64(64 - CONTEXT_BITS)
    sizes = [len(x) - 1 for x in texts]
    flags = np.packbits(learned).tobytes()
    name = xxhash.xxh3_128_hexdigest(repr(keys).encode() + flags + words.tobytes())
    spread = np.where(np.isin(words, np.array(list(hot), np.uint64)), before * np.uint64(0x9E3779B97F4A7C15), np.uint64(0))
    shard = ((words ^ spread) >> np.uint64(20)) % np.uint64(shards)
    order = np.lexsort((before, words, shard))
    starts = _starts(words[order], before[order])
    pair = np.empty(len(words), np.uint32)
    pair[order] = np.repeat(np.arange(len(starts), dtype=np.uint32), np.diff(np.append(starts, len(words))))
    times = np.add.reduceat(np.repeat(learned, sizes)[order].astype(np.uint32), starts, dtype=np.uint32)
    first = order[starts]
    words, before = words[first], before[first]
    ends = np.searchsorted(shard[first], np.arange(shards + 1))
    sent = np.flatnonzero(np.diff(ends))
    yield pd.DataFrame({"shard": [int(name[:8], 16) % shards], "block": [name], "n": [0], "data": [_packed((pair, 4))],
                        "sent": [len(sent)], "flags": [flags], "keys": [keys], "sizes": [sizes]})
    for s in sent:
        own = slice(ends[s], ends[s + 1])
        yield pd.DataFrame({"shard": [s], "block": [name], "n": [ends[s + 1] - ends[s]],
                            "data": [_packed((words[own], 8), (before[own], CONTEXT_BITS // 8), (times[own], 4))],
                            "sent": [0], "flags": [None], "keys": [None], "sizes": [None]})


def score_texts(docs: DataFrame, learned: Column, key: str = "doc_id", text: str = "text",
                shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """``key``, ``learned``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from the rows where ``learned`` is true and scores all rows. A text's tokens are
    its words and one end; null and empty texts have the end alone. ``score`` is the log10 probability
    of the tokens; all unknown words together count as one. ``base_score`` is the same with each
    token's share of the training tokens, one added to every count. Repeated and null keys keep
    their rows; other columns are left out.

    As a task that runs again must see its rows in the same order, ``docs`` should be a stored table;
    otherwise a lost executor can end the job with an error.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"),
                       F.coalesce(learned, F.lit(False)).alias("learned"))
    counts = materialize(spark, rows.where("learned").select("t").mapInPandas(_count, "word bigint, n bigint")
                         .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    signed_end = int(np.array([END], np.uint64).view(np.int64)[0])
    total, distinct, once, texts = (x or 0 for x in counts.agg(
        F.sum("n"), F.count("*"), F.sum((F.col("n") == 1).cast("int")), F.sum(F.when(F.col("word") == signed_end, F.col("n")))).first())
    shards = 1 + int(1.2 * total) // shard_tokens
    # At most 4 words for each shard have so many tokens.
    hot = {int(np.int64(w).view(np.uint64)): n for w, n in counts.where(F.col("n") > total / (4 * shards)).collect()}
    unknown = max(once, 1) / (total + 1) if total else 1.0
    share = (1 - unknown) / max(total, 1)
    key_type = docs.schema[key].dataType.simpleString()

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, flags, texts, size = [], [], [], 0
        for batch in batches:
            for k, t, is_learned in zip(batch["k"].astype(object).where(batch["k"].notna(), None), batch["t"], batch["learned"]):
                keys.append(k)
                flags.append(bool(is_learned))
                texts.append(_hashes(t))
                size += len(texts[-1])
                if size >= BLOCK_TOKENS:
                    yield from deal_pairs(keys, flags, texts, hot, shards)
                    keys, flags, texts, size = [], [], [], 0
        if keys:
            yield from deal_pairs(keys, flags, texts, hot, shards)

    def answer(blocks: pd.DataFrame) -> pd.DataFrame:
        asked = blocks["n"] > 0
        if not asked.any():
            return blocks
        sizes = blocks["n"][asked]
        words, before, times = map(np.concatenate, zip(*(
            _unpacked(data, n, ("<u8", 8), ("<u8", CONTEXT_BITS // 8), ("<u4", 4)) for n, data in zip(sizes, blocks["data"][asked]))))
        order = np.lexsort((before, words))
        words, before, times = words[order], before[order], times[order].astype(np.int64)
        old = times > 0
        with tempfile.TemporaryDirectory() as folder:
            trie = Trie(words[old], before[old], times[old], hot, share, folder)
            count, mixed = trie.look_up(words, before)
            del trie
        for w, n in hot.items():  # a word's pairs can be new here while others of it are learned elsewhere
            at = np.searchsorted(words, np.uint64(w)), np.searchsorted(words, np.uint64(w), side="right")
            count[at[0]:at[1]] = n
        alone = np.log10(LEAN * np.where(count > 0, share * count, unknown))
        score = np.where(np.isnan(mixed), alone, mixed)
        score -= np.where(words != np.uint64(END), np.log10(count + LEAN), 0.0)
        scores, counts = np.empty(len(words), "<f4"), np.empty(len(words), "<i8")
        scores[order], counts[order] = score, count
        ends = np.cumsum(sizes)
        blocks.loc[asked, "data"] = pd.Series([_packed((scores[e - n:e], 4), (counts[e - n:e], 8)) for e, n in zip(ends, sizes)],
                                              index=sizes.index, dtype=object)
        return blocks

    def total_up(answers: pd.DataFrame) -> pd.DataFrame:
        head = answers[answers["n"] == 0]
        if head["sent"].sum() != len(answers) - len(head):
            raise RuntimeError("a block lacks words: its task saw other rows when run again")
        times = len(head)  # blocks with equal rows have equal names and answers
        parts = answers[answers["n"] > 0].drop_duplicates("shard").sort_values("shard")
        score, count = map(np.concatenate, zip(*(
            _unpacked(data, n, ("<f4", 4), ("<i8", 8)) for n, data in zip(parts["n"], parts["data"]))))
        row = head.iloc[0]
        sizes = np.asarray(row["sizes"], np.int64)
        pair, = _unpacked(row["data"], int(sizes.sum()), ("<u4", 4))
        starts = np.cumsum(sizes) - sizes
        add = lambda x: np.add.reduceat(x[pair], starts)
        found = pd.DataFrame({
            "k": pd.Series(list(row["keys"]), dtype=object), "learned": np.unpackbits(np.frombuffer(row["flags"], np.uint8))[:len(sizes)].astype(bool),
            "n_tokens": sizes, "n_known": add((count > 0).astype(np.int64)), "train_tokens": total,
            "base_score": add(np.log10((count + 1) / (total + distinct + 1))),
            "score": add(score.astype(np.float64)) - np.log10(texts + LEAN)})
        return pd.concat([found] * times)

    kinds = f"shard int, block string, n int, data binary, sent int, flags binary, keys array<{key_type}>, sizes array<bigint>"
    answers = rows.mapInPandas(deal, kinds).groupBy("shard").applyInPandas(answer, kinds)
    return answers.groupBy("block").applyInPandas(
        total_up, f"k {key_type}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    ).withColumnRenamed("k", key)
