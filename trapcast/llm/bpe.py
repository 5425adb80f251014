"""Byte-level BPE encoding and decoding of a corpus.

A corpus repeats its words, so each distinct pre-token is encoded once for all documents:

1. Every task splits its texts into pre-tokens and packs them in blocks: one list of distinct
   pre-tokens and, per document, the positions as indexes into that list.
2. The lists are dealt out by a hash of the pre-token, so equal ones of all blocks meet in one task,
   which encodes each of them once and answers every block.
3. The answers return to their blocks, where the documents are put together by position.

Blocks are packed twice from the same shuffled rows. A task that is run again after the loss of an
executor must see its rows in the same order, as it does when ``docs`` is a stored table; a block
is named by its content, so a different order ends the job with an error instead of wrong ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How text is cut before merging; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text in a block; the memory of a task follows it.
BLOCK_CHARS = 8_000_000
# Pre-tokens whose ids a task remembers, and bytes of the longest of them.
REMEMBERED, REMEMBERED_BYTES = 300_000, 64
# A byte that UTF-8 never uses, between packed words.
BETWEEN = b"\xff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: base64 token and id in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The ranks of ``byte_bpe_50k.tiktoken`` in ``folder``, or in the folder TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encoding_of(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The encoder of one process for ``ranks``, without special tokens."""
    return tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Ids of pre-tokens and texts of any length.

    Texts are cut here, as the encoder's own splitting fails on a million spaces.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.split, self.merge, self.known = regex.compile(PATTERN).findall, encoding_of(ranks)._encode_single_piece, {}

    def word(self, word: bytes) -> list[int]:
        """The ids of one pre-token."""
        ids = self.known.get(word)
        if ids is None:
            ids = self.merge(word)
            if len(word) <= REMEMBERED_BYTES:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[word] = ids
        return ids

    def text(self, text: str) -> list[int]:
        return [i for word in self.split(text) for i in self.word(word.encode())]


def _pack(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed with equal bytes of all numbers together."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 3)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def _pack_words(words: list[bytes]) -> bytes:
    return zstandard.compress(BETWEEN.join(words), 3)


def _unpack_words(packed: bytes) -> list[bytes]:
    words = zstandard.decompress(packed)
    return words.split(BETWEEN) if words else []


def _dealt(words: list[bytes], shards: int) -> list[list[int]]:
    """Indexes of ``words`` by the shard that encodes them."""
    found: list[list[int]] = [[] for _ in range(shards)]
    for i, word in enumerate(words):
        found[xxhash.xxh32_intdigest(word) % shards].append(i)
    return found


def _block(keys: list, texts: list) -> pd.DataFrame:
    """One row: keys, number of pre-tokens of each document, their indexes, and the distinct ones."""
    index: dict[str, int] = {}
    split, number = regex.compile(PATTERN).findall, index.setdefault
    sequences = [np.array([number(w, len(index)) for w in split(t)], np.uint32) for t in texts]
    packed = _pack(np.concatenate(sequences))
    words = _pack_words([w.encode() for w in index])
    name = xxhash.xxh3_128_hexdigest(packed + words + repr(keys).encode())
    return pd.DataFrame({"block": [name], "keys": [keys], "lengths": [[len(s) for s in sequences]],
                         "sequence": [packed], "words": [words]})


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
           shards: int | None = None) -> DataFrame:
    """``key`` and ``ids`` (array of int) for each row of ``docs``.

    The ids are those of encoding the whole text at once without special tokens. A null or empty
    text has no ids, and a text may have any length. Repeated and null keys keep their rows; other columns are left out. ``shards``
    is the number of groups of pre-tokens, by default the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    parts = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = spark.sparkContext.broadcast(ranks)
    key_type = docs.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys: list = []
        texts: list[str] = []
        size = 0
        for batch in batches:
            for k, t in zip(batch["k"].astype(object).where(batch["k"].notna(), None), batch["t"]):
                keys.append(k)
                texts.append(t)
                size += len(t)
                if size >= BLOCK_CHARS:
                    yield _block(keys, texts)
                    keys, texts, size = [], [], 0
        if keys:
            yield _block(keys, texts)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, packed in zip(batch["block"], batch["words"]):
                words = _unpack_words(packed)
                rows = [(s, block, _pack_words([words[i] for i in own]))
                        for s, own in enumerate(_dealt(words, parts)) if own]
                yield pd.DataFrame(rows, columns=["shard", "block", "words"])

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for shard, block, packed in zip(batch["shard"], batch["block"], batch["words"]):
                found = [encoder.word(word) for word in _unpack_words(packed)]
                yield pd.DataFrame({
                    "shard": [shard], "block": [block], "counts": [_pack(np.array([len(x) for x in found]))],
                    "ids": [_pack(np.array([i for x in found for i in x], np.uint32))]})

    def assemble(name: tuple, blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for keys, lengths, sequence, packed in zip(
                blocks["keys"], blocks["lengths"], blocks["sequence"], blocks["words"]):
            words = _unpack_words(packed)
            dealt = _dealt(words, parts)
            own = answers.drop_duplicates("shard").sort_values("shard")
            order = np.array([i for s in own["shard"] for i in dealt[s]], np.int64)
            if len(order) != len(words):
                raise RuntimeError(f"block {name[0]} has pre-tokens without ids: its task saw other rows when run again")
            none = np.empty(0, np.uint32)
            counts = np.concatenate([none, *map(_unpack, own["counts"])]).astype(np.int64)
            ids = np.concatenate([none, *map(_unpack, own["ids"])]).astype(np.int32)
            starts, sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
            starts[order], sizes[order] = np.cumsum(counts) - counts, counts
            at = 0
            tokens = _unpack(sequence)
            for k, n in zip(keys, lengths):
                taken = tokens[at:at + n]
                at += n
                size = sizes[taken]
                first = np.cumsum(size) - size
                rows.append((k, ids[np.repeat(starts[taken] - first, size) + np.arange(size.sum())]))
        return pd.DataFrame(rows, columns=["k", "ids"])

    rows = docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    blocks = rows.mapInPandas(
        pack, f"block string, keys array<{key_type}>, lengths array<int>, sequence binary, words binary"
    ).repartition("block")
    answers = (blocks.mapInPandas(ask, "shard int, block string, words binary").repartition(parts, "shard")
               .mapInPandas(answer, "shard int, block string, counts binary, ids binary"))
    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInPandas(assemble, f"k {key_type}, ids array<int>").withColumnRenamed("k", key))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with column ``to``: the bytes of its ``ids``, looked up in the token table.

    The table has one entry for each token of the vocabulary. Null ids have no bytes.
    """
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    table = encoded.sparkSession.sparkContext.broadcast(tokens)

    @F.pandas_udf("binary")
    def bytes_of(column: pd.Series) -> pd.Series:
        token = table.value
        return column.map(lambda x: b"" if x is None else b"".join([token[i] for i in x.tolist()]))

    return encoded.withColumn(to, bytes_of(F.col(ids)))
