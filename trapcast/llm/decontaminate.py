"""Find benchmark passages in documents by Wu-Manber search over words.

Every run of ``WINDOW`` consecutive words of a benchmark item is a pattern; a shorter item is one
pattern. The search looks at the last two words of a possible match: a shift table says how far no
match can end, and where it says nothing, the patterns with that ending are compared word by word.
Patterns are searched in blocks of bounded size, so that each broadcast is bounded as well; every
document is searched for all blocks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are ASCII letters and digits, and all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
WINDOW = 10
# Words of benchmark items in one broadcast, about 100 MB of Python objects in a task.
BLOCK_WORDS = 200_000

FOUND = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>>"


def benchmark_words(text: str | None) -> list[str]:
    """The words of ``text`` with A-Z lowered; none for null."""
    return WORD.findall(text.translate(CAPITALS)) if text else []


class Patterns:
    """Shift tables and suffix buckets for patterns of equal length."""

    def __init__(self, length: int, patterns: dict[tuple[str, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.shifts: dict = {}
        self.buckets: dict = defaultdict(dict)
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                block, shift = words[end - self.block:end], length - end
                self.shifts[block] = min(shift, self.shifts.get(block, shift))
            self.buckets[words[-self.block:]][words] = items

    def search(self, words: list[str]) -> Iterator[tuple[int, int, set[str]]]:
        """First word, word after the last, and items of every occurrence, by position."""
        end, length, block = self.length, self.length, self.block
        beyond, shifts, n = length - block + 1, self.shifts, len(words)
        while end <= n:
            seen = tuple(words[end - block:end])
            shift = shifts.get(seen, beyond)
            if shift:
                end += shift
                continue
            items = self.buckets[seen].get(tuple(words[end - length:end]))
            if items:
                yield end - length, end, items
            end += 1


def patterns_of(items: Iterable[tuple[str, str | None]], window: int = WINDOW) -> list[Patterns]:
    """Search tables for the windows of ``(item id, text)``, one for each length of pattern."""
    found: dict[int, dict[tuple[str, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = benchmark_words(text)
        length = min(window, len(words))
        for first in range(len(words) - length + 1 if words else 0):
            found[length][tuple(words[first:first + length])].add(item)
    return [Patterns(length, dict(windows)) for length, windows in sorted(found.items())]


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    """The items in lists of at most ``limit`` words, but for an item that is longer."""
    block: list[tuple[str, str | None]] = []
    size = 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        n = len(benchmark_words(row[1]))
        if block and size + n > limit:
            yield block
            block, size = [], 0
        block.append((row[0] or "", row[1]))
        size += n
    yield block


def _search(items: Broadcast, window: int) -> Callable[[Column], Column]:
    """A function over a text column that looks for the windows of ``items``."""

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = patterns_of(items.value, window)
        for texts in batches:
            rows = []
            for words in map(benchmark_words, texts):
                hits = sorted((hit for table in tables for hit in table.search(words)), key=lambda x: x[:2])
                spans: list[tuple[int, int]] = []
                for first, last, _ in hits:
                    if spans and first <= spans[-1][1]:
                        first, last = spans[-1][0], max(last, spans.pop()[1])
                    spans.append((first, last))
                rows.append((len(words), spans, sorted(set().union(*(x[2] for x in hits)))))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search


def occurrences(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> Column:
    """A column for ``docs``: number of words, spans of words that patterns cover, and item ids.

    Spans are apart from each other, from ``first`` to before ``last``, in order. Item ids are
    distinct strings in order; a null id is an empty string. Null texts have no words.
    """
    context = docs.sparkSession.sparkContext
    columns = [_search(context.broadcast(block), window)(F.col(text))
               for block in _blocks(benchmark, item, item_text, block_words)]
    if len(columns) == 1:
        return columns[0]
    return F.struct(
        columns[0]["n_words"].alias("n_words"),
        _joined(F.array_sort(F.flatten(F.array(*(c["spans"] for c in columns))))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(c["items"] for c in columns))))).alias("items"),
    )


def _joined(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap made one."""
    empty = F.array().cast("array<struct<first: bigint, last: bigint>>")

    def add(found: Column, span: Column) -> Column:
        before = F.try_element_at(found, F.lit(-1))
        grown = F.struct(before["first"].alias("first"), F.greatest(before["last"], span["last"]).alias("last"))
        return F.when(span["first"] <= before["last"], F.concat(F.slice(found, 1, F.size(found) - 1), F.array(grown))
                      ).otherwise(F.concat(found, F.array(span)))

    return F.aggregate(spans, empty, add)


def covered(found: Column) -> Column:
    """The number of words that the spans of ``occurrences`` cover."""
    return F.aggregate(found["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
