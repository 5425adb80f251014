"""Keep token counts of documents up to date while they are edited.

A document's pre-tokens are grouped in leaves of some hundred characters, under a tree whose nodes
hold the characters and tokens below them. An edit finds its leaves by the sums of characters, cuts
and encodes the text again from just before the edit to the first place where new and old pre-tokens
begin together, and updates the sums above. The rest of the text isn't looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.llm.bpe import Encoder

LEAF_CHARS = 512
# How far the pattern looks beyond the end of a pre-token, at most.
AHEAD = 4
# Pre-tokens whose number of tokens a task remembers.
REMEMBERED = 300_000

TREE = "struct<chars: array<int>, tokens: array<int>>"


class Counter:
    """Number of tokens of pre-tokens, each encoded once while remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        encoder = Encoder(ranks)
        self.split, self.merge, self.known = encoder.split, encoder.merge, {}

    def __call__(self, word: str) -> int:
        n = self.known.get(word)
        if n is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            n = self.known[word] = len(self.merge(word.encode()))
        return n

    def leaves(self, words: list[str]) -> list[list[int]]:
        """Characters and tokens of ``words`` in leaves."""
        found, chars, tokens = [], 0, 0
        for word in words:
            chars, tokens = chars + len(word), tokens + self(word)
            if chars >= LEAF_CHARS:
                found.append([chars, tokens])
                chars = tokens = 0
        return [*found, [chars, tokens]] if chars else found


class TokenTree:
    """Characters and tokens of a text by leaf, with their sums in a tree above."""

    def __init__(self, leaves: list[list[int]]):
        """A leaf can later become several; then it is a tree itself."""
        self.size = 1
        while self.size < len(leaves):
            self.size *= 2
        self.sums = [[0, 0] for _ in range(2 * self.size)]
        self.sums[self.size:self.size + len(leaves)] = [list(x) for x in leaves]
        self.parts: dict[int, list[list[int]]] = {}
        for i in range(self.size - 1, 0, -1):
            self._add(i)

    def _add(self, i: int) -> None:
        a, b = self.sums[2 * i], self.sums[2 * i + 1]
        self.sums[i] = [a[0] + b[0], a[1] + b[1]]

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf with character ``at``, or the last one, and where it begins."""
        i, start = 1, 0
        at = min(at, self.sums[1][0] - 1)
        while i < self.size:
            i *= 2
            if at - start >= self.sums[i][0]:
                start += self.sums[i][0]
                i += 1
        return i - self.size, start

    def replace(self, first: int, last: int, leaves: list[list[int]]) -> None:
        """Put ``leaves`` in place of those from ``first`` to ``last``; only sums above these change."""
        changed = set()
        for i in range(first, last + 1):
            own = leaves[i - first:i - first + 1] if i < last else leaves[i - first:]
            self.sums[self.size + i] = [sum(x[0] for x in own), sum(x[1] for x in own)]
            self.parts[i] = own
            changed.add((self.size + i) // 2)
        while changed and changed != {0}:
            for i in changed:
                self._add(i)
            changed = {i // 2 for i in changed if i > 1}

    def leaves(self) -> list[list[int]]:
        """All leaves with characters in order."""
        found = (x for i in range(self.size) for x in self.parts.get(i, [self.sums[self.size + i]]))
        return [x for x in found if x[0]]

    def edit(self, text: str, at: int, removed: int, inserted: str, count: Counter) -> tuple[str, int]:
        """``text`` after an edit, and how many characters were encoded again.

        From character ``at``, ``removed`` characters give way to ``inserted``; both are cut to the text.
        """
        at = max(0, min(at, len(text)))
        end = min(len(text), at + max(removed, 0))
        new = text[:at] + inserted + text[end:]
        if not text:
            self.__init__(count.leaves(count.split(new)))
            return new, len(new)
        first, start = self.find(max(0, at - AHEAD))
        last, _ = self.find(max(end, at))
        stop = self.find(end)[1] + self.sums[self.size + last][0]
        grown = len(new) - len(text)
        while True:
            border = stop + grown - start
            words, length = [], 0
            for word in count.split(new[start:stop + grown + LEAF_CHARS]):
                if length >= border:
                    break
                words.append(word)
                length += len(word)
            if length == border:
                break
            last, begun = self.find(stop)
            stop = begun + self.sums[self.size + last][0]
        self.replace(first, last, count.leaves(words))
        return new, border


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", to: str = "tree") -> DataFrame:
    """``docs`` with a struct ``to``: characters and tokens of ``text`` by leaf.

    A null or empty text has no leaves; a very long pre-token has one of its own. A column that is already called ``to`` is replaced.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf(TREE)
    def grow(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = Counter(table.value)
        for texts in columns:
            leaves = [count.leaves(count.split(t or "")) for t in texts]
            yield pd.DataFrame({"chars": [[x[0] for x in own] for own in leaves], "tokens": [[x[1] for x in own] for own in leaves]})

    return docs.withColumn(to, grow(F.col(text)))


def apply_edits(counted: DataFrame, ranks: dict[bytes, int], edits: str = "edits", text: str = "text",
                tree: str = "tree", to: str = "edited") -> DataFrame:
    """``counted`` with a struct ``to``: ``text``, ``tree``, and ``n_encoded`` characters encoded again.

    ``edits`` holds an array of structs ``at``, ``removed`` and ``inserted`` for each row, applied in
    order; null is no edit. Positions are cut to the text, which is empty where it is null.
    """
    table = counted.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf(f"struct<text: string, tree: {TREE}, n_encoded: bigint>")
    def change(columns: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        count = Counter(table.value)
        for texts, trees, changes in columns:
            rows = []
            for t, chars, tokens, own in zip(texts, trees["chars"], trees["tokens"], changes):
                t, kept, encoded = t or "", TokenTree([[int(a), int(b)] for a, b in zip(chars, tokens)]), 0
                for e in own if own is not None else ():
                    t, n = kept.edit(t, int(e["at"] or 0), int(e["removed"] or 0), e["inserted"] or "", count)
                    encoded += n
                leaves = kept.leaves()
                rows.append((t, {"chars": [x[0] for x in leaves], "tokens": [x[1] for x in leaves]}, encoded))
            yield pd.DataFrame(rows, columns=["text", "tree", "n_encoded"])

    return counted.withColumn(to, change(F.col(text), F.col(tree), F.col(edits)))


def n_tokens(tree: str = "tree"):
    """The number of tokens of a tree column."""
    return F.aggregate(F.col(f"{tree}.tokens"), F.lit(0).cast("bigint"), lambda n, x: n + x)
