"""Passages that repeat themselves: runs of words with a period, and texts without the repetition.

A run is a stretch of words in which every word equals the one ``period`` words later, at least
two periods and ``LEAST`` words long. Its words therefore match their own shifted copy over a
guaranteed overlap, and a short gram of that overlap is the seed: grams are indexed, occurrences of
the same gram at a matching lag are paired, and each pair is extended along its diagonal. A table of
the furthest word covered for each lag keeps a diagonal from being extended twice.

Grams double in length with the lag. Seeds are taken at every gram length only, as the overlap
holds one of them in any case, so pairs grow with ``n log n`` even where one word fills a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of the shortest run.
LEAST = 12
# Words of the shortest seeds. A run shares at least LEAST / 2 words with its shifted copy.
SEED = 3
# Words that are searched at once, from as many texts as hold them.
BLOCK_WORDS = 400_000
SCHEMA = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def _repeated(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense names of ``keys`` and their positions ``at``, without keys that occur once."""
    _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = counts[names] > 1
    return names[again].astype(np.int64), at[again]


def _seeds(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each gram length, positions and lags of equal grams, sorted by lag and position."""
    n = len(words)
    if n <= SEED:
        return
    size = int(words.max()) + 1
    names, at = _repeated(words[:-2] * size + words[1:-1], np.arange(n - 2))
    names, at = _repeated(names * size + words[at + 2], at)
    gram, lags = SEED, (1, 4 * SEED)
    while len(at):
        key = names * (n + 1) + at
        order = np.sort(key)
        first = np.flatnonzero(at % gram == 0)
        low = np.searchsorted(order, key[first] + lags[0])
        high = np.searchsorted(order, np.minimum(key[first] + lags[1], (names[first] + 1) * (n + 1)))
        found = np.maximum(high - low, 0)
        place = np.repeat(at[first], found)
        within = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
        lag = order[np.repeat(low, found) + within] % (n + 1) - place
        by_lag = np.lexsort((place, lag))
        yield gram, place[by_lag], lag[by_lag]
        named = np.full(n + gram, -1, np.int64)
        named[at] = names
        after = named[at + gram]
        longer = after >= 0
        names, at = _repeated(names[longer] * (len(at) + 1) + after[longer], at[longer])
        gram, lags = 2 * gram, (4 * gram, 8 * gram)


def _extent(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, in the direction ``step``, equal those ``lag`` words later."""
    room = len(words) - lag - at if step > 0 else at + 1
    done, size = 0, 32
    while done < room:
        size = min(2 * size, room - done)
        low = at + done if step > 0 else at - done - size + 1
        same = words[low:low + size] == words[low + lag:low + lag + size]
        if not same.all():
            return done + int(np.argmin(same[::step]))
        done += size
    return done


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, smallest period)`` of an array of word numbers, in order."""
    found: dict[tuple[int, int], int] = {}
    end, period = np.zeros(len(words) + 1, np.int64), np.ones(len(words) + 1, np.int64)
    for gram, at, lag in _seeds(words):
        # A multiple of the period of a run around both grams leads to the same run again.
        new = (end[at] < at + lag + gram) | (lag % period[at] != 0)
        covered: dict[int, int] = {}
        for i, d in zip(at[new].tolist(), lag[new].tolist()):
            if i < covered.get(d, 0):
                continue
            start, stop = i + 1 - _extent(words, i, d, -1), i + _extent(words, i, d, 1)
            covered[d] = stop
            length = stop - start + d
            if stop - start < d or length < LEAST or (start, length) in found:
                continue
            found[start, length] = d
            further = end[start:start + length] < start + length
            end[start:start + length][further] = start + length
            period[start:start + length][further] = d
    return sorted((start, length, d) for (start, length), d in found.items())


def _blocks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of all texts, in blocks of whole texts."""
    block, size = [], 0
    for text in texts:
        words = text.encode().split() if text else []
        block.append(words)
        size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def _described(block: list[list[bytes]]) -> Iterator[tuple[int, list[tuple[int, int, int]], str]]:
    """Number of words, runs and collapsed text for each text of a block."""
    numbers, first = [np.zeros(0, np.int64)], 0
    for words in block:  # a text has word numbers of its own, so no match leaves it
        known: dict[bytes, int] = {}
        numbers.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)) + first)
        first += len(known)
    runs = find_runs(np.concatenate(numbers))
    begin, r = 0, 0
    for words in block:
        own, kept, upto = [], [], 0
        while r < len(runs) and runs[r][0] < begin + len(words):
            start, length, d = runs[r]
            own.append((start - begin, length, d))
            r += 1
        for start, stop in sorted((start + d, start + length) for start, length, d in own):
            if start > upto:
                kept += words[upto:start]
            upto = max(upto, stop)
        yield len(words), own, b" ".join(kept + words[upto:]).decode()
        begin += len(words)


def periodic_runs(docs: DataFrame, text: str = "text") -> Column:
    """A column for ``docs``: ``n_words``, all ``runs`` and the ``collapsed`` text.

    Words are separated by ASCII white space and numbered from 0; runs are ordered by start, then
    length. The collapsed text keeps the first period of each run; its words are joined by one space.
    A null, empty or blank text has no words and collapses to the empty text. A text is searched
    whole, whatever its length: the memory needed grows with the longest one. Every row has its own
    result, equal for equal texts.
    """

    @F.pandas_udf(SCHEMA)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = [row for block in _blocks(texts) for row in _described(block)]
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return search(docs[text])
