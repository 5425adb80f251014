"""Passages that occur again, against a count of all windows. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from trapcast.llm import substrings


def windows_found(texts, length):
    """For each text, the bytes in windows that start more than once."""
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        hit = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                hit[i:i + length] = True
        found.append(hit)
    return found


def test_merged_transforms_find_all_repeated_windows():
    rng = random.Random(1)
    for case in range(60):
        alphabet = b"ab" if case % 2 else b"abcdefgh"
        shared = [bytes(rng.choices(alphabet, k=rng.randrange(20, 90))) for _ in range(3)]
        texts = [b"".join([bytes(rng.choices(alphabet, k=rng.randrange(30))), rng.choice(shared), bytes(rng.choices(alphabet, k=20))])
                 for _ in range(rng.randrange(1, 12))]
        counts = np.array([rng.choice([1, 1, 2]) for _ in texts])
        times = Counter()
        for t, n in zip(texts, counts):
            for i in range(len(t) - 19):
                times[t[i:i + 20]] += n
        want = [[i for i in range(len(t) - 19) if times[t[i:i + 20]] > 1] for t in texts]
        for shard in (64, 10_000):
            assert [f.tolist() for f in substrings.repeated_windows(texts, counts, 20, 5, shard)] == want


@pytest.mark.parametrize("frequent, crowded", [(10_000, 1 << 21), (2, 2_000)])
def test_repeated_passages_are_those_of_all_windows(spark, monkeypatch, frequent, crowded):
    monkeypatch.setattr(substrings, "FREQUENT", frequent)
    rng = random.Random(7)
    some = lambda n: "".join(rng.choices("abcdefgh ïł語", k=n))
    passage, long = some(260), some(900)
    texts = [None, "", "short", some(199), some(3000), long, long, long[:400] + "x" + long[400:], " " * 3000, "ab" * 700 + some(50),
             passage[:230], passage * 2, some(150) + long[100:240] + some(90), *(some(rng.randrange(150)) + passage + some(90) for _ in range(30))]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, some(500), None), (None, long, None), (4, texts[4], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    found = substrings.repeats(docs, crowded=crowded).withColumn("kept", substrings.kept()).collect()
    contents = [(t or "").encode() for _, t, _ in rows]
    want = Counter((key, t, bytes(np.frombuffer(t, np.uint8)[~hit]))
                   for (key, _, _), t, hit in zip(rows, contents, windows_found(contents, 200)))
    assert Counter((r.doc_id, bytes(r.content), bytes(r.kept)) for r in found) == want
    assert all(a.stop < b.start for r in found for a, b in zip(r.spans, r.spans[1:]))


def test_no_documents(spark):
    assert substrings.repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_long_text_in_chunks(monkeypatch):
    text = random.Random(2).randbytes(700_000)
    found = [p for chunk in substrings.pieces(text) for p in zip(*chunk)]
    assert [i for start, windows, *_ in found for i in range(start, start + windows)] == list(range(len(text) - 199))
