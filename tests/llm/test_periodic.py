"""Runs of words with a period, against every start and period. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from trapcast.llm import jobs, periodic


def every_run(words):
    """All runs by trying each period on the whole text."""
    found = {}
    for d in range(1, len(words) // 2 + 1):
        start = None
        for x in range(len(words) - d + 1):
            same = x + d < len(words) and words[x] == words[x + d]
            if same and start is None:
                start = x
            if not same and start is not None:
                length = x - start + d
                if length >= max(12, 2 * d):
                    found.setdefault((start, length), d)
                start = None
    return sorted((start, length, d) for (start, length), d in found.items())


def test_runs_are_those_of_every_period():
    rng = random.Random(5)
    for case in range(400):
        words = [rng.randrange(rng.choice([2, 3, 9])) for _ in range(rng.randrange(1, 60))]
        for _ in range(rng.randrange(4)):
            part = words[rng.randrange(len(words)):][:rng.randrange(1, 50)]
            words += part * rng.randrange(1, 5) + part[:rng.randrange(9)]
        assert periodic.find_runs(np.array(words)) == every_run(words), (case, words)


def test_one_word_fills_a_long_text():
    assert periodic.find_runs(np.zeros(1_000_000, np.int64)) == [(0, 1_000_000, 1)]
    pair = np.tile(np.arange(5000), 100)
    assert periodic.find_runs(pair) == [(0, 500_000, 5000)]


def test_texts_keep_the_first_period(spark):
    texts = [None, "", " \n ", "one", "a b " * 6, "x " + "a b c " * 4 + "a", "ja " * 11, "ja " * 12 + "nein", "ja " * 12, "ja " * 12,
             "c " + " ".join(f"w{i}" for i in range(40)) + " " + " ".join(f"w{i}" for i in range(40)), "naïve\x1c\x85 " * 15]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    rows = {r.doc_id: r.found for r in docs.withColumn("found", periodic.periodic_runs(docs)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = every_run(words)
        dropped = {x for start, length, d in runs for x in range(start + d, start + length)}
        assert [tuple(r) for r in rows[i].runs] == runs and rows[i].n_words == len(words)
        assert rows[i].collapsed == b" ".join(w for x, w in enumerate(words) if x not in dropped).decode()
    assert rows[5].collapsed == "x a b c"
    assert docs.limit(0).select(periodic.periodic_runs(docs)).count() == 0
    longest = {r.doc_id: r for r in jobs.run_digests(docs).collect()}
    assert (longest[5].start, longest[5].length, longest[5].period, longest[5].exponent_milli) == (1, 13, 3, 4333)
    assert longest[0].start is None and longest[0].n_runs == 0
