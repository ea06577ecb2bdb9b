"""Repeated passages against a search of every period, on small texts made up here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from alertscope.llm import periodicity


def all_runs(words):
    """(start, length, period) of every stretch that keeps a period at least three times around, over 24 words or more."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def stuck_texts(seed, n=150):
    rng = random.Random(seed)
    for _ in range(n):
        size, kinds = rng.randrange(1, 500), rng.choice([1, 2, 3, 60])
        words = [rng.choice("aAbcdefghij") * (1 + rng.randrange(kinds) // 11) for _ in range(size)]
        start = rng.randrange(size)
        period = 1 + (size - start) // rng.choice([2, 3, 4, 9])
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(size)]
        if rng.random() < 0.3:
            words[rng.randrange(size)] = "other"
        yield rng.choice([" ", "\n", " \t"]).join(words)


ODD = [None, "", " \x0b\x0c", "a\x1cb\x85  c", "x " * 24, "x " * 23, "tic tac " * 5000, "a" * 40000, "same " * 30, "same " * 30]


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_match_a_search_of_every_period(spark, seed):
    texts = ODD + list(stuck_texts(seed))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string").repartition(3)
    found = {row.doc_id: row for row in periodicity.repeated_passages(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words) if len(words) < 5000 else [(0, 10000, 2)]
        most = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None,) * 3)
        again = {place for start, length, period in runs for place in range(start + period, start + length)}
        left = " ".join(word for place, word in enumerate(words) if place not in again)
        lines = "".join("%d,%d,%d\n" % run for run in runs)
        expected = (i, len(runs), *most, 1000 * most[1] // most[2] if runs else None, digest(lines), digest(left))
        assert tuple(found[i]) == expected, text


def test_runs_next_to_words_that_share_a_number():
    """Words 255 apart look alike to the transform; a false recurrence must not hide the true one beside it."""
    rng = np.random.default_rng(2)
    for _ in range(200):
        size, period = int(rng.integers(100, 400)), int(rng.integers(1, 60))
        words = np.resize(rng.choice([1, 2, 256, 257, 511, 512, 3], period), size)
        words[: size // 4] = rng.choice([1, 256, 511], size // 4)
        assert list(zip(*(part.tolist() for part in periodicity.find_runs(words)))) == [(s, s + n, p) for s, n, p in all_runs(words.tolist())]


def test_recurrences_are_exact_at_every_scale():
    rng = np.random.default_rng(1)
    for size in (8, 64, 1024):
        words = rng.integers(0, 10**6, 8 * size)
        words[3 * size + 5 : 4 * size + 5] = words[size : 2 * size]
        starts, distances = periodicity.recurrences(words, np.arange(0, 8) * size, size, size)
        assert (size, 2 * size + 5) not in zip(starts, distances)  # outside the window
        words[2 * size + 5 : 3 * size + 5] = words[size : 2 * size]
        assert (size, size + 5) in set(zip(*(part.tolist() for part in periodicity.recurrences(words, np.arange(0, 8) * size, size, size))))


def test_empty_table(spark):
    assert periodicity.repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
