"""Passages that repeat themselves over and over, found by convolution, and cut down to one round.

A run is a stretch of words in which each word equals the one a fixed period
before it, at least three times around. Periods are searched by scale: from 8
words on, each scale covers periods up to twice as long. A run of such a
period contains a whole block of the scale's size that recurs one period
later. The sum of squared differences between a block and every place of the
window after it is one convolution. It is computed with a number-theoretic
transform, so it is exact, and it is zero only where the block recurs. The
distances found this way are seeds, which are then extended word by word.
"""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertscope.llm.textbytes import blocks

#: What counts as a run: words in all, and times around its period.
LEAST_WORDS, LEAST_ROUNDS = 24, 3

#: Words in a block of the first scale, which serves all shorter periods too.
FIRST_SCALE = 8

#: Transforms work modulo this prime, 15 * 2**27 + 1, of which 31 is a primitive root.
PRIME, ROOT = 15 * 2**27 + 1, 31

#: Texts searched together, in bytes, and numbers transformed together.
TOGETHER, TRANSFORMED = 1 << 20, 1 << 18

RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"

_FAR = np.iinfo(np.int64).max


class Runs(NamedTuple):
    """Runs of one sequence, by start and then period."""

    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray


_twiddles: dict[tuple[int, bool], np.ndarray] = {}


def _powers(half: int, inverse: bool) -> np.ndarray:
    """The first `half` powers of a root of unity of order 2 * half, or of its inverse."""
    if (half, inverse) not in _twiddles:
        root = pow(ROOT, (PRIME - 1) // (2 * half) * (-1 if inverse else 1), PRIME)
        powers = np.ones(1, np.int64)
        while len(powers) < half:
            powers = np.concatenate([powers, powers * pow(root, len(powers), PRIME) % PRIME])
        _twiddles[half, inverse] = powers
    return _twiddles[half, inverse]


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    shape, half = rows.shape, rows.shape[1] // 2
    while half:
        pairs = rows.reshape(shape[0], -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME * _powers(half, False) % PRIME], 2)
        half //= 2
    return rows.reshape(shape)


def _restore(rows: np.ndarray) -> np.ndarray:
    """The rows that `_transform` turned into these."""
    shape, half = rows.shape, 1
    while half < shape[1]:
        pairs = rows.reshape(shape[0], -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _powers(half, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME], 2)
        half *= 2
    return rows.reshape(shape) * pow(shape[1], -1, PRIME) % PRIME


def recurrences(words: np.ndarray, starts: np.ndarray, size: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of each block words[start:start + size] and where it may recur, from `offset` to `offset + size - 1` words later.

    Words stand for themselves by small numbers, so that no sum reaches the
    prime. All recurrences are found; words that share a number may add others.
    """
    codes = np.zeros(len(words) + 3 * size, np.int64)
    codes[: len(words)] = words % min(255, isqrt((PRIME - 1) // size) - 1) + 1
    found_starts, found_distances = [], []
    step = max(1, TRANSFORMED // (2 * size))
    for first in range(0, len(starts), step):
        here = starts[first : first + step, None]
        block, window = codes[here + np.arange(size)], codes[here + offset + np.arange(2 * size)]
        mirrored = np.zeros_like(window)
        mirrored[:, -np.arange(size)] = block
        products = _restore(_transform(mirrored) * _transform(window) % PRIME)[:, :size]
        squares = np.cumsum(np.pad(window**2, ((0, 0), (1, 0))), 1)
        squares = squares[:, size : 2 * size] - squares[:, :size] + (block**2).sum(1, keepdims=True)
        row, distance = np.nonzero(squares == 2 * products)
        found_starts.append(here[row, 0])
        found_distances.append(distance + offset)
    starts, distances = (np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64) for parts in (found_starts, found_distances))
    return starts[distances > 0], distances[distances > 0]


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements two sequences have in common."""
    done, step = 0, 64
    while done < len(a):
        differ = a[done : done + step] != b[done : done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return len(a)


def find_runs(words: np.ndarray) -> Runs:
    """All runs of a sequence of non-negative numbers; a negative number stands between two texts and must be unique."""
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    until_again = np.full(-(-len(words) // FIRST_SCALE) * FIRST_SCALE, _FAR)
    until_again[order[:-1][again]] = (order[1:] - order[:-1])[again]
    farthest = until_again.reshape(-1, FIRST_SCALE).max(1)

    found: dict[tuple[int, int], int] = {}
    known = Runs(*np.zeros((3, 0), np.int64))
    size = FIRST_SCALE
    while LEAST_ROUNDS * size <= len(words) or size == FIRST_SCALE:
        # A block with a word that isn't said again within the window can't recur there.
        starts = np.flatnonzero(farthest < 2 * size) * size
        if len(known.start):
            reach = np.maximum.accumulate(known.stop)
            longest = np.maximum.accumulate(np.where(known.stop == reach, np.arange(len(reach)), 0))

        def repeats(starts: np.ndarray, stops: np.ndarray, distances: np.ndarray | None = None) -> np.ndarray:
            """Whether a stretch lies in a known run, and so recurs only at multiples of the run's period."""
            if not len(known.start):
                return np.zeros(len(starts), bool)
            place = np.searchsorted(known.start, starts, "right") - 1
            run = longest[np.maximum(place, 0)]
            inside = (place >= 0) & (known.stop[run] >= stops)
            return inside & ((known.period[run] <= size) if distances is None else (distances % known.period[run] == 0))

        starts = starts[~repeats(starts, starts + 3 * size)]
        seeds = [recurrences(words, starts, size, offset) for offset in ([0, size] if size == FIRST_SCALE else [size])]
        at, distance = (np.concatenate(parts) for parts in zip(*seeds))
        fresh = ~repeats(at, at + size + distance, distance)
        at, distance = at[fresh], distance[fresh]
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        last, alike_to = 0, 0
        for start, period in zip(at.tolist(), distance.tolist()):
            if period == last and start + size <= alike_to:
                continue  # in the same stretch as the block before
            low = start - _alike(words[:start][::-1], words[period : start + period][::-1])
            alike_to, last = start + _alike(words[start : len(words) - period], words[start + period :]), period
            high = alike_to + period
            if high - low >= max(LEAST_WORDS, LEAST_ROUNDS * period):
                found[low, high] = min(period, found.get((low, high), period))
        runs = np.array(sorted((low, period, high) for (low, high), period in found.items()), np.int64).reshape(-1, 3)
        known = Runs(runs[:, 0], runs[:, 2], runs[:, 1])
        farthest = np.append(farthest, _FAR)[: len(farthest) + len(farthest) % 2].reshape(-1, 2).max(1)
        size *= 2
    return known


def _search(texts: pa.Array) -> pa.Array:
    """Runs and collapsed text of each of a few texts."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    told = pc.not_equal(split.values, "").to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(told)])[split.offsets.to_numpy()]  # of each text's words among all words
    words = split.values.filter(pa.array(told))
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    sequence = np.zeros(len(words) + len(texts), np.int64)
    place = np.arange(len(words)) + text
    sequence[place] = words.dictionary_encode().indices.to_numpy()
    sequence[offsets[1:] + np.arange(len(texts))] = -1 - np.arange(len(texts))
    runs = find_runs(sequence)

    first = offsets[:-1] + np.arange(len(texts))
    home = np.searchsorted(first, runs.start, "right") - 1
    edges = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(edges, runs.start + runs.period, 1)
    np.add.at(edges, runs.stop, -1)
    kept = np.cumsum(edges)[place] == 0
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)])[offsets], pa.int32()), words.filter(pa.array(kept)))
    table = pa.StructArray.from_arrays([pa.array(c) for c in (runs.start - first[home], runs.stop - runs.start, runs.period)], ["start", "length", "period"])
    bounds = pa.array(np.searchsorted(home, np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, table), pc.binary_join(lists, " ").cast(pa.string())], ["runs", "collapsed"])


def _periodic(texts: pa.Array) -> pa.Array:
    parts = [_search(texts.slice(b.first, b.last - b.first)) for b in blocks(texts, TOGETHER)]
    return pa.concat_arrays(parts) if parts else _search(texts)


def periodic_runs(text: Column | str) -> Column:
    """`runs` (start, length and period in words, by start and period) and `collapsed`: the words left when each run keeps one round only.

    Words are separated by white space and are equal when identical. The words
    that are left are joined by single spaces. NULL and empty texts have no
    runs and an empty collapsed text.
    """
    return F.arrow_udf(_periodic, RESULT)(text)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """How each row of `docs` (doc_id, text) repeats itself: its runs, the most repetitive one, and what is left without them.

    start, length, period and exponent_milli (thousandths of length / period)
    describe the run that goes around most often, the first one of equals;
    they are NULL without runs. runs_sha256 digests the line
    `start,length,period` of every run, collapsed_sha256 the collapsed text.
    """
    found = docs.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    rounder = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    most = F.reduce("runs", F.try_element_at("runs", F.lit(1)), lambda best, run: F.when(rounder(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n")))
    found = found.withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
