"""Benchmark passages in training texts, found with a suffix automaton of all test items.

The automaton accepts every run of words of every item. Each text's words are
streamed through it while it keeps the length of the longest run that ends at
the current word. Where that length reaches the window, the last words are a
passage of the benchmark; an item shorter than the window must occur whole.
Words that no item contains end every match, so only stretches of known words
that are long enough are streamed at all.

An automaton goes to every task, so a benchmark of over `PART_WORDS` words gets
several, one after the other. Each gives the places of its passages, which are
united per text before any word is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertscope.llm.textbytes import ALPHANUMERIC, Block, Words, blocks, find_words
from alertscope.sources.tables import new_run_dir

PART_WORDS = 500_000

RESULT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())), ("cleaned", pa.string())])
RESULT_TYPE = "struct<n_words: bigint, n_hit: bigint, items: array<bigint>, cleaned: string>"


class SuffixAutomaton:
    """All word runs of a set of items, each given as a list of word hashes."""

    def __init__(self, items: list[tuple[int, list[int]]], window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: By state, the items that contain its runs; by state, length and item of the short items that end there.
        self.within: dict[int, set[int]] = {}
        self.short: dict[int, list[tuple[int, int]]] = {}
        for item, words in items:
            state = 0
            for word in words:
                state = at = self.next[state][word]
                while self.length[at] >= window and item not in self.within.setdefault(at, set()):
                    self.within[at].add(item)
                    at = self.link[at]
            if 0 < len(words) < window:
                while self.length[self.link[state]] >= len(words):
                    state = self.link[state]
                self.short.setdefault(state, []).append((len(words), item))
        self.vocabulary = np.unique(np.array([w for _, words in items for w in words], np.uint64))
        self.shortest = min((min(len(words), window) for _, words in items if words), default=0)

    def _extend(self, last: int, word: int) -> int:
        """Add the run of state `last` followed by `word`."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter runs of state `known` a state of their own."""
        copy = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def stream(self, words: list[int], hit: np.ndarray) -> set[int]:
        """Mark the words of `hit` that lie in a benchmark passage; return the items that the passages come from."""
        items: set[int] = set()
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            matched += 1
            at = state
            if matched >= self.window:
                while self.length[self.link[at]] >= self.window:
                    at = self.link[at]
                hit[i + 1 - self.window : i + 1] = True
                items |= self.within[at]
            while self.short and at > 0:
                for size, item in self.short.get(at, ()):
                    if size <= matched:
                        hit[i + 1 - size : i + 1] = True
                        items.add(item)
                at = self.link[at]
        return items


def _passages(words: Words, automaton: SuffixAutomaton) -> tuple[np.ndarray, dict[int, set[int]]]:
    """Whether each word of a block lies in a benchmark passage, and by text the items that its passages come from."""
    hit = np.zeros(len(words.hashes), bool)
    found: dict[int, set[int]] = {}
    if len(automaton.vocabulary) and len(hit):
        place = np.minimum(np.searchsorted(automaton.vocabulary, words.hashes), len(automaton.vocabulary) - 1)
        known = np.concatenate([[False], automaton.vocabulary[place] == words.hashes, [False]])
        edges = np.zeros(len(hit) + 1, bool)
        edges[words.bounds] = True
        begins = np.flatnonzero(known[1:] & (~known[:-1] | edges))
        ends = np.flatnonzero(known[:-1] & (~known[1:] | edges))
        long = ends - begins >= automaton.shortest
        texts = np.searchsorted(words.bounds, begins, "right") - 1
        for begin, end, text in zip(begins[long].tolist(), ends[long].tolist(), texts[long].tolist()):
            items = automaton.stream(words.hashes[begin:end].tolist(), hit[begin:end])
            if items:
                found.setdefault(text, set()).update(items)
    return hit, found


def _judge(block: Block, words: Words, hit: np.ndarray, found: dict[int, set[int]], percent: int, clean: bool) -> list[dict]:
    """RESULT of each text of a block."""
    results = []
    sums = np.concatenate([[0], np.cumsum(hit)])
    for text, (first, last) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        n_hit, cleaned = int(sums[last] - sums[first]), None
        if clean:
            data = block.data[block.bounds[text] : block.bounds[text + 1]]
            if n_hit and 100 * n_hit >= percent * (last - first):
                data = _cut(data, hit[first:last], words.starts[first:last] - block.bounds[text])
            cleaned = data.tobytes().decode()
        results.append({"n_words": last - first, "n_hit": n_hit, "items": sorted(found.get(text, ())), "cleaned": cleaned})
    return results


def _cut(data: np.ndarray, hit: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """`data` without the hit words and what follows each up to the next word."""
    gone = np.zeros(len(data), bool)
    for word in np.flatnonzero(hit):
        gone[starts[word] : starts[word + 1] if word + 1 < len(starts) else len(data)] = True
    return data[~gone]


def _parts(benchmark: DataFrame, window: int, part_words: int) -> Iterator[list[tuple[int, list[int]]]]:
    """The items of `benchmark` and their words, in parts of about `part_words` words at most.

    A longer item is split so that each run of `window` words is whole in one piece.
    """
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("bigint"), "text").distinct()
    part, total = [], 0
    for item_id, text in rows.toLocalIterator():
        for block in blocks(pa.array([text])):
            words = find_words(block, ALPHANUMERIC).hashes
            for begin in range(0, max(1, len(words) - window + 1), part_words):
                piece = words[begin : begin + part_words + window - 1].tolist()
                if part and total + len(piece) > part_words:
                    yield part
                    part, total = [], 0
                part.append((item_id, piece))
                total += len(piece)
    yield part


def index_items(benchmark: DataFrame, window: int = 13) -> SuffixAutomaton:
    """One automaton of all items of `benchmark` (item_id, text), which must fit into each task; `examine_documents` takes any number.

    Items without an id or without words are left out.
    """
    return SuffixAutomaton(sorted(chain.from_iterable(_parts(benchmark, window, PART_WORDS))), window)


def examine(text: Column | str, automaton: SuffixAutomaton, percent: int = 5, clean: bool = False) -> Column:
    """What each whole text has of the benchmark, as a struct.

    n_words; n_hit, the words inside benchmark passages; items, the sorted ids
    of the items that these come from; and, if `clean`, the text without its
    passages where they make up at least `percent` % of its words, else unchanged.
    NULL counts as a text without words.
    """
    shared = SparkContext.getOrCreate().broadcast(automaton)

    def examined(texts: pa.Array) -> pa.Array:
        results = []
        for block in blocks(texts):
            words = find_words(block, ALPHANUMERIC)
            results += _judge(block, words, *_passages(words, shared.value), percent, clean)
        return pa.array(results, RESULT)

    return F.arrow_udf(examined, RESULT_TYPE)(text)


def examine_documents(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5, clean: bool = False, part_words: int = PART_WORDS) -> DataFrame:
    """`docs` with what `examine` finds in their column text as benchmark_found, for a benchmark (item_id, text) of any size."""
    parts = _parts(benchmark, window, part_words)
    first, second = next(parts), next(parts, None)
    if second is None:
        return docs.withColumn("benchmark_found", examine("text", SuffixAutomaton(sorted(first), window), percent, clean))

    spark = docs.sparkSession
    root = new_run_dir(spark, "benchmark-passages")
    docs.withColumn("benchmark_row", F.monotonically_increasing_id()).write.parquet(f"{root}/docs")
    docs = spark.read.parquet(f"{root}/docs")
    for part in chain([first, second], parts):
        shared = SparkContext.getOrCreate().broadcast(SuffixAutomaton(sorted(part), window))
        _write_passages(docs.select("benchmark_row", "text"), shared, f"{root}/passages")
        shared.destroy()
    united = spark.read.parquet(f"{root}/passages").groupBy("benchmark_row").agg(
        F.flatten(F.collect_list("edges")).alias("benchmark_edges"), F.flatten(F.collect_list("items")).alias("benchmark_items")
    )

    def judged(texts: pa.Array, edges: pa.Array, items: pa.Array) -> pa.Array:
        results = []
        for block in blocks(texts):
            words = find_words(block, ALPHANUMERIC)
            hit, found = np.zeros(len(words.hashes), bool), {}
            for text in range(block.last - block.first):
                places = edges[block.first + text].as_py() or []
                for begin, end in zip(places[::2], places[1::2]):
                    hit[words.bounds[text] + begin : words.bounds[text] + end] = True
                found[text] = set(items[block.first + text].as_py() or [])
            results += _judge(block, words, hit, found, percent, clean)
        return pa.array(results, RESULT)

    found = F.arrow_udf(judged, RESULT_TYPE)("text", "benchmark_edges", "benchmark_items")
    return docs.join(united, "benchmark_row", "left").withColumn("benchmark_found", found).drop("benchmark_row", "benchmark_edges", "benchmark_items")


def _write_passages(docs: DataFrame, shared: Broadcast[SuffixAutomaton], path: str) -> None:
    """Add to `path` the passages of each text that has any: edges, the first word of each and the one after its last, and items."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch.column(1)):
                words = find_words(block, ALPHANUMERIC)
                hit, found = _passages(words, shared.value)
                for text, items in found.items():
                    own = np.concatenate([[False], hit[words.bounds[text] : words.bounds[text + 1]], [False]])
                    rows.append((batch.column(0)[block.first + text].as_py(), np.flatnonzero(own[1:] != own[:-1]), sorted(items)))
            kinds = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], ["benchmark_row", "edges", "items"])

    docs.mapInArrow(find, "benchmark_row bigint, edges array<bigint>, items array<bigint>").write.mode("append").parquet(path)


def contaminated(found: Column, percent: int = 5) -> Column:
    """Whether benchmark passages make up at least `percent` % of a text's words."""
    return (found["n_hit"] > 0) & (100 * found["n_hit"] >= percent * found["n_words"])
