"""Groups of vectors against all pairs, on small vectors made up here."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from alertscope.llm import embedding_groups

SCHEMA = "vec_id bigint, embedding array<float>, label int, size string"


def expected(rows, cosine=0.93):
    """(n_links, component_id, kept) by vec_id, from the cosine of every pair."""
    usable = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    links = collections.defaultdict(set)
    for i, a in enumerate(usable):
        for b in usable[:i]:
            if a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.float64(a[1]), np.float64(b[1])
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
                    links[a[0]].add(b[0])
                    links[b[0]].add(a[0])
    found = {}
    for vec_id in sorted(r[0] for r in rows):
        reached, new = {vec_id}, {vec_id}
        while new:
            new = {other for one in new for other in links[one]} - reached
            reached |= new
        found[vec_id] = len(links[vec_id]), min(reached), min(reached) == vec_id
    return found


@pytest.fixture(scope="module")
def rows():
    """Crowds of near copies, equal and scaled vectors, a chain in which only neighbours are alike, and odd vectors."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = [centres[rng.integers(12)] + rng.normal(size=16) * rng.choice([0.05, 0.2, 0.3]) for _ in range(500)]
    vectors += [np.r_[np.cos(a), np.sin(a), np.zeros(14)] for a in np.arange(0, 3, 0.3)]
    vectors += [vectors[3]] * 40 + [vectors[3] * 1e-30, vectors[3] * 1e30]
    rows = [(i, [float(np.float32(x)) for x in v], int(rng.integers(2))) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, rows[3][1][:8], rows[3][1][:8]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[3][1], None), (2001, rows[3][1], None)]
    rng.shuffle(rows := [(*r, "x") for r in rows])
    return [(int(i), v, None if label is None else int(label), x) for i, v, label, x in rows]


@pytest.mark.parametrize("block,fan_out", [(1024, 3), (16, 1)])
def test_groups_match_all_pairs(spark, rows, monkeypatch, block, fan_out):
    monkeypatch.setattr(embedding_groups, "BLOCK", block)
    monkeypatch.setattr(embedding_groups, "FAN_OUT", fan_out)
    found = embedding_groups.group_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert {r.vec_id: tuple(r[1:]) for r in found.collect()} == expected(rows)


def test_distant_blocks_are_never_compared(spark):
    boxes = [(0, 2, [float(i)] + [0.0] * 5, [i + 0.5] + [0.0] * 5, i) for i in range(40)]
    boxes = spark.createDataFrame(boxes, "label int, size int, low array<double>, high array<double>, number bigint")
    pairs = {(r.a, r.b) for r in embedding_groups._close_blocks(boxes, 0.6).collect()}
    assert pairs == {(i, j) for i in range(40) for j in (i, i + 1) if j < 40}


def test_empty_table(spark):
    assert embedding_groups.group_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
