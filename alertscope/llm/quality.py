"""Quality scores by a vote of the nearest labelled texts.

Every text becomes a vector of hashed byte trigrams over its whole length and
of words said twice in a row, weighted by inverse document frequency and
projected to a few latent dimensions (latent semantic analysis). The vectors of a bounded sample of
labelled texts are broadcast. Each text is compared with all of them, a block
of texts at a time, and its score is the mean label of the nearest ones,
weighted by cosine similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertscope.llm.textbytes import Block, blocks, word_hashes

TRIGRAMS = 1 << 11
FEATURES = TRIGRAMS + 1

#: Texts counted together; each takes a row of FEATURES numbers, however short it is.
TOGETHER = 256

#: Labelled texts to learn from, and so to collect, broadcast and compare with.
MAX_TEXTS = 4000


class Voters(NamedTuple):
    """Labelled texts as latent vectors, and what turns another text into one."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    base: float


def feature_counts(block: Block) -> np.ndarray:
    """Texts x FEATURES: occurrences of each hashed run of three bytes, and of words that repeat the word before them."""
    texts = len(block.bounds) - 1
    data = np.concatenate([block.data, np.zeros(2, np.uint8)]).astype(np.int64)
    code = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * 2654435761 >> 7 & (TRIGRAMS - 1)
    code += np.repeat(np.arange(texts) * FEATURES, np.diff(block.bounds))
    counts = np.bincount(code, minlength=texts * FEATURES).reshape(texts, FEATURES).astype(np.float32)
    words, bounds = word_hashes(block)
    repeats = np.zeros(len(words) + 1, np.int64)
    repeats[2:] = np.cumsum(words[1:] == words[:-1]) if len(words) > 1 else 0
    counts[:, TRIGRAMS] = repeats[bounds[1:]] - repeats[np.minimum(bounds[:-1] + 1, bounds[1:])]
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def _packed_counts(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for block in blocks(texts, most=TOGETHER) for row in _unit(feature_counts(block)).astype(np.float16)], pa.binary())


def fit(labelled: DataFrame, max_texts: int = MAX_TEXTS, dimensions: int = 96) -> Voters:
    """Learn from `labelled` (doc_id, text, label 0 or 1).

    At most `max_texts` rows are used, those whose ids hash lowest; that bound
    also limits what is collected and broadcast. Rows without a label are left
    out. Without any row, every score is 0.5.
    """
    chosen = labelled.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "label").limit(max_texts)
    rows = chosen.select(F.arrow_udf(_packed_counts, "binary")("text").alias("counts"), F.col("label").cast("float").alias("label")).collect()
    if not rows:
        return Voters(np.zeros((FEATURES, dimensions), np.float32), np.zeros((1, dimensions), np.float32), np.array([0.5], np.float32), 0.5)
    counts, labels = np.stack([np.frombuffer(row.counts, np.float16) for row in rows]), np.array([row.label for row in rows], np.float32)
    del rows
    return _voters(counts, labels, dimensions)


def _voters(counts: np.ndarray, labels: np.ndarray, dimensions: int) -> Voters:
    """Learn from packed counts. They are unpacked once at a time, as this runs where memory is shared with the whole application."""
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    weighted = counts * rarity
    for first in range(0, len(weighted), TOGETHER):
        weighted[first : first + TOGETHER] = _unit(weighted[first : first + TOGETHER])
    alike = weighted.T @ weighted
    del weighted
    _, axes = np.linalg.eigh(alike)  # ascending eigenvalues
    projection = rarity[:, None] * axes[:, ::-1][:, :dimensions].astype(np.float32)
    del alike, axes
    return Voters(projection, _unit(counts.astype(np.float32) @ projection), labels, float(labels.mean()))


def votes(counts: np.ndarray, voters: Voters, neighbours: int) -> np.ndarray:
    """The score of each row of feature counts."""
    likeness = _unit(_unit(counts) @ voters.projection) @ voters.vectors.T
    if likeness.shape[1] > neighbours:
        nearest = np.argpartition(-likeness, neighbours, axis=1)[:, :neighbours]
        likeness, labels = np.take_along_axis(likeness, nearest, 1), voters.labels[nearest]
    else:
        labels = np.broadcast_to(voters.labels, likeness.shape)
    weight = np.maximum(likeness, 0) ** 8
    # The share of label 1 among all labelled texts counts as one faint vote, which decides where nothing is near.
    return np.clip(((weight * labels).sum(1) + 1e-3 * voters.base) / (weight.sum(1) + 1e-3), 0, 1)


def quality_score(text: Column | str, voters: Voters, neighbours: int = 7) -> Column:
    """Score from 0 to 1 of each text; higher: label 1 is likelier. NULL counts as empty."""
    shared = SparkContext.getOrCreate().broadcast(voters)

    def score(texts: pa.Array) -> pa.Array:
        found = [votes(feature_counts(block), shared.value, neighbours) for block in blocks(texts, most=TOGETHER)]
        return pa.array(np.concatenate([*found, np.zeros(0)]).astype(np.float64))

    return F.arrow_udf(score, "double")(text)


def training_rows(docs: DataFrame, labels: DataFrame, label: str = "quality", max_texts: int = MAX_TEXTS) -> DataFrame:
    """doc_id, text and label of the labelled documents that are not held out, `max_texts` of them at most.

    The labels are chosen first, so few enough are left to broadcast and no text is moved but theirs.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull()).select(F.col("doc_id").alias("__id"), F.col(label).alias("label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("__id"), "__id").limit(max_texts))
    return docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("__id")).select("doc_id", "text", "label")


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside for evaluation: a quarter of all, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
