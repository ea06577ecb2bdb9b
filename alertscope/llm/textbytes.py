"""Words and shingles of Arrow text columns as numpy arrays of 64-bit hashes.

The helpers work on the UTF-8 bytes of many texts at once, so a word costs
nanoseconds and no Python string. Two different words share a hash with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 17

_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 2**64)

#: Words separated by white space: any byte but a space and \\t to \\r.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Words of letters and digits: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = bytes(b + 0x20 if 0x41 <= b < 0x5B else b for b in range(256))


class Block(NamedTuple):
    """The bytes of the consecutive texts first to last - 1; text i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, most: int | None = None) -> Iterator[Block]:
    """Consecutive texts in blocks of about `block_bytes` and at most `most` texts; a longer text is a block of its own. NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts), first + (most or len(texts)))
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64, kept for the next block."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """The words of a block in order; text i has the words bounds[i] to bounds[i + 1] - 1."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # each word's first byte in the block
    stops: np.ndarray  # and the byte after its last


def find_words(block: Block, letters: np.ndarray = NOT_SPACE) -> Words:
    """The words of a block, told apart by `letters` and hashed with ASCII letters in lower case."""
    lowered = block.data.tobytes().translate(_LOWER)
    data = np.frombuffer(lowered, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = np.frombuffer(lowered.translate(letters.tobytes()), bool)
    begins = inside[1:] & ~inside[:-1]
    begins[block.bounds[:-1]] |= inside[1:][block.bounds[:-1]]  # a word ends where its text ends
    ends = inside[:-1] & ~inside[1:]
    ends[block.bounds[1:]] |= inside[:-1][block.bounds[1:]]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _power("up", _PRIME, len(data)), out=sums[1:])
    hashes = mixed((sums[stops] - sums[starts]) * _power("down", _INVERSE, len(data) + 1)[starts])
    return Words(hashes, np.searchsorted(starts, block.bounds), starts, stops)


def word_hashes(block: Block, letters: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and bounds of `find_words`."""
    return find_words(block, letters)[:2]


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, text numbers) of all runs of `size` words; a text with fewer words, but not none, gives its whole run."""
    total = np.zeros(len(words), np.uint64)
    place = np.arange(len(words))
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    left = bounds[1:][text] - place  # words from here to the end of the text
    short = (lengths[text] < size) & (place == bounds[:-1][text])
    for k in range(size):
        here = left > k
        total[here] += mixed(words[place[here] + k] + np.uint64((k + 1) * _PRIME % 2**64))
    whole = (left >= size) | short
    return mixed(total[whole]), text[whole]
