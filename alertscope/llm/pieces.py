"""Subword pieces of merge-type (BPE) SentencePiece models: exact encoding and decoding.

Encoding doesn't replay the merges over a text. From each position the longest
piece is tried first, then its shorter prefixes. A piece may follow another
only if merging the text of both gives just these two, which decides whether
the merges of a whole text would too. Where no piece fits, the last one is
taken back, and its end is marked in a bit field as a position not to try
again. Where no piece reaches over, as between letters and marks or before white
space, a new unit begins, and units that have been seen are remembered.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"

#: Piece types and model type in the model file's schema.
NORMAL, BYTE, BPE = 1, 6, 2

#: Units and piece pairs that one process remembers. Of the units, those said again lately stay.
#: Processes go on to work for other stages, so this memory isn't free again after encoding.
REMEMBERED_UNITS, REMEMBERED_PAIRS = 200_000, 100_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield tag >> 3, message[at : at + size]
        at += size


def _unit_pattern(pieces: Iterable[str]) -> re.Pattern:
    """What finds the units of a text: runs of characters that pieces may join, with the spaces before them.

    Characters that are neighbours in a piece are of one kind, and so are those
    that are linked through others. Merging never joins two kinds.
    """
    kinds: dict[str, str] = {}

    def kind(character: str) -> str:
        while kinds.setdefault(character, character) != character:
            character = kinds[character]
        return character

    for piece in pieces:
        piece = piece.lstrip(SPACE)
        for a, b in zip(piece, piece[1:]):
            kinds[kind(a)] = kind(b)
    together: dict[str, list[str]] = {}
    for character in kinds:
        together.setdefault(kind(character), []).append(re.escape(character))
    runs = [f"[{''.join(characters)}]+" for characters in together.values()]
    return re.compile(f"{SPACE}*(?:{'|'.join([*runs, f'[^{SPACE}]'])})|{SPACE}+")


class PieceModel:
    """The vocabulary of a model file and the codes of texts in it."""

    def __init__(self, model: bytes) -> None:
        self.pieces: list[bytes] = []  # what each id stands for
        self.ranks: dict[str, tuple[float, int]] = {}  # merge score and id of each piece that merges can make
        self.byte_ids = [0] * 256
        trainer, normalizer = {}, {}
        for number, value in _fields(model):
            if number == 1:
                self._add(dict(_fields(value)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
        if trainer.get(3) != BPE or not trainer.get(35) or normalizer.get(2) or normalizer.get(4, 1) or not normalizer.get(3, 1):
            raise ValueError("only merge-type models with byte fallback, a leading space and otherwise unchanged text are supported")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ranks):
            raise ValueError("pieces that reach over white space are not supported")
        self.ids = {piece: number for piece, (_, number) in self.ranks.items()}
        self.units = _unit_pattern(self.ranks)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ranks:
            if len(piece) > 1 and self.merged(piece) == (piece,):  # else no text contains it as a piece, or it is what remains where none matches
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        #: By piece, the length of the longest shorter piece that it begins with; single characters always count as one.
        self.shorter = {
            piece: next((n for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.automaton), 1) for piece in self.ranks if len(piece) > 1
        }
        longer = [piece for piece in self.ranks if len(piece) > 1]
        turns = {score: turn for turn, score in enumerate(sorted({self.ranks[piece][0] for piece in longer}, reverse=True))}
        #: By piece, when merging makes it, and the two parts that it is made of.
        self.turns = {piece: turns[self.ranks[piece][0]] for piece in longer}
        self.halves = {piece: self.merged(piece, 2) for piece in longer}
        self.fits = lru_cache(REMEMBERED_PAIRS)(self.side_by_side)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}  # what was known when `known` was last full

    def _add(self, fields: dict) -> None:
        text, kind, number = fields[1].decode(), fields.get(3, NORMAL), len(self.pieces)
        if kind == NORMAL:
            self.ranks[text] = (struct.unpack("<f", fields.get(2, bytes(4)))[0], number)
            self.pieces.append(text.replace(SPACE, " ").encode())
        elif kind == BYTE:
            self.byte_ids[int(text[1:-1], 16)] = number
            self.pieces.append(bytes([int(text[1:-1], 16)]))
        else:
            self.pieces.append(b"")

    def side_by_side(self, a: str, b: str) -> bool:
        """Whether merging the text of both pieces gives just these two.

        Their merges are taken back, the latest first. What then meets at the
        border must not be a piece that would have been made before.
        """
        turns, halves, until = self.turns, self.halves, len(self.turns)
        while True:
            if turns.get(a + b, until) < until:
                return False
            turn_a, turn_b = turns.get(a, -1), turns.get(b, -1)
            if turn_a > turn_b:
                until, a = turn_a, halves[a][1]
            elif turn_b >= 0:  # of equal pairs, the leftmost is merged first
                until, b = turn_b + 1, halves[b][0]
            else:
                return True

    def merged(self, text: str, least: int = 1) -> tuple[str, ...]:
        """The pieces of a short text by merging, until `least` are left: always the best pair of neighbours, of equal ones the leftmost."""
        parts = list(text)
        while len(parts) > least:
            best, place = max((self.ranks.get(a + b, (-np.inf, 0))[0], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == -np.inf:
                break
            parts[-place : 2 - place] = ["".join(parts[-place : 2 - place])]
        return tuple(parts)

    def split(self, unit: str) -> list[str]:
        """The pieces of a text, by backtracking; characters outside the vocabulary stay alone."""
        # Matches come in order of their ends, so the last one from a start is the longest.
        longest = {end - size: size for end, size in self.automaton.iter(unit)}
        fits, shorter, total = self.fits, self.shorter, len(unit)
        failed = bytearray(total + 1)
        found: list[str] = []
        last, at, end = "", 0, longest.get(-1, 1)
        while True:
            piece = unit[at:end]
            while failed[end] or last and not fits(last, piece):
                end = at + shorter.get(piece, 0)
                if end == at:  # no piece fits here: take the last one back and try a shorter one
                    failed[at] = 1
                    piece = found.pop()
                    at -= len(piece)
                    last = found[-1] if found else ""
                else:
                    piece = unit[at:end]
            found.append(piece)
            if end == total:
                return found
            last, at = piece, end
            end += longest.get(end - 1, 1)

    def unit_ids(self, unit: str) -> bytes:
        """The ids, as 32-bit integers, of the text `unit`."""
        ids = self.known.get(unit) or self.earlier.get(unit)
        if ids is None:
            numbers, own = [], self.ids
            for piece in self.split(unit):
                if piece in own:
                    numbers.append(own[piece])
                else:
                    numbers += [self.byte_ids[b] for b in piece.encode()]
            ids = array("i", numbers).tobytes()
        if len(self.known) >= REMEMBERED_UNITS // 2:
            self.known, self.earlier = {}, self.known
        if len(unit) < 64:
            self.known[unit] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as 32-bit integers."""
        if not text:
            return b""
        known = self.known  # replaced by a new one when full, so some units of this text may be looked up again
        return b"".join([known.get(unit) or self.unit_ids(unit) for unit in self.units.findall(SPACE + text.replace(" ", SPACE))])


@lru_cache(2)
def _loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode_texts(texts: pa.Array, model: bytes) -> pa.Array:
    """Lists of ids of an Arrow array of texts; NULL counts as empty."""
    encode = _loaded(model).encode
    codes = [encode(text.as_py() or "") for text in texts]
    offsets = np.cumsum([0, *(len(code) // 4 for code in codes)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(codes), np.int32)))


def decode_ids(ids: pa.Array, model: bytes) -> pa.Array:
    """The texts of an Arrow array of id lists; bytes that aren't UTF-8 become replacement characters."""
    pieces = pa.array(_loaded(model).pieces, pa.binary())
    ids = pc.fill_null(ids, [])
    joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.values)), b"")
    # The first space was put there by encoding.
    return pa.array([text.as_py().decode("utf-8", "replace").removeprefix(" ") for text in joined], pa.string())


def piece_ids(text: Column | str, model: bytes) -> Column:
    """The ids of each whole text in the SentencePiece model, given as the content of its file."""
    shared = SparkContext.getOrCreate().broadcast(model)

    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, shared.value)

    return F.arrow_udf(encode, "array<int>")(text)


def piece_text(ids: Column | str, model: bytes) -> Column:
    """The text of each array of ids."""
    shared = SparkContext.getOrCreate().broadcast(model)

    def decode(codes: pa.Array) -> pa.Array:
        return decode_ids(codes, shared.value)

    return F.arrow_udf(decode, "string")(ids)


def piece_codes(text: Column | str, model: bytes) -> Column:
    """ids, as of `piece_ids`, and text, what `piece_text` makes of them. Each text is encoded once, which isn't so if both are asked for apart."""
    shared = SparkContext.getOrCreate().broadcast(model)

    def code(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, shared.value)
        return pa.StructArray.from_arrays([ids, decode_ids(ids, shared.value)], ["ids", "text"])

    return F.arrow_udf(code, "struct<ids: array<int>, text: string>")(text)
