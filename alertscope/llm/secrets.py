"""Secrets in texts, found by reading assignments as source code and configuration write them.

A lexer turns `name = "literal"`, `name: literal` and their variants into
name-literal pairs, also where a type, a subscript or further targets stand
between them. Names that get another name's value pass on its literal.
A literal is a secret if a name it reaches is sensitive and it looks random
enough. Three fixed kinds are always reported besides: long values next to a
secret's keyword, cloud access keys and long hexadecimal runs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

_KEYWORD_VALUE = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_RUN = re.compile(r"[0-9a-f]{16,}")

_SUBSCRIPTS = r"(?:\[[^\[\]\n]*(?:\[[^\[\]\n]*\][^\[\]\n]*)*\])*"
_OPERATOR = r"[\x20\t]*(?::=|=>|[:=])[\x20\t]*"

#: What gets a value: a name or quoted key with its subscripts, in some languages followed by its type.
_TARGET = re.compile(rf"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*{_SUBSCRIPTS})["']?(?:\x20+(?:string|\[\]byte))?{_OPERATOR}""", re.A)

#: A type, with its alternatives, or a further target between a target and its literal.
_TYPE = rf"[A-Za-z_][\w.-]*(?:<[^<>=\n]*>)?{_SUBSCRIPTS}[?!]?"
_BETWEEN = re.compile(rf"(?:&?(?:'\w+\x20+)?{_TYPE}(?:\x20*\|\x20*{_TYPE})*[\x20\t]*=(?!=)[\x20\t]*)+", re.A)

_QUOTED = re.compile(
    r"""(?:[rbuf]{1,2}(?=["']))?(?:\"{3}(?P<long>[^"]+)\"{3}|'{3}(?P<text>[^']+)'{3}"""
    r"""|"(?P<double>(?:[^"\\\n]|\\.)+|[^"\n]+)"|'(?P<single>(?:[^'\\\n]|\\.)+|[^'\n]+)')""",
    re.I | re.A,
)
_BARE = re.compile(r"""[^\s"',;(){}\[\]]+""")
_REFERENCE = re.compile(rf"[A-Za-z_][\w.-]*{_SUBSCRIPTS}", re.A)

#: Parts of names that mark a secret, and how strongly.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "private": 0.7, "auth": 0.6, "key": 0.5, "signature": 0.5, "salt": 0.5,
}

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def name_weight(name: str) -> float:
    """How sensitive a target name is, 0 to 1: its strongest part, neighbours such as api and key joined."""
    parts = [part.lower() for part in _NAME_PARTS.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE.get(part, 0.0) for part in parts + joined), default=0.0)


def randomness(literal: str) -> float:
    """Entropy per character in bits, discounted for short literals."""
    counts = Counter(literal)
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    return entropy * min(1.0, len(literal) / 12)


def _literal(text: str, at: int, literals: dict[str, tuple[int, int]]) -> tuple[tuple[int, int], int] | None:
    """The span of the quoted literal at `at`, or of the one that the name there stands for, and where reading goes on."""
    if quoted := _QUOTED.match(text, at):
        return quoted.span(quoted.lastgroup), quoted.end()
    for pattern in (_REFERENCE, _BARE):
        value = pattern.match(text, at)
        if value and value[0] in literals:  # a constant handed on
            return literals[value[0]], value.end()
    return None


def assignments(text: str) -> Iterator[tuple[str, tuple[int, int]]]:
    """Each target and the span of the literal that it gets."""
    literals: dict[str, tuple[int, int]] = {}
    at = 0
    while target := _TARGET.search(text, at):
        at = target.end()
        value = _literal(text, at, literals) if text[at : at + 1] in "\"'" else None
        if not value and (between := _BETWEEN.match(text, at)):
            value = _literal(text, between.end(), literals)
            if value and (":" not in text[target.end("name") : at] or name_weight(between[0])):
                value = value[0], at  # what stands between is a target as well
        value = value or _literal(text, at, literals)
        if not value and (bare := _BARE.match(text, at)):
            value = bare.span(), bare.end()
        if value:
            literals[target["name"]], at = value
            yield target["name"], value[0]


def assigned_secrets(text: str, least: float = 2.0) -> list[Span]:
    """Literals that reach a sensitive name, scored by the name's weight times the literal's randomness."""
    return sorted({Span(start, 3, end) for name, (start, end) in assignments(text) if name_weight(name) * randomness(text[start:end]) >= least})


def secret_spans(text: str) -> list[Span]:
    """All spans of a text in order of start, then kind; positions count characters, the end is exclusive."""
    spans = [Span(m.start(), 1, m.end()) for m in _ACCESS_KEY.finditer(text)] if "AKIA" in text else []
    spans += [Span(m.start(), 2, m.end()) for m in _HEX_RUN.finditer(text)]
    if ":" in text or "=" in text:  # no assignment without one
        spans += [Span(m.start(), 0, m.end()) for m in _KEYWORD_VALUE.finditer(text) if m.end(2) - m.start(2) >= 12]
        spans += assigned_secrets(text)
    return sorted(spans)


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
    return pa.array([[{"start": s.start, "kind": KINDS[s.kind], "end": s.end} for s in secret_spans(t.as_py() or "")] for t in texts], kind)


def find_secrets(text: Column | str) -> Column:
    """Array of (start, kind, end) of the secrets in each whole text; empty for a NULL text or one without any."""
    return F.arrow_udf(_spans, "array<struct<start: bigint, kind: string, end: bigint>>")(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
