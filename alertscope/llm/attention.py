"""A small causal self-attention model in numpy: one layer over windows of class numbers.

Exponentials take most of such a model's time. In their place stands a curve
that meets 2**x at whole x and is straight between them. What it gives is
divided by its sum as usual, so probabilities still add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate
from math import prod

import numpy as np

CLASSES, WIDTH, WINDOW, CONTEXT = 64, 16, 32, 8

START = CLASSES  # the input before the first token

_SHAPES = {
    "tokens": (CLASSES + 1, WIDTH), "places": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
    "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "bias": (CLASSES,),
}

#: Where each matrix ends in the vector that holds them all.
_ENDS = list(accumulate(prod(shape) for shape in _SHAPES.values()))

#: 1 where a token may look: at itself and at what comes before it.
_SEEN = np.tri(WINDOW, dtype=np.float32)

_SCALE = np.float32(WIDTH**-0.5)

#: A 32-bit float read as a whole number grows by _OCTAVE whenever the float doubles; _ONE is that of 1.0.
_OCTAVE, _ONE = np.float32(1 << 23), np.float32(127 << 23)

#: Logits are held within this, so that nothing overflows or vanishes.
_LIMIT = 40


def _grown(x: np.ndarray) -> np.ndarray:
    """About e**x, up to 6 percent more; overwrites `x`."""
    np.clip(x, -_LIMIT, _LIMIT, out=x)
    x *= _OCTAVE / np.float32(np.log(2))
    x += _ONE
    return x.astype(np.int32).view(np.float32)


#: Rows of a block of a matrix product.
_BLOCK = 128


def views(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The model's matrices as views of one vector."""
    return {name: flat[a:b].reshape(shape) for (name, shape), a, b in zip(_SHAPES.items(), [0, *_ENDS], _ENDS)}


def initial(shares: np.ndarray) -> np.ndarray:
    """A model that gives each class its share, whatever comes before."""
    flat = np.random.RandomState(7).normal(0, 0.2, _ENDS[-1]).astype(np.float32)
    model = views(flat)
    model["out"] *= 0.1
    model["bias"][:] = np.log(np.maximum(shares, 1e-9))
    return flat


def _times(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """`x @ matrix`, in blocks of rows too small for threads, which would cost more than they save."""
    rows = _rows(x)
    whole, result = len(rows) // _BLOCK * _BLOCK, np.empty((len(rows), matrix.shape[1]), np.float32)
    np.matmul(rows[:whole].reshape(-1, _BLOCK, rows.shape[1]), matrix, out=result[:whole].reshape(-1, _BLOCK, matrix.shape[1]))
    np.matmul(rows[whole:], matrix, out=result[whole:])
    return result.reshape(*x.shape[:-1], matrix.shape[1])


def _across(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The product of `x`, transposed, and `y` over all rows, in the same blocks."""
    x, y = _rows(x), _rows(y)
    whole = len(x) // _BLOCK * _BLOCK
    parts = x[:whole].reshape(-1, _BLOCK, x.shape[1]).transpose(0, 2, 1) @ y[:whole].reshape(-1, _BLOCK, y.shape[1])
    return parts.sum(0) + x[whole:].T @ y[whole:]


def _rows(x: np.ndarray) -> np.ndarray:
    return x.reshape(-1, x.shape[-1])


def _attend(model: dict[str, np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Embeddings, queries, keys, values, unscaled attention, its sums, and what each place takes from the others."""
    e = np.take(model["tokens"], inputs, 0) + model["places"]
    q, k, v = _times(e, model["query"] * _SCALE), _times(e, model["key"]), _times(e, model["value"])
    a = _grown(q @ k.transpose(0, 2, 1))
    a *= _SEEN
    taken = a @ np.concatenate([v, np.ones_like(v[..., :1])], -1)  # the last column sums the attention
    return e, q, k, v, a, taken[..., -1:], taken[..., :-1] / taken[..., -1:]


def _odds(model: dict[str, np.ndarray], h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each class's odds for rows of hidden values, and their sums; the quotient is the probability."""
    p = _times(h, model["out"])
    p += model["bias"]
    p = _grown(p)
    return p, _times(p, np.ones((CLASSES, 1), np.float32))[:, 0]


def scores(flat: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log probabilities of the targets of 0 or more, window by window; others are not computed."""
    model = views(flat)
    e, *_, taken = _attend(model, inputs)
    counted = np.flatnonzero(targets.ravel() >= 0)
    p, sums = _odds(model, _rows(e + taken)[counted])
    return np.log(p[np.arange(len(counted)), targets.ravel()[counted]] / sums)


def gradient(model: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Gradient of the mean negative log probability; targets below 0 don't count."""
    e, q, k, v, a, seen, taken = _attend(model, inputs)
    flat = np.zeros(_ENDS[-1], np.float32)
    g = views(flat)
    h, target = _rows(e + taken), targets.ravel()
    p, sums = _odds(model, h)
    counted = np.flatnonzero(target >= 0)
    p[counted, target[counted]] -= sums[counted]
    # Rows are scaled where they are narrow, not among all classes or places.
    weight = ((target >= 0) / (sums * max(1, len(counted)))).astype(np.float32)
    g["out"][:], g["bias"][:] = _across(h * weight[:, None], p), _across(weight[:, None], p)[0]
    dh = (_times(p, model["out"].T) * weight[:, None]).reshape(e.shape)
    ds = dh @ v.transpose(0, 2, 1)
    ds -= (dh * taken).sum(-1, keepdims=True)
    ds *= a
    steps = {"query": ds @ k / seen * _SCALE, "key": ds.transpose(0, 2, 1) @ (q / seen), "value": a.transpose(0, 2, 1) @ (dh / seen)}
    de = dh
    for name, d in steps.items():
        g[name][:] = _across(e, d)
        de = de + _times(d, model[name].T)
    hot = np.zeros((inputs.size, CLASSES + 1), np.float32)
    hot[np.arange(inputs.size), inputs.ravel()] = 1
    g["tokens"][:], g["places"][:] = _across(hot, de), de.sum(0)
    return flat


def train(flat: np.ndarray, inputs: np.ndarray, targets: np.ndarray, passes: int = 1, batch: int = 64, rate: float = 0.01) -> np.ndarray:
    """The model after `passes` over all windows (Adam, falling rate)."""
    flat, first, second = flat.copy(), np.zeros_like(flat), np.zeros_like(flat)
    order = np.random.RandomState(11)
    per_pass = -(-len(inputs) // batch)
    for step in range(passes * per_pass):
        if step % per_pass == 0:
            lots = np.array_split(order.permutation(len(inputs)), per_pass)
        chosen = lots[step % per_pass]
        g = gradient(views(flat), inputs[chosen], targets[chosen])
        first += 0.1 * (g - first)
        second += 0.01 * (g * g - second)
        scale = rate * (1 - step / (passes * per_pass))
        flat -= scale * first / (1 - 0.9 ** (step + 1)) / (np.sqrt(second / (1 - 0.99 ** (step + 1))) + 1e-8)
    return flat


def windows(lengths: np.ndarray, context: int = CONTEXT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts of `lengths` tokens that lie one after the other.

    (places, at_start, scored): the token of each window's place; whether it is
    its text's first; and whether the window scores it. Each token is scored
    once, in the first window that gives it `context` tokens before it, if any.
    """
    step = WINDOW - context
    count = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // step)), 0)
    text = np.repeat(np.arange(len(lengths)), count)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * step
    within = begin[:, None] + np.arange(WINDOW)
    scored = (within < lengths[text][:, None]) & ((begin[:, None] == 0) | (np.arange(WINDOW) >= context))
    places = np.minimum(within, np.maximum(lengths[text] - 1, 0)[:, None]) + (np.cumsum(lengths) - lengths)[text][:, None]
    return places, within == 0, scored


def _cut(classes: np.ndarray, lengths: np.ndarray, context: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and targets of the windows over some texts, and the tokens that are targets, in order."""
    places, at_start, scored = windows(lengths, context)
    return np.where(at_start, START, classes[np.maximum(places - 1, 0)]), np.where(scored, classes[places], -1), places[scored]


def examples(texts: Iterable[tuple[np.ndarray, np.ndarray]], lot: int = 4096) -> Iterator[np.ndarray]:
    """Inputs and targets that cover all texts, in lots of `lot` windows to twice as many; fewer only if there are no more.

    `texts` gives the classes of some texts one after the other and their
    lengths. Each token is the target of one window; these don't overlap.
    """
    held = np.zeros((2, 0, WINDOW), np.int8)
    for classes, lengths in texts:
        held = np.concatenate([held, np.stack(_cut(classes, lengths, 0)[:2]).astype(np.int8)], 1)
        while held.shape[1] >= 2 * lot:
            yield held[:, :lot]
            held = held[:, lot:]
    if held.shape[1]:
        yield held


def log_probabilities(flat: np.ndarray, classes: np.ndarray, lengths: np.ndarray, batch: int = 64) -> np.ndarray:
    """The natural log probability of each token's class, for texts of `lengths` tokens one after the other."""
    inputs, targets, tokens = _cut(classes, lengths, CONTEXT)
    result = np.zeros(len(classes), np.float32)
    if len(inputs):
        result[tokens] = np.concatenate([scores(flat, inputs[i : i + batch], targets[i : i + batch]) for i in range(0, len(inputs), batch)])
    return result
