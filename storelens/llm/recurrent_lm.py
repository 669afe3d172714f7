"""A small gated recurrent language model in numpy.

The network reads one symbol per word and predicts the next word in two steps:
first its class, then the word within the class.  The most frequent words are
symbols of their own, ``CLASS`` of them to a class, and their chances within the
class depend on the state as well.  All other words belong to one of ``TAIL``
classes by their first letters; within those, chances follow the corpus counts
and are not the network's business.

Training goes through long streams in windows: gradients are cut at the window's
start, the state is carried over it.  Networks that started alike and learned from
different texts can be averaged.  Scoring carries the state through the whole
document.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

HIDDEN = 32
CLASS = 32
HEADS = 32  # classes of frequent words
TAIL = 64
SYMBOLS = HEADS * CLASS + TAIL
WINDOW = 16
LANES = 512
UPDATES = 64  # for short streams: at least so many, with fewer lanes


@dataclass
class Network:
    """Weights by name: inputs, state, classes, class_bias, words, word_bias."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def new(counts: np.ndarray, seed: int = 3) -> Network:
        """A network that knows how frequent each symbol is (``counts``, above zero) and nothing else."""
        random = np.random.default_rng(seed)

        def small(*shape):
            return (random.standard_normal(shape) * 0.1).astype(np.float32)

        words = counts[: HEADS * CLASS].reshape(HEADS, CLASS)
        classes = np.concatenate([words.sum(1), counts[HEADS * CLASS :]])
        return Network(
            {
                "inputs": small(SYMBOLS, 3 * HIDDEN),
                "state": small(HIDDEN, 3 * HIDDEN),
                "classes": small(HIDDEN, HEADS + TAIL),
                "class_bias": np.log(classes / classes.sum()).astype(np.float32),
                "words": small(HEADS, HIDDEN, CLASS),
                "word_bias": np.log(words / words.sum(1, keepdims=True)).astype(np.float32),
            }
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def with_weights(self, flat: np.ndarray) -> Network:
        """A network of the same shape with these weights, which are copied."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        parts = np.split(flat.astype(np.float32), ends[:-1])
        return Network({k: part.reshape(w.shape) for (k, w), part in zip(self.weights.items(), parts)})

    def step(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Next state after reading ``symbols``, and what the backward pass needs."""
        given, carried = self.weights["inputs"][symbols], state @ self.weights["state"]
        gates = given[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(given[:, 2 * HIDDEN :] + reset * carried[:, 2 * HIDDEN :])
        return fresh + keep * (state - fresh), (state, symbols, reset, keep, fresh, carried[:, 2 * HIDDEN :])


def class_of(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < HEADS * CLASS, symbols // CLASS, symbols - HEADS * CLASS + HEADS)


def _softmax(x: np.ndarray, chosen: np.ndarray, error: bool) -> np.ndarray:
    """Log-chance of the chosen entry of each row; with ``error``, ``x`` becomes the gradient of its negative."""
    rows = np.arange(len(x))
    x -= x.max(1, keepdims=True)
    logs = x[rows, chosen]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    if error:
        x /= total[:, None]
        x[rows, chosen] -= 1
    return logs - np.log(total)


def log_chances(net: Network, states: np.ndarray, targets: np.ndarray, gradient: dict | None = None):
    """Natural log-probability of each target symbol; with ``gradient``, also the states' gradient of the loss."""
    w, kinds, learns = net.weights, class_of(targets), gradient is not None
    error = states @ w["classes"]
    error += w["class_bias"]
    out = _softmax(error, kinds, learns)
    back = None
    if learns:
        gradient["classes"] = states.T @ error
        gradient["class_bias"] = error.sum(0)
        gradient["words"], gradient["word_bias"] = np.zeros_like(w["words"]), np.zeros_like(w["word_bias"])
        back = error @ w["classes"].T
    order = np.argsort(kinds.astype(np.int16), kind="stable")
    edges = np.searchsorted(kinds[order], np.arange(HEADS + 1))
    for kind in range(HEADS):
        own = order[edges[kind] : edges[kind + 1]]
        if not len(own):
            continue
        known = states[own]
        error = known @ w["words"][kind]
        error += w["word_bias"][kind]
        out[own] += _softmax(error, targets[own] % CLASS, learns)
        if learns:
            gradient["words"][kind] = known.T @ error
            gradient["word_bias"][kind] = error.sum(0)
            back[own] += error @ w["words"][kind].T
    return out, back


def _backward(net: Network, steps: list[tuple], back: np.ndarray, goes_on: np.ndarray, gradient: dict) -> None:
    """Truncated backpropagation through the window's steps."""
    w = np.ascontiguousarray(net.weights["state"].T)
    d_given, d_carried = np.empty((2, *back.shape[:2], 3 * HIDDEN), np.float32)
    later = np.zeros_like(back[0])
    for t in range(len(steps) - 1, -1, -1):
        state, _, reset, keep, fresh, carried = steps[t]
        change = back[t] + later
        kept = change * keep
        d_fresh = (change - kept) * (1 - fresh * fresh)
        d_given[t, :, :HIDDEN] = d_fresh * carried * reset * (1 - reset)
        d_given[t, :, HIDDEN : 2 * HIDDEN] = kept * (state - fresh) * (1 - keep)
        d_given[t, :, 2 * HIDDEN :] = d_fresh
        d_carried[t] = d_given[t]
        d_carried[t, :, 2 * HIDDEN :] *= reset
        later = (kept + d_carried[t] @ w) * goes_on[t]
    before, symbols = np.concatenate([x[0] for x in steps]), np.concatenate([x[1] for x in steps])
    gradient["state"] = before.T @ d_carried.reshape(-1, 3 * HIDDEN)
    order = np.argsort(symbols, kind="stable")
    found, first = np.unique(symbols[order], return_index=True)
    gradient["inputs"] = np.zeros_like(net.weights["inputs"])
    gradient["inputs"][found] = np.add.reduceat(d_given.reshape(-1, 3 * HIDDEN)[order], first)


def learn(net: Network, streams: Iterable[np.ndarray], end: int, pace: float) -> int:
    """Adjust the network to streams of symbols, in which each text finishes with ``end``; returns their length.

    Every symbol is predicted from those before it.  The lanes of a stream are
    equally long, for which a few symbols of its beginning are taken twice.
    """
    first = {k: np.zeros_like(v) for k, v in net.weights.items()}
    second = {k: np.zeros_like(v) for k, v in net.weights.items()}
    count = total = 0
    for stream in streams:
        total += len(stream)
        lanes = min(LANES, max(1, len(stream) // (UPDATES * WINDOW)))
        length = -(-len(stream) // lanes)
        given, wanted = (np.resize(x, (lanes, length)).T for x in (stream, np.roll(stream, -1)))
        state = np.zeros((lanes, HIDDEN), np.float32)
        for begin in range(0, length, WINDOW):
            steps, states = [], []
            symbols, targets = given[begin : begin + WINDOW], wanted[begin : begin + WINDOW].ravel()
            goes_on = (symbols != end)[:, :, None]  # a new document starts from an empty state
            for t in range(len(symbols)):
                state, kept = net.step(state * goes_on[t], symbols[t])
                steps.append(kept)
                states.append(state)
            gradient: dict[str, np.ndarray] = {}
            _, back = log_chances(net, np.concatenate(states), targets, gradient)
            _backward(net, steps, back.reshape(len(symbols), lanes, HIDDEN), goes_on, gradient)
            count += 1
            for name, weight in net.weights.items():
                change = gradient[name]
                change /= len(targets)
                first[name] += 0.1 * (change - first[name])
                second[name] += 0.01 * (change**2 - second[name])
                step = pace * first[name] / (1 - 0.9**count)
                weight -= step / (np.sqrt(second[name] / (1 - 0.99**count)) + 1e-7)
    return total


def score(net: Network, symbols: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """Natural log-probability of each whole document, as far as the network decides it.

    ``symbols`` holds all documents one after the other, ``starts`` where each
    begins, with the total length as last entry.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    out = np.zeros(len(order))
    for at in range(0, len(order), LANES):  # few enough to stay in the processor's cache
        own = order[at : at + LANES]
        out[own] = _score_lanes(net, symbols, starts[:-1][own], lengths[own], end)
    return out


def _score_lanes(net: Network, symbols: np.ndarray, begins: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """The same for a few documents, longest first."""
    totals = np.zeros(len(begins))
    state, before = np.zeros((len(begins), HIDDEN), np.float32), np.full(len(begins), end)
    longest = int(lengths[0])
    for window in range(0, longest, WINDOW):
        states, targets, owners = [], [], []
        for t in range(window, min(window + WINDOW, longest)):
            active = int(np.searchsorted(-lengths, -t, side="left"))  # longer than t
            state, _ = net.step(state[:active], before[:active])
            before = symbols[begins[:active] + t]
            states.append(state)
            targets.append(before)
            owners.append(np.arange(active))
        logs, _ = log_chances(net, np.concatenate(states), np.concatenate(targets))
        totals += np.bincount(np.concatenate(owners), logs, len(begins))
    return totals
