"""A gated recurrent network over word symbols with a class-factored output.

The probability of a word is that of its class times its own within the class.  Frequent
words have symbols of their own, in classes of equal size, and the network predicts them
within their class too.  All others share a symbol and a class with words of the same ending,
and the caller knows their share of the class.

States and errors have a row for each unit and a column for each text, so that sums over units
run along memory.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 32
#: Documents side by side, and steps of a window, in training and in scoring.
TRAIN_LANES, TRAIN_STEPS = 128, 32
LANES, STEPS = 512, 16
RATE = 0.01
#: Stands where a lane has no symbol left.
NOTHING = -1


def new_weights(word_counts: np.ndarray, class_counts: np.ndarray) -> dict[str, np.ndarray]:
    """Weights that begin with the frequencies of words and classes.

    ``word_counts`` has a row for each class of frequent words; ``class_counts`` has those
    classes first and then the others.
    """
    chance = np.random.default_rng(5)
    groups, size = word_counts.shape
    symbols = groups * size + len(class_counts) - groups
    small = lambda *shape: chance.standard_normal(shape, "f4") * np.float32(0.1)
    share = lambda counts: np.log((counts + 0.5) / (counts + 0.5).sum(axis=-1, keepdims=True)).astype("f4")
    return {
        "input": small(symbols, 3 * HIDDEN),
        "state": small(HIDDEN, 3 * HIDDEN),
        "class": np.zeros((HIDDEN, len(class_counts)), "f4"),
        "class_bias": share(class_counts),
        "word": np.zeros((groups, HIDDEN, size), "f4"),
        "word_bias": share(word_counts),
    }


def chosen(logits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log-probability of one row in each column."""
    logits -= logits.max(axis=0)
    picked = logits[at, np.arange(len(at))]
    return picked - np.log(np.exp(logits, out=logits).sum(axis=0))


def surplus(logits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Probabilities, less 1 for the row that is right in each column."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    logits[at, np.arange(len(at))] -= 1
    return logits


def by_column(values: np.ndarray) -> np.ndarray:
    """(steps, units, lanes) as (units, steps x lanes)."""
    return values.transpose(1, 0, 2).reshape(values.shape[1], -1)


class Network:
    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = {name: value.copy() for name, value in weights.items()}
        self.groups, _, self.size = weights["word"].shape
        self.frequent = self.groups * self.size
        self.moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in weights.items()}
        self.updates = 0

    def forward(self, state: np.ndarray, symbols: np.ndarray, goes_on: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """States before and after each step, its gates with the new values, and the state's part in them.

        ``symbols`` has a row for each step; ``goes_on`` is 0 where a text begins.
        """
        half = np.repeat(np.array([0.5, 0.5, 1], "f4"), HIDDEN)  # logistic(x) = tanh(x / 2) / 2 + 1 / 2
        values = np.ascontiguousarray((self.weights["input"] * half).take(symbols, axis=0).transpose(0, 2, 1))
        steps, _, lanes = values.shape
        befores, afters = np.empty((2, steps, HIDDEN, lanes), "f4")
        parts, weights = np.empty_like(values), np.ascontiguousarray((self.weights["state"] * half).T)
        for at in range(steps):
            before, after, value, part = befores[at], afters[at], values[at], parts[at]
            np.multiply(state, 1 if goes_on is None else goes_on[at], out=before)
            np.matmul(weights, before, out=part)
            gates, new = value[: 2 * HIDDEN], value[2 * HIDDEN :]
            gates += part[: 2 * HIDDEN]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            new += gates[HIDDEN:] * part[2 * HIDDEN :]
            np.tanh(new, out=new)
            np.subtract(before, new, out=after)
            after *= gates[:HIDDEN]
            after += new
            state = after
        return befores, afters, values, parts[:, 2 * HIDDEN :]

    def classes(self, symbols: np.ndarray) -> np.ndarray:
        """The class of each symbol."""
        return np.where(symbols < self.frequent, symbols // self.size, symbols - self.frequent + self.groups)

    def by_group(self, symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """Places of frequent words in the order of their classes, and the part of each class."""
        order = np.argsort(symbols, kind="stable")
        ends = np.searchsorted(symbols[order], np.arange(0, self.frequent + 1, self.size)).tolist()
        return order[: ends[-1]], [(group, slice(*ends[group : group + 2])) for group in range(self.groups) if ends[group] < ends[group + 1]]

    def log_probability(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Natural logarithm for each state and the symbol after it."""
        w = self.weights
        found = chosen(w["class"].T @ states + w["class_bias"][:, None], self.classes(symbols)).astype("f8")
        order, groups = self.by_group(symbols)
        states, within, inner = states.take(order, axis=1), symbols[order] % self.size, np.empty(len(order))
        for group, at in groups:
            inner[at] = chosen(w["word"][group].T @ states[:, at] + w["word_bias"][group][:, None], within[at])
        found[order] += inner
        return found

    def train(self, symbols: np.ndarray, starts: np.ndarray, end: int) -> None:
        """Learns every symbol of some texts once.

        ``starts`` and ``end`` are those of :meth:`score`.  A lane takes the next text when
        it has ended one, and carries the state of a text to its last symbol; gradients go
        back over :data:`TRAIN_STEPS` symbols at most.  Where few lanes are left, windows are
        longer, so that an update always rests on about as many symbols.
        """
        filled = [(0, lane) for lane in range(min(TRAIN_LANES, len(starts) - 1))]
        texts = [[] for _ in filled]
        for first, after in zip(starts[:-1].tolist(), starts[1:].tolist()):
            size, lane = filled[0]
            heapq.heapreplace(filled, (size + after - first, lane))
            texts[lane].append(np.arange(first, after))
        lanes = sorted(map(np.concatenate, texts), key=len, reverse=True)
        begins = np.zeros(len(symbols), bool)
        begins[starts[:-1]] = True
        at, state, before = 0, np.zeros((HIDDEN, len(lanes)), "f4"), np.full(len(lanes), end)
        while lanes:
            steps = min(max(TRAIN_STEPS, TRAIN_LANES * TRAIN_STEPS // len(lanes)), len(lanes[0]) - at)
            window, fresh = np.full((steps, len(lanes)), NOTHING), np.zeros((steps, len(lanes)), bool)
            for lane, places in enumerate(lanes):
                places = places[at : at + steps]
                window[: len(places), lane], fresh[: len(places), lane] = symbols[places], begins[places]
            state, grads = self.gradients(state, np.vstack([before, window]), fresh)
            self.update(grads, 1 / np.count_nonzero(window != NOTHING))
            at += steps
            lanes = [places for places in lanes if len(places) > at]
            state, before = state[:, : len(lanes)], window[-1, : len(lanes)]

    def gradients(self, state: np.ndarray, symbols: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, dict]:
        """The last state of a window, and how its log-likelihood falls with each weight.

        ``symbols`` begins with those before the window.  Of inputs and words, only the rows
        that the window has are returned: (rows, their gradients).
        """
        w, (steps, lanes) = self.weights, fresh.shape
        goes_on = (~fresh).astype("f4")[:, None]
        inputs = np.maximum(symbols[:-1], 0)
        befores, afters, values, part = self.forward(state, inputs, goes_on)
        following = symbols[1:].ravel()
        learned = np.flatnonzero(following != NOTHING)
        flat, following, grads = by_column(afters).take(learned, axis=1), following[learned], {}
        error = surplus(w["class"].T @ flat + w["class_bias"][:, None], self.classes(following))
        grads["class"], grads["class_bias"] = (..., flat @ error.T), (..., error.sum(axis=1))
        back = w["class"] @ error
        order, groups = self.by_group(following)
        sorted_flat, within = flat.take(order, axis=1), following[order] % self.size
        inner = np.empty_like(sorted_flat)
        word, bias = np.empty((len(groups), HIDDEN, self.size), "f4"), np.empty((len(groups), self.size), "f4")
        for nth, (group, at) in enumerate(groups):
            own = sorted_flat[:, at]
            error = surplus(w["word"][group].T @ own + w["word_bias"][group][:, None], within[at])
            np.matmul(own, error.T, out=word[nth])
            error.sum(axis=1, out=bias[nth])
            np.matmul(w["word"][group], error, out=inner[:, at])
        touched = np.array([group for group, _ in groups], "i8")
        grads["word"], grads["word_bias"] = (touched, word), (touched, bias)
        back[:, order] += inner
        errors = np.zeros((HIDDEN, steps * lanes), "f4")
        errors[:, learned] = back
        errors = np.ascontiguousarray(errors.reshape(HIDDEN, steps, lanes).transpose(1, 0, 2))
        keep, reset, new = (values[:, at : at + HIDDEN] for at in range(0, 3 * HIDDEN, HIDDEN))
        # What reaches the gates and the new state of a step, for each unit of its error.
        by_new = (1 - keep) * (1 - new * new)
        slopes = np.empty_like(values)
        slopes[:, :HIDDEN] = (befores - new) * keep * (1 - keep)
        slopes[:, HIDDEN : 2 * HIDDEN] = by_new * part * reset * (1 - reset)
        slopes[:, 2 * HIDDEN :] = by_new * reset
        later = np.zeros((HIDDEN, lanes), "f4")
        for at in reversed(range(steps)):
            d, slope = errors[at], slopes[at]
            if (at + 1) % TRAIN_STEPS:
                d += later
            gates = slope.reshape(3, HIDDEN, lanes)
            gates *= d
            np.matmul(w["state"], slope, out=later)
            later += d * keep[at]
            later *= goes_on[at]
        grads["state"] = ..., np.matmul(befores, slopes.transpose(0, 2, 1)).sum(axis=0)
        np.multiply(by_new, errors, out=slopes[:, 2 * HIDDEN :])
        sorted_inputs = np.argsort(inputs, axis=None, kind="stable")
        rows, first = np.unique(inputs.ravel()[sorted_inputs], return_index=True)
        grads["input"] = rows, np.add.reduceat(slopes.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN).take(sorted_inputs, axis=0), first, axis=0)
        return afters[-1], grads

    def update(self, grads: dict, scale: float) -> None:
        """One step of Adam for the rows that have gradients."""
        self.updates += 1
        rate, room = RATE / (1 - 0.9**self.updates), 1 / np.sqrt(1 - 0.99**self.updates)
        for name, (rows, grad) in grads.items():
            first, second = self.moments[name]
            grad = grad * np.float32(scale)
            mean = first[rows] * np.float32(0.9) + grad * np.float32(0.1)
            square = second[rows] * np.float32(0.99) + grad * grad * np.float32(0.01)
            first[rows], second[rows] = mean, square
            self.weights[name][rows] -= np.float32(rate) * mean / (np.sqrt(square) * np.float32(room) + np.float32(1e-6))

    def score(self, symbols: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
        """Log-probability of every symbol given those before it in its text.

        ``starts`` has the first place of each text and the end; ``end`` is the symbol that
        stands before a text.  Texts go through in lanes, the longest first, and their
        states are carried over all windows to the last symbol.
        """
        found, sizes = np.zeros(len(symbols)), np.diff(starts)
        order = np.argsort(-sizes, kind="stable")
        for at in range(0, len(order), LANES):
            texts, first = order[at : at + LANES], 0
            state, before = np.zeros((HIDDEN, len(texts)), "f4"), np.full(len(texts), end)
            while len(texts):
                steps = min(max(STEPS, LANES * STEPS // len(texts)), int(sizes[texts[0]]) - first)
                step = np.arange(first, first + steps)[:, None]
                inside = np.flatnonzero(step < sizes[texts])
                places = np.minimum(starts[texts] + step, len(symbols) - 1)
                window = symbols[places]
                afters = self.forward(state, np.vstack([before, window[:-1]]))[1]
                found[places.ravel()[inside]] = self.log_probability(by_column(afters).take(inside, axis=1), window.ravel()[inside])
                first += steps
                left = int(np.searchsorted(-sizes[texts], -first, "left"))
                texts, state, before = texts[:left], afters[-1][:, :left], window[-1, :left]
        return found
