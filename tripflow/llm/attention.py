"""A small causal self-attention network in NumPy, which tasks train and apply to their own documents.

One head attends to the earlier tokens of a window, with a learned bias for each distance. With a single head the
key and value projections fold into their neighbours, so the embeddings serve as both. A ReLU layer over a token
and its context predicts the *class* of the next token; corpus counts share that out among the class's members,
so probabilities sum to one over the vocabulary without a softmax over all of it.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripflow.llm import arrays

_BATCH_WINDOWS = 64
_BLOCK_COLUMNS = 896

# Scores are clipped to this before a softmax, which keeps their exponentials finite.
_MAX_SCORE = 30

# Parameters, or their gradients, by name.
NamedArrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class Architecture:
    """A window has ``context`` tokens and predicts the successors of its last ``stride``; the rest is overlap."""

    context: int = 32
    stride: int = 24
    width: int = 16
    hidden: int = 32
    classes: int = 48
    embeddings: int = 2048

    def __post_init__(self):
        if not 1 <= self.stride <= self.context or self.width % 2:
            raise ValueError("stride must be between 1 and context, and width even")

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of each parameter. The last hidden unit is always 1, so its output weights are the biases."""
        return {
            "embedding": (self.embeddings, self.width),
            "query": (self.width, self.width),
            "distance_bias": (self.context,),
            "from_token": (self.hidden, self.width),
            "from_context": (self.hidden, self.width),
            "hidden_bias": (self.hidden, 1),
            "output": (self.classes, self.hidden),
        }

    def named(self, flat: np.ndarray) -> NamedArrays:
        """Views of the parameters in one flat vector."""
        shapes = self.shapes()
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts, strict=True)
        }


class _ForwardCache(NamedTuple):
    """What the forward pass leaves for the backward pass. The dense layers have one column per token."""

    embedded: np.ndarray
    tokens: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attention_sums: np.ndarray
    contexts: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


@lru_cache(32)
def _constant_array(value: int, precision: np.dtype, *shape: int) -> np.ndarray:
    """An array of one value, which all steps share."""
    values = np.full(shape, value, precision)
    values.flags.writeable = False
    return values


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    """Scores are hardly ever out of range, and finding that out is much faster than clipping them."""
    is_within = -_MAX_SCORE <= scores.min() and scores.max() <= _MAX_SCORE
    return scores if is_within else scores.clip(-_MAX_SCORE, _MAX_SCORE)


def _blocked_matmul(weights: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """``weights @ columns``, in blocks small enough for BLAS to multiply them without copying."""
    product = np.empty((len(weights), columns.shape[1]), columns.dtype)
    for start in range(0, columns.shape[1], _BLOCK_COLUMNS):
        block = slice(start, start + _BLOCK_COLUMNS)
        np.matmul(weights, columns[:, block], out=product[:, block])
    return product


def _flat_indices(rows: np.ndarray) -> np.ndarray:
    """The flat position of one given row in each column of a matrix."""
    return rows.ravel() * rows.size + np.arange(rows.size)


def _equal_mass_classes(falling_shares: np.ndarray, n_classes: int) -> np.ndarray:
    """Class numbers that give each class an equal part of what the earlier ones have left, and one member at least."""
    classes = np.zeros(len(falling_shares), np.int64)
    start = 0
    reached = np.cumsum(falling_shares) / falling_shares.sum()
    for number in range(n_classes):
        classes[start:] = number
        before = reached[start - 1] if start else 0
        end = np.searchsorted(reached, before + (1 - before) / (n_classes - number))
        start = min(max(start + 1, end), len(classes))
    return classes


class AttentionModel:
    """The network and its vocabulary tables. Untrained, it predicts the smoothed frequencies in ``counts``.

    ``counts`` and ``opens_word`` have one entry per subword id. The last id marks both the start and the end of a text.
    """

    def __init__(self, counts: np.ndarray, opens_word: np.ndarray, shape: Architecture):
        self.shape, self.end_id = shape, len(counts) - 1
        shares = (counts + 0.1) / (counts + 0.1).sum()
        by_frequency = np.argsort(-shares, kind="stable")
        ranks = np.argsort(by_frequency)
        # Frequent subwords have an embedding and a class of their own; rare ones share them.
        own = shape.embeddings // 2
        self.row_of = np.where(
            ranks < own, ranks, own + ranks % (shape.embeddings - own)
        )
        # Context says most about whether a word goes on, so no class mixes subwords that open one with others.
        self.class_of = np.zeros(len(counts), np.int64)
        half = shape.classes // 2
        for opens in (False, True):
            members = by_frequency[opens_word[by_frequency] == opens]
            self.class_of[members] = opens * half + _equal_mass_classes(
                shares[members], half
            )
        class_shares = np.bincount(self.class_of, shares, shape.classes)
        self.log_share_in_class = np.log(shares / class_shares[self.class_of]).astype(
            np.float32
        )

        size = sum(math.prod(dimensions) for dimensions in shape.shapes().values())
        self.weights = (
            np.random.default_rng(0)
            .normal(0, shape.width**-0.5, size)
            .astype(np.float32)
        )
        named = shape.named(self.weights)
        named["distance_bias"][:] = -np.log1p(np.arange(shape.context))
        named["hidden_bias"][:], named["output"][:] = 0.1, 0
        named["output"][:, -1] = np.log(np.maximum(class_shares, 1e-30))
        self._pairs = np.arange(shape.embeddings * shape.width // 2).reshape(
            shape.embeddings, -1
        )
        distances = np.arange(shape.context - shape.stride, shape.context)[
            :, None
        ] - np.arange(shape.context)
        self._distances = distances.clip(0)
        self._is_past = distances >= 0

    def _windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``context + 1`` ids, how many targets each has, and the offsets of each text's rows.

        Every token and the end of each text is the target of exactly one row, and no row sees another text.
        """
        context = self.shape.context
        stride = self.shape.stride
        lengths = np.diff(offsets)
        lead = context - stride + 1
        n_windows = lengths // stride + 1
        bases = arrays.lengths_to_offsets(lead + n_windows * stride)
        padded = np.full(bases[-1], self.end_id, ids.dtype)
        for base, start, end in zip(
            (bases + lead).tolist(),
            offsets.tolist(),
            offsets[1:].tolist(),
            strict=False,
        ):
            padded[base : base + end - start] = ids[start:end]
        owners = arrays.lengths_to_row_indices(n_windows)
        shifts = arrays.concat_ranges(0, n_windows) * stride
        windows = sliding_window_view(padded, context + 1)[bases[owners] + shifts]
        return (
            windows,
            np.minimum(lengths[owners] + 1 - shifts, stride),
            arrays.lengths_to_offsets(n_windows),
        )

    def _gate(self, named: NamedArrays) -> np.ndarray:
        """The factor on each target's attention to each place: that of their distance, and zero for the future."""
        return np.exp(named["distance_bias"]).take(self._distances) * self._is_past

    def _forward(self, named: NamedArrays, rows: np.ndarray) -> _ForwardCache:
        context = self.shape.context
        stride = self.shape.stride
        width = self.shape.width
        embedded = named["embedding"].take(rows, axis=0)
        tokens = embedded[:, -stride:].reshape(-1, width)
        queries = (tokens @ named["query"]).reshape(-1, stride, width)
        attention = queries @ embedded.mT
        np.exp(_clip_scores(attention), out=attention)
        attention *= self._gate(named)
        sums = attention.reshape(-1, context) @ _constant_array(
            1, attention.dtype, context, width
        )
        contexts = (attention @ embedded).reshape(-1, width)
        contexts /= sums
        hidden = named["from_token"] @ tokens.T
        hidden += named["from_context"] @ contexts.T
        hidden += named["hidden_bias"]
        hidden[-1] = 1
        np.maximum(hidden, _constant_array(0, hidden.dtype, len(tokens)), out=hidden)
        logits = _clip_scores(_blocked_matmul(named["output"], hidden))
        return _ForwardCache(
            embedded, tokens, queries, attention, sums, contexts, hidden, logits
        )

    def _targets(
        self, windows: np.ndarray, n_targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The class of each window's targets, and which of them are no padding."""
        stride = self.shape.stride
        return (
            self.class_of.take(windows[:, -stride:]),
            np.arange(stride) < n_targets[:, None],
        )

    def _backward(
        self,
        named: NamedArrays,
        rows: np.ndarray,
        classes: np.ndarray,
        is_target: np.ndarray,
        out: NamedArrays,
    ) -> None:
        """Fill ``out`` with the gradient of the mean negative log probability of the targets.

        Each layer is finished and let go before the next, which then gets memory that is still in the cache.
        """
        shape = self.shape
        precision = named["query"].dtype
        stride = shape.stride
        width = shape.width
        ones = _constant_array(1, precision, classes.size)
        shares = is_target.ravel() / precision.type(np.count_nonzero(is_target))
        embedded, tokens, queries, attention, sums, contexts, hidden, d_logits = (
            self._forward(named, rows)
        )

        np.exp(d_logits, out=d_logits)
        d_logits *= shares / (_constant_array(1, precision, shape.classes) @ d_logits)
        d_logits.ravel()[_flat_indices(classes)] -= shares
        np.matmul(d_logits, hidden.T, out=out["output"])
        is_active = hidden > 0
        del hidden
        d_hidden = _blocked_matmul(named["output"].T, d_logits)
        del d_logits

        d_hidden *= is_active
        d_hidden[-1] = 0
        out["hidden_bias"][:, 0] = d_hidden @ ones
        np.matmul(d_hidden, tokens, out=out["from_token"])
        np.matmul(d_hidden, contexts, out=out["from_context"])
        d_tokens = d_hidden.T @ named["from_token"]
        d_mixed = d_hidden.T @ named["from_context"]
        del d_hidden

        d_mixed /= sums
        expected = np.multiply(d_mixed, contexts, out=contexts) @ _constant_array(
            1, precision, width, shape.context
        )
        d_mixed = d_mixed.reshape(-1, stride, width)
        d_scores = d_mixed @ embedded.mT
        d_scores -= expected.reshape(d_scores.shape)
        del sums, contexts, expected
        d_scores *= attention
        d_embedded = attention.mT @ d_mixed
        del attention, d_mixed

        by_place = ones[: len(rows)] @ d_scores.reshape(len(rows), -1)
        out["distance_bias"][:] = np.bincount(self._distances.ravel(), by_place)
        d_embedded += d_scores.mT @ queries
        d_queries = (d_scores @ embedded).reshape(-1, width)
        del d_scores
        np.matmul(tokens.T, d_queries, out=out["query"])
        d_tokens += d_queries @ named["query"].T.copy()
        d_embedded[:, -stride:] += d_tokens.reshape(-1, stride, width)

        # Two neighbouring values are scattered as one complex number, which halves the slowest step.
        pair = np.promote_types(precision, np.complex64)
        places = self._pairs.take(rows, 0)
        out["embedding"][:] = 0
        np.add.at(
            out["embedding"].ravel().view(pair),
            places.ravel(),
            d_embedded.ravel().view(pair),
        )

    def gradient(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The gradient of the mean negative log probability of all tokens of a few short texts."""
        (windows, n_targets, _), gradient = self._windows(ids, offsets), np.zeros_like(
            self.weights
        )
        batch = self.row_of.take(windows[:, :-1]), *self._targets(windows, n_targets)
        self._backward(
            self.shape.named(self.weights), *batch, out=self.shape.named(gradient)
        )
        return gradient

    def trained_weights(
        self, ids: np.ndarray, offsets: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """The weights after one pass of Adam over all tokens of these texts. The model itself stays as it is."""
        windows, n_targets, _ = self._windows(ids, offsets)
        order = np.random.default_rng(0).permutation(len(windows))
        n_steps = math.ceil(len(windows) / _BATCH_WINDOWS)
        windows = windows.take(order, 0)
        n_targets = n_targets.take(order)
        bounds = arrays.lengths_to_offsets(
            len(order) // n_steps + (np.arange(n_steps) < len(order) % n_steps)
        )
        weights, (gradient, mean, square) = self.weights.copy(), np.zeros(
            (3, len(self.weights)), self.weights.dtype
        )
        named = self.shape.named(weights)
        named_gradient = self.shape.named(gradient)
        for step, (start, end) in enumerate(pairwise(bounds.tolist()), 1):
            targets = self._targets(windows[start:end], n_targets[start:end])
            self._backward(
                named,
                self.row_of.take(windows[start:end, :-1]),
                *targets,
                out=named_gradient
            )
            # The offset keeps the moments of unused embeddings from decaying into slow subnormal numbers.
            gradient += 1e-15
            # The moments are decaying sums rather than means, so that every update works in place.
            mean *= 0.9
            mean += gradient
            square *= 0.99
            square += np.square(gradient, out=gradient)
            change = np.divide(
                mean,
                np.add(np.sqrt(square, out=gradient), 1e-7, out=gradient),
                out=gradient,
            )
            change *= (
                learning_rate
                * (1 - (step - 1) / n_steps)
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            weights -= change
        return weights

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, the decimal logarithm of the probability of its tokens and its end.

        This is the forward pass with fixed weights, so each projection is applied once to the embeddings rather
        than to every token. The constant hidden unit carries the sum of the attention.
        """
        named = self.shape.named(self.weights)
        stride = self.shape.stride
        keys, gate = named["embedding"], self._gate(named)
        queries = keys @ named["query"]
        values = keys @ named["from_context"].T
        own = keys @ named["from_token"].T + named["hidden_bias"].T
        values[:, -1], own[:, -1] = 1, 0

        windows, n_targets, by_text = self._windows(ids, offsets)
        rows, (classes, is_target) = self.row_of.take(windows[:, :-1]), self._targets(
            windows, n_targets
        )
        logs = self.log_share_in_class.take(windows[:, -stride:]).astype(keys.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            attention = _clip_scores(
                queries.take(rows[batch, -stride:], 0) @ keys.take(rows[batch], 0).mT
            )
            np.exp(attention, out=attention)
            attention *= gate
            hidden = attention @ values.take(rows[batch], 0)
            hidden *= 1 / hidden[:, :, -1:]
            hidden += own.take(rows[batch, -stride:], 0)
            np.maximum(
                hidden, _constant_array(0, hidden.dtype, *hidden.shape[1:]), out=hidden
            )
            logits = _clip_scores(
                named["output"] @ hidden.reshape(-1, self.shape.hidden).T
            )
            chosen = logits.take(_flat_indices(classes[batch]))
            totals = _constant_array(1, logits.dtype, len(logits)) @ np.exp(
                logits, out=logits
            )
            logs[batch] += (chosen - np.log(totals)).reshape(-1, stride)
        return arrays.row_sums(
            (logs * is_target).ravel(), by_text * stride, np.float64
        ) / math.log(10)
