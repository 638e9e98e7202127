"""Numerical routines for the context-mixing model, vectorized over arrays of events.

A text is normalized to its lowercased words, each followed by a space, and then an end byte. An *event* is one of
those bytes plus the context available for predicting it, stored as two 64-bit integers. The first, the *window*, holds
the four preceding bytes (bits 0 to 31) and the target byte (bits 32 to 39). The second is a hash of the word's bytes
before the window, or 0 if there are none. The first three events of a word, and the end byte, are *prefix events*,
which are fully determined by the window. The rest are *suffix events*, which depend only on the word itself.

Each byte is predicted bit by bit. For each bit, six predictors look up how often their context was followed by a 0 and
by a 1. Their logits are mixed using weights that a gate selects from the confidence levels of the longest contexts, and
an adaptive probability map refines the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayer.llm.batches import (
    lengths_to_offsets,
    sliding_byte_windows,
    to_byte_buffer,
    hash_uint64,
)

# Masks for the last 0, 1, 2, 3 and 4 context bytes of a window. Each has a predictor; one more uses the word so far.
_CONTEXT_MASKS = np.array(
    [0, 0xFF000000, 0xFFFF0000, 0xFFFFFF00, 0xFFFFFFFF], np.uint64
)
_NUM_PREDICTORS = len(_CONTEXT_MASKS) + 1
_WINDOW_MASK = np.uint64((1 << 40) - 1)
_EVENTS_PER_LOOKUP = 1 << 17
_INITIAL_WEIGHTS = np.array([0.0, 0.1, 0.15, 0.2, 0.25, 0.3], np.float32)
_START, _END = "\n\n\n ", "\n"

# A count n is packed into 16 bits as _SCALE * ln(1 + n / _PRIOR), so the difference of two is their smoothed log odds.
_SCALE, _PRIOR = 1024, 0.1
# The gate buckets contexts by the count of their more frequent bit, using these thresholds.
_CONFIDENCE_THRESHOLDS = np.array([0.5, 1.5, 3.5, 10, 40, 300, 5000])
_NUM_CONFIDENCE_LEVELS = 2 * (len(_CONFIDENCE_THRESHOLDS) + 1)
_NUM_GATES = 5 * _NUM_CONFIDENCE_LEVELS**2
# For each partial byte, the probability map has an interpolation point at every integer logit up to this magnitude.
_PROBABILITY_MAP_MAX_LOGIT = 12
_PROBABILITY_MAP_POINTS = 2 * _PROBABILITY_MAP_MAX_LOGIT + 2
_NUM_WEIGHTS = _NUM_GATES * _NUM_PREDICTORS


def extract_text_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the events of all texts, one per row, and the per-text offsets."""
    data, offsets, is_event = _read(texts)
    # Hash each byte with its position in the word, so any word prefix's hash is a difference of two cumulative sums.
    positions = np.arange(len(data))
    last_space = np.maximum.accumulate(np.where(data == ord(" "), positions, 0))
    hash_cumsum = np.cumsum(
        hash_uint64(hash_uint64(((positions - last_space) << 8 | data).view(np.uint64)))
    )
    window_starts = np.flatnonzero(is_event[4:])
    space_positions = last_space[window_starts + 3]
    prefix_hashes = (
        hash_cumsum[np.maximum(window_starts - 1, space_positions)]
        - hash_cumsum[space_positions]
    )
    return np.column_stack(
        [sliding_byte_windows(data, "<u8")[window_starts] & _WINDOW_MASK, prefix_hashes]
    ), window_starts.searchsorted(offsets)


def extract_prefix_windows(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows of all prefix events, the per-text offsets, and each text's total event count."""
    data, offsets, is_event = _read(texts)
    is_space = data == ord(" ")
    window_starts = np.flatnonzero(
        is_event[4:] & (is_space[3:-1] | is_space[2:-2] | is_space[1:-3])
    )
    return (
        sliding_byte_windows(data, "<u8")[window_starts] & _WINDOW_MASK,
        window_starts.searchsorted(offsets),
        np.diff(offsets) - len(_START),
    )


def build_prefix_events(windows: np.ndarray) -> np.ndarray:
    """Build prefix events from their windows."""
    return np.column_stack([windows, np.zeros_like(windows)])


def extract_suffix_events(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix events of all words and the per-word offsets."""
    events, offsets = extract_text_events(words)
    suffix_indices = np.flatnonzero(_get_word_offsets(events) >= 3)
    return events.take(suffix_indices, axis=0), suffix_indices.searchsorted(offsets)


def compute_context_cells(events: np.ndarray) -> np.ndarray:
    """Compute the *cell* for each predictor and event: the context key, a multiple of 256, plus the target byte.

    Byte contexts are stored unhashed. The word context is a negative number containing a 55-bit hash.
    """
    windows, prefix_hashes = events.T
    byte_contexts = windows & _CONTEXT_MASKS[:, None] | np.arange(
        len(_CONTEXT_MASKS), dtype=np.uint64
    )[:, None] << np.uint64(32)
    word_in_window = byte_contexts[_get_word_offsets(events), np.arange(len(events))]
    word_contexts = hash_uint64(
        hash_uint64(word_in_window) + prefix_hashes
    ) >> np.uint64(8) | np.uint64(1 << 55)
    return (np.vstack([byte_contexts, word_contexts]) << np.uint64(8)).view(
        np.int64
    ) | _get_target_bytes(events)


def get_distinct_contexts(cells: np.ndarray) -> np.ndarray:
    """Return the sorted distinct contexts of the given cells."""
    contexts = np.sort(cells & ~0xFF, axis=None)
    return contexts[np.diff(contexts, prepend=1) != 0]


@dataclass(frozen=True)
class ContextCounts:
    """Next-byte counts for a set of contexts: sorted ``cells``, with exclusive prefix sums of counts in ``before``."""

    cells: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, counts: np.ndarray) -> Self:
        """Build from distinct cells, in any order, and their occurrence counts."""
        order = cells.argsort()
        return cls(cells[order], lengths_to_offsets(counts[order]))

    def holds(self, cells: np.ndarray) -> np.ndarray:
        """Return whether each cell's context is in this table."""
        if not len(self.cells):
            return np.zeros(cells.shape, bool)
        return (
            self.cells.take(self.cells.searchsorted(cells & ~0xFF), mode="clip") >> 8
            == cells >> 8
        )

    def lacking(self, events: np.ndarray) -> np.ndarray:
        """Return the distinct contexts of the events that are missing from this table."""
        chunks = np.array_split(events, len(events) // _EVENTS_PER_LOOKUP + 1)
        contexts = get_distinct_contexts(
            np.concatenate(
                [
                    get_distinct_contexts(compute_context_cells(chunk))
                    for chunk in chunks
                ]
            )
        )
        return contexts[~self.holds(contexts)]

    def following(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated cells of the given contexts, their counts, and the number of cells per context."""
        starts, ends = self._ranges(contexts)
        sizes = ends - starts
        indices = np.arange(sizes.sum()) + np.repeat(
            starts - lengths_to_offsets(sizes)[:-1], sizes
        )
        return (
            self.cells[indices],
            self.before[indices + 1] - self.before[indices],
            sizes,
        )

    def bit_counts(self, cells: np.ndarray) -> np.ndarray:
        """For each bit of each cell, count the 0s and 1s that followed its context and earlier bits, packed in 32 bits.

        Cells that share a bit prefix are contiguous, so each bit splits the range left by the previous bit.
        """
        starts, ends = self._ranges(cells)
        matched = np.flatnonzero(starts < ends)
        packed = np.zeros((len(cells), 8), "<u4")
        # Fast path: most rare contexts were only ever followed by the target byte, so there is no range to split.
        is_singleton = (ends[matched] - starts[matched] == 1) & (
            self.cells[starts[matched]] == cells[matched]
        )
        singletons = matched[is_singleton]
        matched = matched[~is_singleton]
        shifts = 16 * _bit_paths(np.arange(256))[1].astype(np.uint32)
        counts = log_scale_counts(
            self.before[ends[singletons]] - self.before[starts[singletons]]
        )
        packed[singletons] = counts[:, None] << shifts.take(
            cells[singletons] & 0xFF, axis=0
        )

        cells = cells[matched]
        starts = starts[matched]
        ends = ends[matched]
        count_pairs = np.empty((8, len(matched), 2), "<u2")
        for pair, shift in zip(count_pairs, range(7, -1, -1)):
            pivots = (cells >> shift | 1) << shift
            has_zero = self.cells.take(starts, mode="clip") < pivots
            splits = np.where(has_zero, ends, starts)
            mixed_indices = np.flatnonzero(
                has_zero & (self.cells.take(ends - 1, mode="clip") >= pivots)
            )
            splits[mixed_indices] = self.cells.searchsorted(pivots[mixed_indices])
            split_cumsum = self.before.take(splits)
            pair[:, 0] = log_scale_counts(split_cumsum - self.before.take(starts))
            pair[:, 1] = log_scale_counts(self.before.take(ends) - split_cumsum)
            is_one = cells >= pivots
            starts = np.where(is_one, splits, starts)
            ends = np.where(is_one, ends, splits)
        packed[matched] = count_pairs.view("<u4")[:, :, 0].T
        return packed

    def remembered_bit_counts(self, cells: np.ndarray) -> np.ndarray:
        """Return ``bit_counts``, caching the result for each cell stored in this table."""
        if not len(self.cells):
            return self.bit_counts(cells)
        indices = np.minimum(self.cells.searchsorted(cells), len(self.cells) - 1)
        packed = self._remembered.take(indices, axis=0)
        is_stored = self.cells.take(indices) == cells
        cache_misses = np.flatnonzero(~is_stored | (packed[:, 0] == 0))
        packed[cache_misses] = self.bit_counts(cells[cache_misses])
        cache_misses = cache_misses[is_stored[cache_misses]]
        self._remembered[indices[cache_misses]] = packed.take(cache_misses, axis=0)
        return packed

    @cached_property
    def _remembered(self) -> np.ndarray:
        return np.zeros((len(self.cells), 8), "<u4")

    def _ranges(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.cells.searchsorted(cells & ~0xFF), self.cells.searchsorted(
            cells | 0xFF, "right"
        )


def log_scale_counts(counts: np.ndarray) -> np.ndarray:
    """Convert counts to the 16-bit log scale used by the mixer."""
    return np.rint(_SCALE * np.log1p(counts / _PRIOR)).astype("<u2")


def init_parameters() -> np.ndarray:
    """Return the initial mixer weights, identical for every gate, followed by a no-op probability map."""
    return np.concatenate(
        [
            np.repeat(_INITIAL_WEIGHTS, _NUM_GATES),
            np.zeros(256 * _PROBABILITY_MAP_POINTS, np.float32),
        ]
    )


class _Prediction(NamedTuple):
    """Forward-pass values for each bit of each event; ``inputs`` has an extra leading axis for the predictors."""

    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    map_point: np.ndarray
    map_share: np.ndarray
    refined: np.ndarray


@dataclass(frozen=True)
class Mixer:
    """Mixes predictions from the disjoint count tables ``table`` and ``fetched``; a context in neither is unseen.

    ``parameters`` uses the layout returned by ``init_parameters``.
    """

    table: ContextCounts
    parameters: np.ndarray
    fetched: ContextCounts | None = None

    @cached_property
    def _one_fewer(self) -> np.ndarray:
        """Lookup table from each packed count to its leave-one-out value."""
        counts = np.rint(_PRIOR * np.expm1(np.arange(1 << 16) / _SCALE))
        return log_scale_counts(np.maximum(counts - 1, 0)).astype(np.int32)

    def code_lengths(self, events: np.ndarray, batch_size: int = 1024) -> np.ndarray:
        """Return the code length of each event in bits, which is ``-log2`` of its probability."""
        lengths = np.empty(len(events), np.float32)
        for batch, packed in self._look_up(events, batch_size):
            prediction = self._predict(events[batch], packed)
            log_loss = np.log1p(
                np.exp(
                    np.clip(
                        np.where(
                            prediction.bits, -prediction.refined, prediction.refined
                        ),
                        -30,
                        30,
                    )
                )
            )
            lengths[batch] = log_loss.sum(axis=1) / np.log(2)
        # Round up to multiples of a fixed power of two so that double-precision sums are order-independent.
        return np.ceil(lengths * np.float32(1 << 24)) / np.float32(1 << 24)

    def learn(
        self,
        events: np.ndarray,
        counts: np.ndarray,
        learning_rate: float = 0.08,
        batch_size: int = 512,
    ) -> np.ndarray:
        """Update the parameters in place with mini-batch AdaGrad, and return each parameter's usage count.

        Events are predicted from leave-one-out counts, as if they were new. Otherwise the mixer would overfit to the
        longest context. A parameter's step size decays as its squared gradients accumulate.
        """
        num_params = len(self.parameters)
        grad_sq_sum = np.ones(len(self.parameters))
        usage_counts = np.zeros(num_params)
        for batch, packed in self._look_up(events, batch_size):
            prediction = self._predict(events[batch], packed, leave_one_out=True)
            sample_weight = np.broadcast_to(counts[batch, None], prediction.bits.shape)
            mix_error, map_error = (
                sample_weight * (prediction.bits - _sigmoid(logits))
                for logits in (prediction.mixed, prediction.refined)
            )
            param_indices = np.concatenate(
                [
                    _get_weight_indices(prediction.gates),
                    [prediction.map_point, prediction.map_point + 1],
                ]
            )
            map_grad_terms = [
                map_error * (1 - prediction.map_share),
                map_error * prediction.map_share,
            ]
            grad_terms = np.concatenate([prediction.inputs * mix_error, map_grad_terms])
            gradient = np.bincount(
                param_indices.ravel(), grad_terms.ravel(), num_params
            )
            grad_sq_sum += gradient**2
            self.parameters[:] += learning_rate * gradient / np.sqrt(grad_sq_sum)
            usage_counts += np.bincount(param_indices.ravel(), minlength=num_params)
        return usage_counts

    def _look_up(
        self, events: np.ndarray, batch_size: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield consecutive batch slices with their ``bit_counts``, deduplicating cells before each lookup."""
        for chunk_start in range(0, len(events), _EVENTS_PER_LOOKUP):
            cells = compute_context_cells(
                events[chunk_start : chunk_start + _EVENTS_PER_LOOKUP]
            )
            unique_cells, inverse = _unique_with_inverse(cells.ravel())
            packed = self.table.remembered_bit_counts(unique_cells)
            if self.fetched is not None:
                missing = np.flatnonzero(packed[:, 0] == 0)
                packed[missing] = self.fetched.bit_counts(unique_cells[missing])
            for batch_start in range(0, cells.shape[1], batch_size):
                batch_indices = inverse.reshape(cells.shape)[
                    :, batch_start : batch_start + batch_size
                ]
                yield slice(
                    chunk_start + batch_start,
                    chunk_start + batch_start + batch_indices.shape[1],
                ), packed.take(batch_indices, axis=0)

    def _predict(
        self, events: np.ndarray, packed: np.ndarray, leave_one_out: bool = False
    ) -> _Prediction:
        nodes, bits = _bit_paths(_get_target_bytes(events))
        zero_counts = (packed & 0xFFFF).view(np.int32)
        one_counts = (packed >> 16).view(np.int32)
        if leave_one_out:
            decremented = self._one_fewer.take(np.where(bits, one_counts, zero_counts))
            zero_counts = np.where(bits, zero_counts, decremented)
            one_counts = np.where(bits, decremented, one_counts)
        inputs = (one_counts - zero_counts).astype(np.float32) / _SCALE

        byte_confidence, word_confidence = _compute_confidence_level(
            zero_counts[-2:], one_counts[-2:]
        )
        gates = (
            _get_word_offsets(events)[:, None] * _NUM_CONFIDENCE_LEVELS
            + byte_confidence
        ) * _NUM_CONFIDENCE_LEVELS + word_confidence
        mixed = (
            self.parameters[:_NUM_WEIGHTS].reshape(-1, _NUM_GATES).take(gates, axis=1)
            * inputs
        ).sum(axis=0)

        map_position = (
            np.clip(mixed, -_PROBABILITY_MAP_MAX_LOGIT, _PROBABILITY_MAP_MAX_LOGIT)
            + _PROBABILITY_MAP_MAX_LOGIT
        )
        lower_point = np.floor(map_position)
        map_index = (
            _NUM_WEIGHTS + nodes * _PROBABILITY_MAP_POINTS + lower_point.astype(np.intp)
        )
        fraction = map_position - lower_point
        refined = (
            mixed
            + self.parameters.take(map_index) * (1 - fraction)
            + self.parameters.take(map_index + 1) * fraction
        )
        return _Prediction(bits, inputs, gates, mixed, map_index, fraction, refined)


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize the texts and return their bytes, per-text offsets, and a mask that excludes the start markers."""
    normalized = pc.binary_join(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts))), " "
    )
    terminator = pc.if_else(pc.equal(normalized, ""), _END, " " + _END)
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(_START, normalized, terminator, "")
    )
    is_event = np.ones(len(data), bool)
    is_event[offsets[:-1, None] + np.arange(len(_START))] = False
    return data, offsets, is_event


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices. Deduplicating by hash first leaves fewer to sort."""
    encoded = pa.array(values).dictionary_encode()
    unique_values = encoded.dictionary.to_numpy()
    order = unique_values.argsort()
    ranks = np.empty(len(unique_values), np.intp)
    ranks[order] = np.arange(len(order))
    return unique_values[order], ranks.take(encoded.indices.to_numpy())


def _get_target_bytes(events: np.ndarray) -> np.ndarray:
    return (events[:, 0] >> np.uint64(32)).view(np.int64)


def _bit_paths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each bit of each byte, most significant first, return the preceding bits with a leading 1, and the bit."""
    bit_prefixes = (values[:, None] | 256) >> np.arange(7, -1, -1)
    return bit_prefixes >> 1, (bit_prefixes & 1).astype(bool)


def _compute_confidence_level(
    zero_counts: np.ndarray, one_counts: np.ndarray
) -> np.ndarray:
    """Bucket each context by its frequency and by whether it was always followed by the same bit."""
    levels = 2 * log_scale_counts(_CONFIDENCE_THRESHOLDS).searchsorted(
        np.arange(0, 1 << 16, 64)
    )
    return levels.take(np.maximum(zero_counts, one_counts) >> 6) + (
        np.minimum(zero_counts, one_counts) == 0
    )


def _get_word_offsets(events: np.ndarray) -> np.ndarray:
    """Return each event's byte offset within its word, capped at 4."""
    offsets = np.zeros(len(events), np.uint8)
    for shift in range(0, 32, 8):
        offsets = (offsets + 1) * (
            (events[:, 0] >> np.uint64(shift)).astype(np.uint8) != ord(" ")
        )
    return offsets.astype(np.intp)


def _get_weight_indices(gates: np.ndarray) -> np.ndarray:
    return gates + _NUM_GATES * np.arange(_NUM_PREDICTORS)[:, None, None]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
