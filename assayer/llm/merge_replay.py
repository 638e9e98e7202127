"""Vectorized byte-pair encoding (BPE) merges over a batch of words.

All words are concatenated into one linked list of tokens. An inverted index maps each token pair, identified by
its merge rank, to the positions where it occurs. Merges are replayed in rank order, each applied at all of its
positions in one step, and only the pairs adjacent to those positions are looked up and reindexed.
"""

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from assayer.llm.batches import to_list_array, to_byte_buffer

_NO_MERGE = np.iinfo(np.int32).max
_WORD_BOUNDARY = -1
_TOMBSTONE = -2


class MergeTable:
    """Lookup table of BPE merges. Two tokens merge into their concatenation, whose token ID is the merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, merge_ranks = zip(*merges, (np.iinfo(np.int64).max, _NO_MERGE))
        self._pairs = np.array(pair_keys, np.int64)
        self._ranks = np.array(merge_ranks, np.int32)

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return each pair's merge rank, or ``_NO_MERGE`` (greater than any rank) if the pair has no merge."""
        pair_keys = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_MERGE
        )


def apply_merges(table: MergeTable, words: pa.Array) -> pa.ListArray:
    """Tokenize each word independently, always applying the lowest-rank merge first and breaking ties leftmost."""
    state = _MergeState(table, words)
    while state.index:
        state.merge(*state.index.pop_lowest())
    tokens = state.tokens[state.tokens != _TOMBSTONE]
    boundaries = np.flatnonzero(tokens == _WORD_BOUNDARY)
    return to_list_array(
        np.delete(tokens, boundaries), boundaries - np.arange(len(boundaries))
    )


class _PairIndex:
    """Inverted index from merge rank to the positions of its token pair. Stale positions are not removed."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = ranks.argsort()
        positions = positions[order]
        ranks = np.concatenate([ranks[order], [_NO_MERGE]])
        run_ends = (ranks[:-1] != ranks[1:]).nonzero()[0]
        for rank, (start, end) in zip(
            ranks[run_ends].tolist(), pairwise([0, *(run_ends + 1).tolist()])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._ranks, rank)
            self._positions[rank].append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._ranks)
        return rank, np.sort(np.concatenate(self._positions.pop(rank)))


class _MergeState:
    """Doubly linked list of the tokens of all words, with a boundary marker before and after each word."""

    def __init__(self, table: MergeTable, words: pa.Array) -> None:
        data, offsets = to_byte_buffer(words)
        self.table = table
        self.tokens = np.insert(table.byte_ids[data], offsets, _WORD_BOUNDARY)
        self.breaks = offsets + np.arange(len(offsets))
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.previous = positions - 1
        self.next = positions + 1
        self.pair_ranks = table.rank_of(self.tokens, np.roll(self.tokens, -1))
        self.index = _PairIndex()
        self.index.add(positions, self.pair_ranks)

    def merge(self, rank: int, positions: np.ndarray) -> None:
        """Apply one merge at the positions where its pair is still present."""
        merge_pos = positions[self.pair_ranks[positions] == rank]
        if not len(merge_pos):
            return
        valid_pos = merge_pos
        merge_pos = self._without_overlaps(merge_pos)
        prev_pos = self.previous[merge_pos]
        next_pos = self.next[self.next[merge_pos]]
        left_ranks = self.table.rank_of(self.tokens[prev_pos], rank)
        right_ranks = self.table.rank_of(rank, self.tokens[next_pos])
        # When two merges are adjacent, the second one's left neighbor is the token produced by the first.
        adjacent = (next_pos[:-1] == merge_pos[1:]).nonzero()[0]
        if len(adjacent):
            prev_pos[adjacent + 1], left_ranks[adjacent + 1] = merge_pos[
                adjacent
            ], self.table.rank_of(rank, rank)

        creates_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        if creates_lower_rank.any():
            is_ready = self._defer_after(
                merge_pos[creates_lower_rank], valid_pos, rank
            )[valid_pos.searchsorted(merge_pos)]
            merge_pos = merge_pos[is_ready]
            prev_pos = prev_pos[is_ready]
            next_pos = next_pos[is_ready]
            left_ranks = left_ranks[is_ready]
            right_ranks = right_ranks[is_ready]

        removed_pos = self.next[merge_pos]
        (
            self.tokens[merge_pos],
            self.tokens[removed_pos],
            self.pair_ranks[removed_pos],
        ) = (rank, _TOMBSTONE, _NO_MERGE)
        self.next[merge_pos], self.previous[next_pos] = next_pos, merge_pos
        self.pair_ranks[merge_pos] = right_ranks
        self.pair_ranks[prev_pos] = left_ranks
        self.index.add(
            np.concatenate([merge_pos, prev_pos]),
            np.concatenate([right_ranks, left_ranks]),
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other position in each run of overlapping pairs, as in ``aaaa``, starting from the left."""
        overlaps = self.next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.concatenate([[False], overlaps]), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _defer_after(
        self, blocking_pos: np.ndarray, valid_pos: np.ndarray, rank: int
    ) -> np.ndarray:
        """Requeue merges that follow a blocking merge (one that creates a lower-rank pair) in the same word.

        Returns a mask over ``valid_pos`` of the merges that can be applied now.
        """
        prev_blocking_pos = np.concatenate([[-1], blocking_pos])[
            blocking_pos.searchsorted(valid_pos)
        ]
        is_deferred = (
            prev_blocking_pos > self.breaks[self.breaks.searchsorted(valid_pos) - 1]
        )
        self.index.add(valid_pos[is_deferred], np.full(is_deferred.sum(), rank))
        return ~is_deferred
