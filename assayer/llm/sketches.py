"""Task-level near-duplicate detection: shingling, MinHash sketching, and pairwise comparison within a tile."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from assayer.llm.batches import (
    GOLDEN_RATIO_64,
    MEGABYTE,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    hash_uint64,
    iter_text_blocks,
    words_of,
)

SKETCH_SCHEMA = "n_shingles bigint, sketch array<bigint>, required int"
SCREENED_SCHEMA = "tile bigint, node bigint, component bigint, partners array<bigint>"
EDGE_SCHEMA = "a bigint, b bigint"

_PAIRS_PER_BATCH = 4096
_PADDING = np.iinfo(np.int32).max


@dataclass(frozen=True)
class BottomKMinHash:
    """Matches texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``percent`` or more.

    A text's sketch is its ``k`` smallest shingle hashes. The ``k`` smallest values across two sketches are a random
    sample of the union of both sets, so the fraction present in both estimates the similarity. A pair is pruned
    only if the estimate is more than ``margin`` standard deviations below the threshold. With the defaults, the
    false negative rate is about one in ten million for pairs exactly at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    percent: int = 75
    k: int = 128
    margin: float = 5.5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.k < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words and k must be positive, and percent from 1 to 100"
            )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, its sketch, and the sketch overlap ``required`` for a candidate match."""
        hash_sets = list(self._hashed_sets(texts))
        set_sizes = np.array([len(hashes) for hashes in hash_sets], np.int64)
        sketch_sizes = np.minimum(set_sizes, self.k)
        threshold = self.percent / 100
        # Finite population correction: a matching pair's union has at most set_size / threshold elements, and the
        # variance shrinks as the sample covers more of it.
        correction = np.maximum(0, 1 - self.k * threshold / np.maximum(set_sizes, 1))
        min_overlap = np.ceil(
            sketch_sizes * self.percent / 100
            - self.margin * np.sqrt(self.k * threshold * (1 - threshold) * correction)
        )
        return to_struct_array(
            n_shingles=set_sizes,
            sketch=to_list_array(
                np.concatenate([hashes[: self.k] for hashes in hash_sets]),
                lengths_to_offsets(sketch_sizes),
            ),
            required=np.maximum(min_overlap, 1).astype(np.int32),
        )

    def shingle_hashes(self, texts: pa.Array) -> pa.ListArray:
        """Return the hashes of all distinct shingles in each text."""
        hash_sets = list(self._hashed_sets(texts))
        return to_list_array(
            np.concatenate(hash_sets),
            lengths_to_offsets([len(hashes) for hashes in hash_sets]),
        )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Find candidate pairs for exact verification by comparing the sketches of ``probes`` with the other rows.

        Pairs are skipped if they are already in the same ``component``, or if their ``earlier`` lists overlap.
        ``mirrored`` rows also appear as probes, so their pairs are compared in one direction only. The result has
        one row per document in any candidate pair, and each pair is listed in its probe's ``partners``.
        """
        probes = tile.filter(tile["probes"])
        targets = tile.filter(pc.invert(tile["probes"]))

        def get_column_pair(name: str) -> tuple[np.ndarray, np.ndarray]:
            return probes[name].to_numpy()[:, None], targets[name].to_numpy()

        is_eligible = np.not_equal(*get_column_pair("component")) & (
            np.less(*get_column_pair("node")) | ~targets["mirrored"].to_numpy()
        )
        is_eligible &= 100 * np.minimum(
            *get_column_pair("n_shingles")
        ) >= self.percent * np.maximum(*get_column_pair("n_shingles"))
        is_eligible &= ~_pairwise_overlap(
            probes["earlier"].combine_chunks(), targets["earlier"].combine_chunks()
        )
        left, right = np.nonzero(is_eligible)
        rows = pa.concat_tables([probes, targets]).combine_chunks()
        right = right + len(probes)
        min_overlap = rows["required"].to_numpy()
        overlap = self._shared_in_union(rows["sketch"].chunk(0), left, right)
        is_candidate = overlap >= np.maximum(min_overlap[left], min_overlap[right])
        left = left[is_candidate]
        right = right[is_candidate]
        nodes = rows["node"].to_numpy()

        candidate_rows = np.union1d(left, right)
        candidate_rows = np.sort(
            candidate_rows[np.unique(nodes[candidate_rows], return_index=True)[1]]
        )
        partners = to_list_array(
            nodes[right], lengths_to_offsets(np.bincount(left, minlength=len(rows)))
        )
        return (
            rows.select(["tile", "node", "component"])
            .append_column("partners", partners)
            .take(candidate_rows)
        )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs on their full shingle sets and return edges between the matching components.

        Each edge maps a component ``b`` to the smallest component ``a`` it merges with. Comparing hashes rejects
        most pairs cheaply; matches are then confirmed on the raw shingles to rule out hash collisions.
        """
        nodes = tile["node"].to_pylist()
        texts = tile["text"].combine_chunks()
        hash_sets = [
            hashes
            for block in iter_text_blocks(texts, MEGABYTE)
            for hashes in self._hashed_sets(block)
        ]
        get_shingles = lru_cache(maxsize=2)(
            lambda row: self._spelled_set(texts[row].as_py())
        )
        row_by_node = {node: row for row, node in enumerate(nodes)}
        components = tile["component"].to_numpy()
        labels = components.copy()
        for left, partners in enumerate(tile["partners"]):
            for right in map(row_by_node.get, partners.as_py()):
                if labels[left] == labels[right]:
                    continue
                common_hashes = np.intersect1d(
                    hash_sets[left], hash_sets[right], assume_unique=True
                )
                if self._is_linked(common_hashes, hash_sets[left], hash_sets[right]):
                    left_shingles = get_shingles(left)
                    right_shingles = get_shingles(right)
                    if self._is_linked(
                        left_shingles & right_shingles, left_shingles, right_shingles
                    ):
                        labels[labels == max(labels[left], labels[right])] = min(
                            labels[left], labels[right]
                        )
        return pa.table({"a": labels, "b": components}).filter(labels != components)

    def _is_linked(
        self,
        intersection: set | np.ndarray,
        left: set | np.ndarray,
        right: set | np.ndarray,
    ) -> bool:
        return 100 * len(intersection) >= self.percent * (
            len(left) + len(right) - len(intersection)
        )

    def _hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        words = words_of(pc.ascii_lower(texts))
        pad_width = self.shingle_words - 1
        word_hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                words.distinct.cast(pa.binary()).to_numpy(False),
            ),
            np.uint64,
        )
        # Zero-pad each text so that one with fewer than shingle_words words still produces a single shingle.
        padded = np.insert(
            word_hashes[words.codes], np.repeat(words.bounds[1:], pad_width), 0
        )
        shingles = np.zeros(len(padded) - pad_width, np.uint64)
        for offset in range(self.shingle_words):
            shingles *= GOLDEN_RATIO_64
            shingles += padded[offset : offset + len(shingles)]
        shingles = hash_uint64(shingles).view(np.int64)
        for text_index, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            n_shingles = max(end - start - pad_width, min(end - start, 1))
            sorted_hashes = np.sort(
                shingles[start + text_index * pad_width :][:n_shingles]
            )
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )

    def _spelled_set(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _shared_in_union(
        self, sketches: pa.ListArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """For each pair of sketches, count how many of the ``k`` smallest values of their union appear in both."""
        ranks = np.full((len(sketches), self.k), _PADDING, np.int32)
        has_value = np.arange(self.k) < sketches.value_lengths().to_numpy()[:, None]
        ranks[has_value] = np.unique(
            sketches.flatten().to_numpy(), return_inverse=True
        )[1]
        overlap = np.empty(len(left), np.int64)
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            batch_slice = slice(start, start + _PAIRS_PER_BATCH)
            merged = np.sort(
                np.hstack([ranks[left[batch_slice]], ranks[right[batch_slice]]])
            )
            is_duplicate = (merged[:, 1:] == merged[:, :-1]) & (
                merged[:, 1:] != _PADDING
            )
            union_rank = np.arange(1, 2 * self.k, dtype=np.int32) - is_duplicate.cumsum(
                axis=1, dtype=np.int32
            )
            overlap[batch_slice] = np.count_nonzero(
                is_duplicate & (union_rank < self.k), axis=1
            )
        return overlap


def _pairwise_overlap(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix indicating whether each left list shares a value with each right list."""
    common_values = np.intersect1d(left.flatten(), right.flatten())

    def to_indicator_matrix(lists: pa.ListArray) -> np.ndarray:
        values = lists.flatten().to_numpy()
        parent_indices = pc.list_parent_indices(lists).to_numpy()
        indicators = np.zeros((len(lists), len(common_values)), np.float32)
        is_common = np.isin(values, common_values)
        indicators[
            parent_indices[is_common], common_values.searchsorted(values[is_common])
        ] = 1
        return indicators

    return to_indicator_matrix(left) @ to_indicator_matrix(right).T > 0
