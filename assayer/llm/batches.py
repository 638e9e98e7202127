"""Arrow and NumPy helpers for operators that process blocks of texts on executors.

Variable-length lists are stored as one flat array plus its ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from assayer.llm.columns import text_or_empty
from assayer.llm.memory import release_freed_memory

MEGABYTE = 1 << 20
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing of integers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class DictionaryEncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes[bounds[i]:bounds[i + 1]]`` indexes into ``distinct`` for text ``i``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def spell_out(self, lists_per_word: pa.ListArray) -> pa.ListArray:
        """Look up the list for each word and concatenate the lists per text, in word order."""
        gathered = lists_per_word.take(self.codes)
        return to_list_array(gathered.values, gathered.offsets.to_numpy()[self.bounds])


def map_texts(
    transform: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    result_type: str,
    block_bytes: int,
) -> Column:
    """Apply ``transform`` to the ``text`` column as an Arrow UDF over size-limited blocks, treating null as empty."""

    def iter_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_text_blocks(batch, block_bytes):
                yield block
                release_freed_memory()

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform(iter_blocks(batches))
        release_freed_memory()

    return F.arrow_udf(transform_batches, result_type)(text_or_empty())


def iter_text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Split an array into roughly equal blocks of whole texts, each exceeding ``block_bytes`` by at most one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    split_points = np.searchsorted(
        offsets, np.linspace(0, offsets[-1], offsets[-1] // block_bytes + 2)
    )
    return (
        texts[start:end].cast(pa.string())
        for start, end in pairwise(np.unique(split_points))
    )


def words_of(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    ``distinct`` may contain the empty string, but no code refers to it.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return DictionaryEncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, along with their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_lists(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list. Each sum depends only on that list's values."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers. The high output bits depend on every input bit."""
    hashes = values * GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(32)
    hashes *= GOLDEN_RATIO_64
    return hashes


def sliding_byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read the byte window starting at each position as a little-endian integer, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))
