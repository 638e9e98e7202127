"""Byte-level BPE encoding and decoding of a corpus, applying a vocabulary's merges to its distinct words.

Merges are not applied per text. Each task splits its partition into words, applies the merges once to the distinct
words of each large block (``merge_replay``), and assembles each text's token ids from the results. A word's tokens do
not depend on other words, so no shuffle is needed and the ids are independent of how the corpus is partitioned.
"""

import base64
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.batches import (
    MEGABYTE,
    DictionaryEncodedWords,
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    to_byte_buffer,
    map_texts,
    iter_text_blocks,
)
from assayer.llm.columns import with_struct_fields
from assayer.llm.merge_replay import MergeTable, apply_merges

# The pre-tokenization pattern that the published 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A code point that Unicode will never assign.
_UNASSIGNED_CODE_POINT = 0x10FFFF


class BytePairCodec:
    """Byte-level BPE encoder and decoder that uses each token's rank as its id. It has no special tokens.

    Null or empty texts produce no tokens, and texts and words are never truncated. Rows are processed independently,
    so duplicate rows and nulls in other columns are allowed, and empty input gives empty output. Output columns
    overwrite input columns of the same name.
    """

    block_bytes = 8 * MEGABYTE

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.vocabulary_size = max(id_to_token) + 1
        self._spellings = pa.array(
            map(id_to_token.get, range(self.vocabulary_size)), pa.binary()
        )
        self._merges = MergeTable(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into a ``token_ids`` column."""
        return docs.withColumn(
            "token_ids", map_texts(self._encode_blocks, "array<int>", self.block_bytes)
        )

    def count_tokens(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, the token count of each ``text``, without sending the ids back to the JVM."""

        def count_block_tokens(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                ids.value_lengths().cast(pa.int64())
                for ids in self._encode_blocks(blocks)
            )

        return docs.withColumn(
            "n_tokens", map_texts(count_block_tokens, "bigint", self.block_bytes)
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into ``decoded`` bytes; null if the list is null or has a null or unknown id."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self.decode_lists, batches)

        return encoded_df.withColumn(
            "decoded", F.arrow_udf(decode_batches, "binary")("token_ids")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""

        def encode_and_decode(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                to_struct_array(token_ids=ids, decoded=self.decode_lists(ids))
                for ids in self._encode_blocks(blocks)
            )

        return with_struct_fields(
            docs,
            map_texts(
                encode_and_decode,
                "token_ids array<int>, decoded binary",
                self.block_bytes,
            ),
        )

    def encode_texts(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of a block of texts in ordered chunks, encoding each distinct word only once."""
        word_arrays, offsets = zip(*map(self._split, iter_text_blocks(texts, MEGABYTE)))
        chunks = pa.chunked_array(word_arrays).unify_dictionaries().chunks
        tokens = self._encode_words(chunks[0].dictionary.cast(pa.binary()))
        for chunk, chunk_offsets in zip(chunks, offsets):
            yield DictionaryEncodedWords(
                chunk.dictionary, chunk.indices.to_numpy(), chunk_offsets
            ).spell_out(tokens)

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= self.vocabulary_size))
        )
        data, token_offsets = to_byte_buffer(token_bytes)
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False)
        is_invalid[
            list_offsets.searchsorted(
                pc.indices_nonzero(token_bytes.is_null()).to_numpy(), "right"
            )
            - 1
        ] = True
        return pc.if_else(
            is_invalid, None, to_binary_array(data, token_offsets[list_offsets])
        )

    def _encode_blocks(self, blocks: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        return chain.from_iterable(map(self.encode_texts, blocks))

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words and per-text offsets. If any characters are unassigned, mask them and split again."""
        strings = texts.to_pylist()
        words, offsets = _flatten_words(
            [self._pattern.findall(text, concurrent=False) for text in strings]
        )
        if masks := dict.fromkeys(
            map(ord, _find_unassigned_chars(words.dictionary)), _UNASSIGNED_CODE_POINT
        ):
            return _flatten_words([self._split_masked(text, masks) for text in strings])
        return words, offsets

    def _split_masked(self, text: str, masks: Mapping[int, int]) -> list[str]:
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(text.translate(masks))
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode in-vocabulary words as a single token, and apply BPE merges to the bytes of the others."""
        vocab_ids = pc.index_in(words, value_set=self._spellings)
        matched_ids = vocab_ids.drop_null()
        merged_ids = apply_merges(self._merges, words.filter(vocab_ids.is_null()))
        concat_order = np.argsort(
            vocab_ids.is_null().to_numpy(zero_copy_only=False), kind="stable"
        )
        return pa.concat_arrays(
            [to_list_array(matched_ids, np.arange(len(matched_ids) + 1)), merged_ids]
        ).take(np.argsort(concat_order))


def round_trip_digests() -> list[Column]:
    """Return compact summary columns for a round trip: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _flatten_words(
    words_per_text: list[list[str]],
) -> tuple[pa.DictionaryArray, np.ndarray]:
    flat_words = pa.array(list(chain.from_iterable(words_per_text)), pa.string())
    return flat_words.dictionary_encode(), lengths_to_offsets(
        np.array([len(words) for words in words_per_text])
    )


def _find_unassigned_chars(words: pa.Array) -> set[str]:
    """Find characters that are letters or digits in ``regex`` but unassigned in Arrow's and tiktoken's Unicode."""

    def concat_unprintable(strings: pa.Array) -> str:
        return "".join(
            strings.filter(pc.invert(pc.utf8_is_printable(strings))).to_pylist()
        )

    return set(
        concat_unprintable(
            pa.array(
                regex.findall(r"[\p{L}\p{N}]", concat_unprintable(words)), pa.string()
            )
        )
    )
