"""Storage for tokenized training data, as Arrow files of fixed-length sequences.

Token ids are concatenated in ``doc_id`` order and split into sequences. Files use the Arrow IPC file format, whose
footer allows random access. Every batch holds the same number of sequences as fixed-size lists, so a sequence's
position can be computed directly and read zero-copy from a memory map.

Each task writes one ``doc_id`` range to its own file, whose last sequence is padded and masked. Texts are therefore
shuffled once and token ids are never shuffled. Spark commits a manifest listing the files of successful attempts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from assayer.llm.batches import (
    MEGABYTE,
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    iter_text_blocks,
    words_of,
)
from assayer.llm.columns import text_or_empty
from assayer.llm.storage import (
    make_attempt_file_name,
    create_file,
    qualify_path,
    broadcast_with_code,
    open_file,
)
from assayer.plans.sizing import get_shuffle_task_count

SEQUENCES_PER_BATCH = 256

_WORD_CACHE_BYTES = 16 * MEGABYTE
# The tokenizers library has high per-text overhead but also slows down on long texts, so batch words by the hundred.
_BYTES_PER_CALL = 1024
# Sequence numbers are bucketed by dropping this many low bits, so they can be matched to files with an equi-join.
_STRETCH_BITS = 16

_MANIFEST_SCHEMA = (
    "part bigint, file string, n_docs bigint, n_tokens bigint, n_sequences bigint"
)
# A document is recorded with the sequence in which it starts; ``start`` is its token offset within the file.
_DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())]
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence": pa.int64(),
        "input_ids": pa.list_(pa.int32()),
        "attention_mask": pa.list_(pa.bool_()),
    }
)


class Encoder(Protocol):
    """Interface for encoding texts as token ids, implemented by ``LibraryTokenizer`` and ``BytePairCodec``."""

    vocabulary_size: int
    block_bytes: int

    def encode_texts(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode a block of about ``block_bytes`` of text, yielding token ids in order in one or more chunks."""


class LibraryTokenizer:
    """Wraps a ``tokenizers`` tokenizer file, encoding without added special tokens, padding or truncation.

    Set ``by_word`` if the tokenizer discards whitespace and never uses context across it. Each distinct word is then
    encoded once and stored in a bounded cache, which produces the same ids many times faster.
    """

    block_bytes = 24 * MEGABYTE

    def __init__(self, path: str | Path, by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._by_word = by_word
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode_texts(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode a block of texts, yielding token ids in order, chunk by chunk."""
        chunks = iter_text_blocks(texts, 2 * MEGABYTE)
        if not self._by_word:
            return map(self._encode_whole, chunks)
        word_chunks = list(map(words_of, chunks))
        dict_chunks = (
            pa.chunked_array([words.distinct for words in word_chunks])
            .dictionary_encode()
            .chunks
        )
        token_ids = self._encode_words(dict_chunks[-1].dictionary)
        return (
            words.spell_out(token_ids.take(dict_chunk.indices))
            for words, dict_chunk in zip(word_chunks, dict_chunks)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words using the cache. Frequent words appear early, so a full cache stops growing without eviction."""
        cache_indices = pc.index_in(words, value_set=self._known_words)
        uncached_words = words.filter(cache_indices.is_null())
        ids = pa.concat_arrays(
            [
                self._known_ids,
                *map(
                    self._encode_together,
                    iter_text_blocks(uncached_words, _BYTES_PER_CALL),
                ),
            ]
        )
        new_indices = pa.array(
            np.arange(len(self._known_ids), len(ids), dtype=np.int32)
        )
        if self._known_words.nbytes < _WORD_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                ids,
            )
        return ids.take(
            pc.replace_with_mask(cache_indices, cache_indices.is_null(), new_indices)
        )

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode a batch of words as a single text, then assign each token to the word in which it starts."""
        encoded = self._tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        token_starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        return to_list_array(
            np.array(encoded.ids, np.int32), token_starts.searchsorted(word_starts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(encoded, pa.list_(pa.int32()))


@dataclass(frozen=True)
class TokenStore:
    """A directory with Arrow files under ``sequences`` and their manifest under ``manifest``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        path: str,
        encoder: Encoder,
        end_id: int,
        sequence_length: int = 2048,
    ) -> Self:
        """Encode each ``text``, append ``end_id``, and write a new store. Only ``doc_id`` and ``text`` are used.

        Token ids are 16-bit if the vocabulary fits, otherwise 32-bit. A null or empty text encodes to just the end
        id, and a long text spans as many sequences as needed. Null ``doc_id`` values sort first, ties are broken by
        a hash of the text, and duplicate rows are all written. Empty input produces a store with no sequence files.
        """
        if sequence_length < 1 or end_id < 0:
            raise ValueError(
                "sequence_length must be positive, and end_id not negative"
            )
        spark = docs_df.sparkSession
        sort_cols = ["doc_id", "tiebreak"]
        texts_df = docs_df.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        partitioned_df = texts_df.withColumn(
            "tiebreak", F.xxhash64("text")
        ).repartitionByRange(*sort_cols)
        folder = qualify_path(spark, f"{path}/sequences")
        write_partition = partial(
            _write_file,
            folder,
            broadcast_with_code(spark, encoder),
            end_id,
            sequence_length,
        )
        partitioned_df.sortWithinPartitions(*sort_cols).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        ).write.parquet(f"{path}/manifest")
        return cls(spark, path)

    def manifest(self) -> DataFrame:
        """Return one row per file, with its counts and the global offsets ``first_token`` and ``first_sequence``."""
        preceding_window = Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_sums = {
            unit: F.sum(f"n_{unit}s").over(preceding_window)
            for unit in ("token", "sequence")
        }
        offset_cols = {
            f"first_{unit}": F.coalesce(total, F.lit(0))
            for unit, total in prefix_sums.items()
        }
        return (
            self.spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(f"{self.path}/manifest")
            .withColumns(offset_cols)
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``token_ids``.

        The end id is included and padding is not. If ``packed``, ids are returned as little-endian 32-bit binary.
        """
        files_df = (
            self.manifest()
            .select("file", "first_token")
            .repartition(get_shuffle_task_count(self.spark))
        )
        read_partition = partial(
            _read_files, qualify_path(self.spark, f"{self.path}/sequences"), packed
        )
        ids_type = "binary" if packed else "array<int>"
        return files_df.mapInArrow(
            read_partition,
            f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}",
        )

    def sequences(self, requested_df: DataFrame) -> DataFrame:
        """Fetch ``input_ids`` and ``attention_mask`` for the zero-based global indices in the ``sequence`` column.

        Only the batches that contain them are read. Indices are deduplicated, and null or unknown ones are dropped.
        """
        sequence_index = F.col("sequence")
        first_index = F.col("first_sequence")
        last_index = first_index + F.col("n_sequences") - 1
        to_bucket = partial(F.shiftright, numBits=_STRETCH_BITS)
        files_df = self.manifest().withColumn(
            "stretch",
            F.explode(F.sequence(to_bucket(first_index), to_bucket(last_index))),
        )
        indices_df = (
            requested_df.select(sequence_index.cast("bigint"))
            .distinct()
            .withColumn("stretch", to_bucket(sequence_index))
        )
        locations_df = indices_df.join(files_df, "stretch").where(
            sequence_index.between(first_index, last_index)
        )
        locations_df = locations_df.select(
            "sequence", "file", (sequence_index - first_index).alias("in_file")
        )
        partitioned_df = locations_df.repartitionByRange(
            get_shuffle_task_count(self.spark), "sequence"
        ).sortWithinPartitions("sequence")
        fetch_partition = partial(
            _fetch_sequences, qualify_path(self.spark, f"{self.path}/sequences")
        )
        return partitioned_df.mapInArrow(
            fetch_partition, from_arrow_schema(_SEQUENCES_SCHEMA)
        )


class SequenceFile:
    """Random-access reader for one file of a store, suitable for training data loaders. Use as a context manager."""

    def __init__(self, directory_uri: str, name: str) -> None:
        self._file = open_file(directory_uri, name, mapped=True)
        self._reader = pa.ipc.open_file(self._file)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's token ids and its attention mask, which is false for padding."""
        batch_index, row = divmod(number, SEQUENCES_PER_BATCH)
        batch = self.batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def batch(self, number: int) -> pa.RecordBatch:
        """Return one record batch. Every batch except the last holds ``SEQUENCES_PER_BATCH`` sequences."""
        if not 0 <= number < self._reader.num_record_batches:
            raise IndexError(f"the file has no batch {number}")
        return self._reader.get_batch(number)

    def documents(self) -> Iterator[tuple[pa.StructArray, np.ndarray]]:
        """For each batch, yield the documents that end in it and all of their token ids."""
        docs = pa.array([], _DOCUMENT_TYPE)
        ids = np.empty(0, np.uint32)
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            unpadded_ids = batch["input_ids"].flatten()[
                : batch["attention_mask"].flatten().true_count
            ]
            docs = pa.concat_arrays([docs, batch["documents"].flatten()])
            ids = np.concatenate([ids, unpadded_ids])
            offsets = lengths_to_offsets(docs.field("n_tokens").to_numpy())
            n_complete = offsets.searchsorted(len(ids), "right") - 1
            yield docs[:n_complete], ids[: offsets[n_complete]]
            docs = docs[n_complete:]
            ids = ids[offsets[n_complete] :]


class _SequencePacker:
    """Packs a stream of tokenized documents into batches of sequences, buffering less than one batch between calls."""

    def __init__(self, id_type: type, end_id: int, length: int) -> None:
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "documents": pa.list_(_DOCUMENT_TYPE),
            },
            metadata={
                "end_id": str(end_id),
                "sequences_per_batch": str(SEQUENCES_PER_BATCH),
            },
        )
        self.n_docs = self.n_tokens = self.n_sequences = 0
        self._end_id, self._length = end_id, length
        self._ids = np.empty(0, id_type)
        self._docs = pa.array([], _DOCUMENT_TYPE)

    def add(
        self, doc_ids: pa.Array, token_ids: pa.ListArray
    ) -> Iterator[pa.RecordBatch]:
        lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            token_ids.flatten().to_numpy().astype(self._ids.dtype),
            lengths.cumsum(),
            self._end_id,
        )
        docs = to_struct_array(
            doc_id=doc_ids,
            start=self.n_tokens + lengths_to_offsets(lengths + 1)[:-1],
            n_tokens=lengths + 1,
        )
        self._ids, self._docs = np.concatenate([self._ids, ids]), pa.concat_arrays(
            [self._docs, docs]
        )
        self.n_docs += len(docs)
        self.n_tokens += len(ids)
        while len(self._ids) >= SEQUENCES_PER_BATCH * self._length:
            yield self._take(SEQUENCES_PER_BATCH)

    def finish(self) -> Iterator[pa.RecordBatch]:
        if len(self._ids):
            yield self._take(-(-len(self._ids) // self._length))

    def _take(self, batch_size: int) -> pa.RecordBatch:
        ids, self._ids = np.split(self._ids, [batch_size * self._length])
        padding = (0, batch_size * self._length - len(ids))
        flat_columns = np.pad(ids, padding, constant_values=self._end_id), np.pad(
            np.ones(len(ids), bool), padding
        )
        sequence_offsets = (self.n_sequences + np.arange(batch_size + 1)) * self._length
        doc_offsets = (
            self._docs.field("start").to_numpy().searchsorted(sequence_offsets)
        )
        docs_by_sequence, self._docs = (
            to_list_array(self._docs[: doc_offsets[-1]], doc_offsets),
            self._docs[doc_offsets[-1] :],
        )
        self.n_sequences += batch_size
        list_columns = [
            pa.FixedSizeListArray.from_arrays(values, self._length)
            for values in flat_columns
        ]
        return pa.record_batch([*list_columns, docs_by_sequence], schema=self.schema)


def _write_file(
    folder: str,
    shipped: Broadcast,
    end_id: int,
    length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's sorted documents into one file and yield its manifest row."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    name = make_attempt_file_name(".arrow")
    encoder = shipped.value
    packer = _SequencePacker(
        np.uint16 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else np.uint32,
        end_id,
        length,
    )
    encoded_chunks = (
        chunk
        for batch in chain([first_batch], batches)
        for chunk in _encode_batch(encoder, batch)
    )
    with create_file(folder, name) as file, pa.ipc.new_file(
        file, packer.schema
    ) as writer:
        for sequence_batch in chain(
            (batch for chunk in encoded_chunks for batch in packer.add(*chunk)),
            packer.finish(),
        ):
            writer.write_batch(sequence_batch)
    counts = {
        "n_docs": packer.n_docs,
        "n_tokens": packer.n_tokens,
        "n_sequences": packer.n_sequences,
    }
    yield pa.RecordBatch.from_pylist(
        [{"part": TaskContext.get().partitionId(), "file": name, **counts}]
    )


def _encode_batch(
    encoder: Encoder, batch: pa.RecordBatch
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    doc_ids = batch["doc_id"]
    for block in iter_text_blocks(batch["text"], encoder.block_bytes):
        for token_ids in encoder.encode_texts(block):
            yield doc_ids[: len(token_ids)], token_ids
            doc_ids = doc_ids[len(token_ids) :]


def _read_files(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        with SequenceFile(folder, manifest_row["file"]) as file:
            for docs, ids in file.documents():
                doc_ids, starts, lengths = docs.flatten()
                offsets = lengths_to_offsets(lengths.to_numpy())
                if packed:
                    token_ids = to_binary_array(
                        ids.astype("<u4", copy=False), 4 * offsets
                    )
                else:
                    token_ids = to_list_array(ids.view(np.int32), offsets)
                global_starts = manifest_row["first_token"] + starts.to_numpy()
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": global_starts,
                        "n_tokens": lengths,
                        "token_ids": token_ids,
                    }
                )


def _fetch_sequences(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read sequences at sorted locations, opening each file once and reading each of its batches at most once."""
    locations = (location for batch in batches for location in batch.to_pylist())
    for name, file_locations in groupby(locations, itemgetter("file")):
        with SequenceFile(folder, name) as file:
            for batch_index, batch_locations in groupby(
                file_locations,
                lambda location: location["in_file"] // SEQUENCES_PER_BATCH,
            ):
                global_indices, file_indices = np.array(
                    list(map(itemgetter("sequence", "in_file"), batch_locations))
                ).T
                selected_rows = file.batch(batch_index).take(
                    file_indices % SEQUENCES_PER_BATCH
                )
                yield pa.record_batch(
                    [
                        global_indices,
                        selected_rows["input_ids"],
                        selected_rows["attention_mask"],
                    ],
                    schema=_SEQUENCES_SCHEMA,
                )
