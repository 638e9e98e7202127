"""Text scoring with a context-mixing language model trained on the corpus, plus a unigram baseline.

Every byte of every training text is counted. Identical events (see ``context_mixing``) are aggregated within each task
and then across the cluster, so all later work runs once per distinct event, weighted by its count:

1. The bytes following each context are counted in a Spark table, which grows with the corpus.
2. The events are hash-partitioned into streams. A mixer is trained online on each stream, and the mixers are averaged.
3. The counts and the mixer score the texts. Both are frozen by then, so a text's score does not depend on which texts
   were scored before it: it is a sum over the text's prefix events and the suffix events of its words.

The contexts and the baseline's vocabulary are both unbounded, so only the most frequent entries of each are broadcast
and the rest are joined.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from assayer.llm.batches import (
    GOLDEN_RATIO_64,
    MEGABYTE,
    to_list_array,
    to_struct_array,
    map_texts,
    hash_uint64,
    sum_lists,
    iter_text_blocks,
    words_of,
)
from assayer.llm.columns import text_or_empty
from assayer.llm.context_mixing import (
    ContextCounts,
    Mixer,
    compute_context_cells,
    get_distinct_contexts,
    init_parameters,
    build_prefix_events,
    extract_suffix_events,
    extract_prefix_windows,
)
from assayer.llm.memory import release_freed_memory
from assayer.llm.storage import broadcast_with_code
from assayer.plans.joins import salted_join
from assayer.plans.lineage import materialize, materialize_in_scope
from assayer.plans.sizing import get_shuffle_task_count
from assayer.sources.files import new_scratch_path, scratch_scope

SCORE_COLUMNS = (
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
    "bits_per_byte",
)

# Words never contain whitespace, so a newline can serve as the end-of-text token in the vocabulary.
_END_TOKEN = "\n"
# Likewise, a prefix is encoded as this marker plus its window's digits, so one join handles both prefixes and words.
_PREFIX_MARKER = " "
_MAX_BROADCAST_WORD_LENGTH = 32
_BYTES_PER_CELL = 16
_EVENTS_PER_STREAM = 100_000
_PIECE_BYTES_PER_STREAM = 500_000
_CELLS_PER_PAGE = 200_000
_MAX_BUFFERED_KEYS = 2_000_000
_EVENT_CACHE_BITS = 22
_EVENT_LISTS_SCHEMA = (
    "stream bigint, window array<bigint>, earlier array<bigint>, count array<bigint>"
)
_SCORED_PIECES_SCHEMA = "word string, count bigint, bits double"
_CELL_LISTS_SCHEMA = "cells array<bigint>, counts array<bigint>"

KeyCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CorpusModel:
    """A context-mixing model and the word counts of the same training texts.

    ``cells`` holds the ``count`` of each ``cell`` (a context and its next byte) and its context's total, ``seen``.
    ``table`` is a broadcast copy of the contexts seen at least ``least_broadcast`` times.
    """

    cells: DataFrame
    table: Broadcast
    least_broadcast: int
    parameters: np.ndarray
    vocabulary: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, table_bits: int = 23) -> Self:
        """Train on the ``text`` of all rows, including duplicates. Null is treated as empty text.

        Each context has its own counts. The most frequent are broadcast in ``4 * 2 ** table_bits`` bytes, and a Python
        worker uses up to twice that in addition; ``table_bits`` affects performance but not the result. If the input
        is empty, every byte costs eight bits.
        """
        if not 15 <= table_bits <= 28:
            raise ValueError("table_bits must be from 15 to 28")
        texts_df = docs.select(text_or_empty().alias("text"))
        # Word counts are already aggregated per task, so Spark can skip partial aggregation before the shuffle.
        word_counts_df = _by_word(
            texts_df.mapInArrow(_count_words, "word string, count bigint")
        )
        vocabulary = materialize(
            word_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        spark = docs.sparkSession
        cells_path = new_scratch_path(spark)
        with scratch_scope(spark):
            events = materialize(_count_events(texts_df, vocabulary))
            cells = _count_cells(events)
            cells.write.parquet(cells_path)
            cells = spark.read.schema(cells.schema).parquet(cells_path)
            min_count = _find_count_threshold(
                cells, "seen", (4 << table_bits) // _BYTES_PER_CELL
            )
            frequent_cells = (
                cells.filter(F.col("seen") >= min_count)
                .select("cell", "count")
                .toArrow()
            )
            table = ContextCounts.of(
                frequent_cells["cell"].to_numpy(), frequent_cells["count"].to_numpy()
            )
            initial_model = cls(
                cells,
                broadcast_with_code(spark, table),
                min_count,
                init_parameters(),
                vocabulary,
            )
            return replace(initial_model, parameters=initial_model._train_mixer(events))

    def score(self, docs: DataFrame, broadcast_words: int = 1 << 18) -> DataFrame:
        """Replace each row's ``text`` with its scores. Tokens are the ASCII-lowercased words plus one end token.

        - ``score``: the text's log10 probability; ``bits_per_byte``: the same value as a code length per byte.
        - ``base_score``: the unigram log10 probability, with add-0.5 smoothing over known tokens and the unknown token.
        - ``n_tokens``: the token count, of which ``n_known`` occurred among the ``train_tokens``.

        A null or empty text consists of just the end token. Rows are scored independently and without truncation, so
        duplicates and nulls in other columns are allowed, and empty input gives empty output. Input columns with the
        same name as an output column are overwritten. At most ``broadcast_words`` word counts are broadcast; this
        affects performance but not the result.
        """
        is_end = F.col("word") == _END_TOKEN
        totals = self.vocabulary.agg(
            F.sum("count"), F.count("*"), F.sum(F.when(is_end, F.col("count")))
        ).first()
        train_tokens, vocab_size, end_count = (total or 0 for total in totals)
        frequent_words = docs.sparkSession.sparkContext.broadcast(
            self._frequent_words(broadcast_words)
        )
        partial_scores = map_texts(
            partial(_measure, self.table, self.parameters, frequent_words),
            "opening_bits double, n_bytes bigint, rare_openings array<string>, n_words bigint, n_frequent bigint, "
            "frequent_gain double, tail_bits double, rare array<string>",
            4 * MEGABYTE,
        )
        passthrough_names = docs.drop("text", *SCORE_COLUMNS).columns
        aliased_cols = [
            F.col(f"`{name.replace('`', '``')}`").alias(f"other_{i}")
            for i, name in enumerate(passthrough_names)
        ]
        partial_df = docs.select(*aliased_cols, F.inline(F.array(partial_scores)))
        partial_df = materialize(
            partial_df.withColumn("row", F.monotonically_increasing_id())
        )

        rare_pieces_df = partial_df.select(
            "row", F.explode(F.concat("rare", "rare_openings")).alias("word")
        )
        piece_scores_df = materialize_in_scope(
            docs.sparkSession, lambda: self._code_pieces(rare_pieces_df.select("word"))
        )
        # Every token starts at the unknown-token probability; a count of c multiplies that by 2c + 1.
        rare_scores_df = (
            salted_join(rare_pieces_df, piece_scores_df, ["word"])
            .groupBy("row")
            .agg(
                F.count("count").alias("n_rare"),
                F.sum(F.log10(2 * F.col("count") + 1)).alias("rare_gain"),
                F.sum("bits").alias("rare_bits"),
            )
        )
        bits = (
            F.col("opening_bits")
            + F.col("tail_bits")
            + F.coalesce("rare_bits", F.lit(0))
        )
        n_tokens = F.col("n_words") + 1
        gain = (
            F.col("frequent_gain")
            + F.coalesce("rare_gain", F.lit(0))
            + math.log10(2 * end_count + 1)
        )
        scores = (
            n_tokens,
            F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(end_count > 0),
            F.lit(train_tokens).cast("bigint"),
            gain - n_tokens * math.log10(2 * train_tokens + vocab_size + 1),
            -bits * math.log10(2),
            bits / F.col("n_bytes"),
        )
        aliases = partial_df.columns[: len(passthrough_names)]
        return (
            partial_df.join(rare_scores_df, "row", "left")
            .select(*aliases, *scores)
            .toDF(*passthrough_names, *SCORE_COLUMNS)
        )

    def _frequent_words(self, most: int) -> pa.Table:
        """Return up to ``most`` frequent short words, each with its count and the code length of its suffix."""
        # A suffix's contexts are at least as frequent as its word, so they are all in the broadcast table.
        is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
        candidates_df = self.vocabulary.filter(
            is_short & (F.col("count") >= self.least_broadcast)
        )
        frequent_df = candidates_df.filter(
            F.col("count") >= _find_count_threshold(candidates_df, "count", most)
        )
        table, parameters = self.table, self.parameters

        def add_code_lengths(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _with_code_lengths(
                    pa.table(batch), Mixer(table.value, parameters)
                ).to_batches()

        scored_words = frequent_df.mapInArrow(
            add_code_lengths, _SCORED_PIECES_SCHEMA
        ).toArrow()
        return scored_words.cast(
            pa.schema({"word": "string", "count": "int64", "bits": "double"})
        ).combine_chunks()

    def _code_pieces(self, pieces: DataFrame) -> DataFrame:
        """Return each distinct piece (a word or encoded prefix) with its code length and, if known, its count."""
        distinct_df = materialize(
            _by_word(pieces).distinct().join(self.vocabulary, "word", "left")
        )
        num_streams = (
            distinct_df.agg(F.sum(F.octet_length("word"))).first()[0] or 0
        ) // _PIECE_BYTES_PER_STREAM + 1
        partitioned_df = distinct_df.withColumn(
            "stream", F.pmod(F.xxhash64("word"), F.lit(num_streams))
        )
        return self._map_streams(
            partitioned_df,
            num_streams,
            lambda stream: _extract_piece_events(stream)[0],
            _with_code_lengths,
            _SCORED_PIECES_SCHEMA,
        )

    def _train_mixer(self, events: DataFrame) -> np.ndarray:
        """Train one mixer per stream and average the parameters, weighted by how often each stream used them."""
        num_streams = events.count() // _EVENTS_PER_STREAM + 1
        partitioned_df = events.mapInArrow(
            partial(_partition_events, _read_event_counts, num_streams),
            _EVENT_LISTS_SCHEMA,
        )
        averaged = (
            self._map_streams(
                partitioned_df,
                num_streams,
                _unpack_events,
                _learn,
                "place bigint, value float, use double",
            )
            .groupBy("place")
            .agg((F.sum(F.col("value") * F.col("use")) / F.sum("use")).alias("value"))
            .toArrow()
        )
        parameters = init_parameters()
        parameters[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
        return parameters

    def _map_streams(
        self,
        rows: DataFrame,
        streams: int,
        extract_events: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, Mixer], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to the rows of each ``stream``, passing a mixer that has every context of their events.

        Each stream requests each non-broadcast context once. Requests are cogrouped with the stored cells by page (a
        hash partition of contexts). The page count scales with both, so stream and page sizes do not grow with the
        corpus.
        """
        table, parameters = self.table, self.parameters
        rare_cells_df = self.cells.filter(F.col("seen") < self.least_broadcast).select(
            "cell", "count"
        )
        num_pages = max(streams, rare_cells_df.count() // _CELLS_PER_PAGE)

        def request_missing_contexts(stream: pa.Table) -> pa.Table:
            contexts = table.value.lacking(extract_events(stream))
            requests = _collect_lists_by_key(
                "page", _assign_pages(contexts, num_pages), contexts=contexts
            )
            return requests.append_column(
                "stream", pa.repeat(stream["stream"][0], len(requests))
            )

        def process_stream(stream: pa.Table, responses: pa.Table) -> pa.Table:
            return func(
                stream,
                Mixer(
                    table.value,
                    parameters.copy(),
                    ContextCounts.of(*_unpack_cell_counts(responses)),
                ),
            )

        grouped_by_stream = _group_round_robin(rows, "stream")
        requests_df = grouped_by_stream.applyInArrow(
            request_missing_contexts, "page bigint, contexts array<bigint>, stream int"
        )
        pages_df = rare_cells_df.mapInArrow(
            partial(_partition_cells, _read_cell_counts, num_pages),
            f"page bigint, {_CELL_LISTS_SCHEMA}",
        )
        cogrouped = _group_round_robin(requests_df, "page").cogroup(
            _group_round_robin(pages_df, "page")
        )
        responses_df = cogrouped.applyInArrow(
            _look_up_contexts, f"stream int, {_CELL_LISTS_SCHEMA}"
        )
        return grouped_by_stream.cogroup(
            _group_round_robin(responses_df, "stream")
        ).applyInArrow(process_stream, schema)


def _find_count_threshold(rows: DataFrame, count: str, most: int) -> int:
    """Return the smallest power of two such that at most ``most`` rows have a ``count`` value at or above it."""
    for bit_length, num_rows in sorted(
        rows.groupBy(F.length(F.bin(count))).count().collect(), reverse=True
    ):
        most -= num_rows
        if most < 0:
            return 1 << bit_length
    return 1


def _group_round_robin(rows: DataFrame, key: str) -> GroupedData:
    """Group by ``key``, assigning groups to partitions round-robin.

    Streams and pages are uniform in size, so this balances tasks better than hash partitioning.
    """
    keyed_df = rows.withColumn(key, F.col(key).cast("int"))
    return keyed_df.repartitionById(
        get_shuffle_task_count(rows.sparkSession), key
    ).groupBy(key)


def _by_word(rows: DataFrame) -> DataFrame:
    """Repartition by word with an explicit partition count.

    Words are small but expensive to process, so Spark must not coalesce their partitions by size.
    """
    return rows.repartition(get_shuffle_task_count(rows.sparkSession), "word")


def _count_events(texts_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the distinct events: prefix events from the texts, and suffix events from their word counts."""
    word_bytes = vocabulary.agg(F.sum(F.octet_length("word"))).first()[0] or 0
    num_streams = max(
        word_bytes // _EVENTS_PER_STREAM, get_shuffle_task_count(texts_df.sparkSession)
    )
    prefix_events_df = texts_df.mapInArrow(
        partial(_partition_events, _count_prefix_events, num_streams),
        _EVENT_LISTS_SCHEMA,
    )
    suffix_events_df = vocabulary.mapInArrow(
        partial(_partition_events, _count_suffix_events, num_streams),
        _EVENT_LISTS_SCHEMA,
    )
    grouped_by_stream = _group_round_robin(
        prefix_events_df.union(suffix_events_df), "stream"
    )
    return grouped_by_stream.applyInArrow(
        _aggregate_stream, "window bigint, earlier bigint, count bigint"
    )


def _count_cells(events: DataFrame) -> DataFrame:
    """Count the bytes following each context, aggregating each page on the executors."""
    num_pages = events.count() // _EVENTS_PER_STREAM + 1
    partitioned_df = events.mapInArrow(
        partial(_partition_cells, _events_to_cell_counts, num_pages),
        f"page bigint, {_CELL_LISTS_SCHEMA}",
    )
    return _group_round_robin(partitioned_df, "page").applyInArrow(
        _aggregate_page, "cell bigint, count bigint, seen bigint"
    )


def _count_prefix_events(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
    blocks = (
        block
        for batch in batches
        for block in iter_text_blocks(batch["text"], MEGABYTE)
    )
    for windows, counts in _accumulate_counts(
        np.unique(extract_prefix_windows(block)[0], return_counts=True)
        for block in blocks
    ):
        yield build_prefix_events(windows), counts


def _count_suffix_events(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
    for batch in batches:
        remaining = batch["count"].to_numpy()
        for words in iter_text_blocks(batch["word"], MEGABYTE):
            counts, remaining = np.split(remaining, [len(words)])
            events, offsets = extract_suffix_events(words)
            yield events, np.repeat(counts, np.diff(offsets))


def _read_event_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
    return (
        (_unpack_events(batch), _flatten_column(batch, "count")) for batch in batches
    )


def _partition_events(
    tally: Callable[[Iterator[pa.RecordBatch]], Iterator[KeyCounts]],
    streams: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert rows to event counts, collected into lists by stream."""
    for events, counts in _accumulate_counts(
        tally(batches), _merge_event_counts, _MAX_BUFFERED_KEYS // 4
    ):
        stream_ids = (hash_uint64(_hash_events(events)) >> np.uint64(24)).view(
            np.int64
        ) % streams
        windows, earlier = events.view(np.int64).T
        yield from _collect_lists_by_key(
            "stream", stream_ids, window=windows, earlier=earlier, count=counts
        ).to_batches()
    release_freed_memory()


def _aggregate_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    events, counts = _merge_event_counts(
        list(_accumulate_counts(_read_event_counts(batches), _merge_event_counts))
    )
    windows, earlier = events.view(np.int64).T
    yield pa.record_batch({"window": windows, "earlier": earlier, "count": counts})


def _merge_event_counts(tallies: list[KeyCounts]) -> KeyCounts:
    """Merge partial counts into one total per distinct event."""
    events, counts = map(np.concatenate, zip(*tallies))
    order = _hash_events(events).argsort()
    events, is_first = events.take(order, axis=0), np.ones(len(events), bool)
    is_first[1:] = (events[1:, 0] != events[:-1, 0]) | (events[1:, 1] != events[:-1, 1])
    group_starts = np.flatnonzero(is_first)
    return events.take(group_starts, axis=0), np.add.reduceat(
        counts[order], group_starts
    )


def _flatten_column(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Return the values of an integer or list column as a flat array."""
    return (
        rows[name]
        if pa.types.is_integer(rows[name].type)
        else pc.list_flatten(rows[name])
    ).to_numpy()


def _unpack_events(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [_flatten_column(rows, "window"), _flatten_column(rows, "earlier")]
    ).view(np.uint64)


def _hash_events(events: np.ndarray) -> np.ndarray:
    return hash_uint64(events[:, 0] ^ events[:, 1])


def _learn(stream: pa.Table, mixer: Mixer) -> pa.Table:
    events = _unpack_events(stream)
    order = _hash_events(events).argsort()
    usage = mixer.learn(
        events.take(order, axis=0), _flatten_column(stream, "count")[order]
    )
    used_indices = np.flatnonzero(usage)
    return pa.table(
        {
            "place": used_indices,
            "value": mixer.parameters[used_indices],
            "use": usage[used_indices],
        }
    )


def _extract_piece_events(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the events of encoded prefixes and word suffixes, and the source row index of each event."""
    strings = pieces["word"].combine_chunks().cast(pa.string())
    is_prefix = pc.starts_with(strings, _PREFIX_MARKER).to_numpy(zero_copy_only=False)
    windows = (
        pc.ascii_ltrim(strings.filter(is_prefix), _PREFIX_MARKER)
        .cast(pa.uint64())
        .to_numpy()
    )
    suffix_events, offsets = extract_suffix_events(pc.if_else(is_prefix, "", strings))
    row_indices = np.concatenate(
        [
            np.flatnonzero(is_prefix),
            np.repeat(np.arange(len(strings)), np.diff(offsets)),
        ]
    )
    return np.concatenate([build_prefix_events(windows), suffix_events]), row_indices


def _with_code_lengths(pieces: pa.Table, mixer: Mixer) -> pa.Table:
    events, row_indices = _extract_piece_events(pieces)
    bits = np.bincount(row_indices, mixer.code_lengths(events), len(pieces))
    return pieces.select(["word", "count"]).append_column(
        "bits", pa.array(bits, pa.float64())
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(batch)]})
        for block in iter_text_blocks(batch["text"], 16 * MEGABYTE):
            words = words_of(pc.ascii_lower(block))
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.record_batch({"word": words.distinct, "count": counts}).filter(
                counts > 0
            )


def _events_to_cell_counts(events: pa.RecordBatch) -> KeyCounts:
    cells = compute_context_cells(_unpack_events(events))
    return _merge_counts(
        [(cells.ravel(), np.tile(events["count"].to_numpy(), len(cells)))], "quicksort"
    )


def _read_cell_counts(cells: pa.RecordBatch) -> KeyCounts:
    return cells["cell"].to_numpy(), cells["count"].to_numpy()


def _unpack_cell_counts(bundles: pa.Table) -> KeyCounts:
    return _flatten_column(bundles, "cells"), _flatten_column(bundles, "counts")


def _partition_cells(
    tally: Callable[[pa.RecordBatch], KeyCounts],
    pages: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert rows to cell counts, collected into lists by page."""
    for cells, counts in _accumulate_counts(map(tally, batches)):
        yield from _collect_lists_by_key(
            "page", _assign_pages(cells, pages), cells=cells, counts=counts
        ).to_batches()
    release_freed_memory()


def _assign_pages(cells: np.ndarray, pages: int) -> np.ndarray:
    """Return each cell's page ID. All cells of a context hash to the same page."""
    return (hash_uint64((cells >> 8).view(np.uint64)) >> np.uint64(24)).view(
        np.int64
    ) % pages


def _collect_lists_by_key(
    key: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per key with its values as lists, which is far cheaper to shuffle than one row per value."""
    order = keys.astype(np.min_scalar_type(keys.max(initial=0))).argsort(kind="stable")
    keys = keys[order]
    offsets = np.append(np.flatnonzero(np.diff(keys, prepend=-1)), len(keys))
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.table({key: keys[offsets[:-1]], **list_columns})


def _aggregate_page(bundles: pa.Table) -> pa.Table:
    cells, counts = _merge_counts([_unpack_cell_counts(bundles)])
    offsets = np.append(cells.searchsorted(get_distinct_contexts(cells)), len(cells))
    return pa.table(
        {
            "cell": cells,
            "count": counts,
            "seen": np.repeat(sum_lists(counts, offsets), np.diff(offsets)),
        }
    )


def _look_up_contexts(requests: pa.Table, page: pa.Table) -> pa.Table:
    """Return this page's cells for the requested contexts, grouped by requesting stream."""
    contexts = requests["contexts"].combine_chunks()
    cells, counts, sizes = ContextCounts.of(*_unpack_cell_counts(page)).following(
        contexts.flatten().to_numpy()
    )
    stream_ids = np.repeat(
        requests["stream"].to_numpy(), contexts.value_lengths().to_numpy()
    )
    return _collect_lists_by_key(
        "stream", np.repeat(stream_ids, sizes), cells=cells, counts=counts
    )


def _merge_counts(tallies: list[KeyCounts], sort: str = "stable") -> KeyCounts:
    """Merge partial counts into one total per key, sorted by key. The stable sort is fast on presorted inputs."""
    keys, counts = map(np.concatenate, zip(*tallies))
    order = keys.argsort(kind=sort)
    keys, counts = keys[order], counts[order]
    group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[group_starts], np.add.reduceat(counts, group_starts)


def _accumulate_counts(
    tallies: Iterable[KeyCounts],
    merge: Callable[[list[KeyCounts]], KeyCounts] = _merge_counts,
    most: int = _MAX_BUFFERED_KEYS,
) -> Iterator[KeyCounts]:
    """Buffer and merge partial counts, flushing whenever the buffer holds too many distinct keys."""
    buffer: list[KeyCounts] = []
    for partial_counts in tallies:
        buffer.append(partial_counts)
        if sum(len(keys) for keys, _ in buffer) > most:
            buffer = [merge(buffer)]
            if len(buffer[0][0]) > 0.7 * most:
                yield buffer.pop()
    if buffer:
        yield merge(buffer)


def _measure(
    table: Broadcast,
    parameters: np.ndarray,
    frequent: Broadcast,
    blocks: Iterator[pa.Array],
) -> Iterator[pa.Array]:
    scorer = _CachingPrefixScorer(Mixer(table.value, parameters))
    for block in blocks:
        prefix_scores = pa.concat_arrays(
            [scorer.measure(chunk) for chunk in iter_text_blocks(block, MEGABYTE)]
        )
        fields = {
            field.name: prefix_scores.field(field.name) for field in prefix_scores.type
        }
        yield to_struct_array(**fields, **_look_up_words(block, frequent.value))


class _CachingPrefixScorer:
    """Scores prefixes and caches the code lengths of recent ones, since most recur frequently."""

    def __init__(self, mixer: Mixer) -> None:
        self._mixer = mixer
        # All ones marks an empty slot; a window has only five bytes, so it can never equal this sentinel.
        self._windows = np.full(1 << _EVENT_CACHE_BITS, np.iinfo(np.uint64).max)
        self._lengths = np.zeros(len(self._windows), np.float32)

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's bits for prefixes whose contexts are all broadcast, byte count, and remaining prefixes."""
        windows, offsets, n_bytes = extract_prefix_windows(texts)
        slots = self._places(windows)
        lengths = self._lengths.take(slots)
        cache_misses = np.flatnonzero(self._windows.take(slots) != windows)
        new_windows, inverse = np.unique(windows[cache_misses], return_inverse=True)
        events = build_prefix_events(new_windows)
        new_lengths = np.full(len(new_windows), np.nan, np.float32)
        new_slots = self._places(new_windows)
        # Checking the four-byte context is enough: the others are suffixes of it, so they are at least as frequent.
        is_broadcast = self._mixer.table.holds(compute_context_cells(events)[4])
        new_lengths[is_broadcast] = self._mixer.code_lengths(events[is_broadcast])
        lengths[cache_misses] = new_lengths[inverse]
        self._windows[new_slots], self._lengths[new_slots] = new_windows, new_lengths

        rare_indices = np.flatnonzero(np.isnan(lengths))
        lengths[rare_indices] = 0
        encoded_prefixes = pc.binary_join_element_wise(
            _PREFIX_MARKER, pa.array(windows[rare_indices]).cast(pa.string()), ""
        )
        return to_struct_array(
            opening_bits=sum_lists(lengths, offsets, np.float64),
            n_bytes=n_bytes,
            rare_openings=to_list_array(
                encoded_prefixes, rare_indices.searchsorted(offsets)
            ),
        )

    @staticmethod
    def _places(windows: np.ndarray) -> np.ndarray:
        return (windows * GOLDEN_RATIO_64 >> np.uint64(64 - _EVENT_CACHE_BITS)).view(
            np.int64
        )


def _look_up_words(
    texts: pa.Array, frequent: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """Return the frequent words' contribution to each text's baseline score and code length, and its remaining words."""
    words = words_of(pc.ascii_lower(texts))
    indices = pc.index_in(words.distinct, value_set=frequent["word"])
    counts, bits = (
        frequent[name].take(indices).fill_null(0).to_numpy()
        for name in ("count", "bits")
    )
    rare_indices = np.flatnonzero((counts == 0).take(words.codes))
    rare_offsets = rare_indices.searchsorted(words.bounds)
    n_words = np.diff(words.bounds)
    return {
        "n_words": n_words,
        "n_frequent": n_words - np.diff(rare_offsets),
        "frequent_gain": sum_lists(
            np.log10(2 * counts + 1).take(words.codes), words.bounds
        ),
        "tail_bits": sum_lists(bits.take(words.codes), words.bounds),
        "rare": to_list_array(
            words.distinct.take(words.codes[rare_indices]), rare_offsets
        ),
    }
