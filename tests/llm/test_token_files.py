import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assayer.llm import jobs
from assayer.llm.storage import resolve_vocabulary_path
from assayer.llm.token_files import (
    SEQUENCES_PER_BATCH,
    LibraryTokenizer,
    SequenceFile,
    TokenStore,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    make_empty_docs,
    make_edge_case_docs,
    generate_text,
)
from tests.support import (
    assert_rows_equal,
    frame,
    nulls_first,
    read_rows,
    records,
    session_settings,
)

THREE_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def by_word():
    return LibraryTokenizer(
        resolve_vocabulary_path(jobs.WORD_VOCABULARY_FILE), by_word=True
    )


@pytest.fixture(scope="module")
def whole_text_ids():
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(jobs.WORD_VOCABULARY_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_job_matches_reference_tokenizer(spark, data_root, whole_text_ids):
    expected, start = [], 0
    for doc in sorted(
        read_rows(data_root / "sf0.001", "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*whole_text_ids(doc["text"]), 1], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(
        jobs.store_token_sequences(spark, data_root / "sf0.001"), expected
    )


def test_edge_cases_round_trip_across_files_by_document_and_sequence(
    spark, tmp_path, by_word, whole_text_ids
):
    with session_settings(spark, THREE_PARTITIONS_CONF):
        store = TokenStore.write(
            make_edge_case_docs(spark, "tiebreak", "start"),
            str(tmp_path),
            by_word,
            1,
            sequence_length=7,
        )
    docs = records(store.documents().orderBy("start"))
    actual = [nulls_first((doc["doc_id"], doc["token_ids"])) for doc in docs]
    assert sorted(actual) == sorted(
        nulls_first((doc_id, [*whole_text_ids(text), 1]))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert [doc_id for doc_id, _ in actual] == sorted(doc_id for doc_id, _ in actual)
    assert [doc["start"] for doc in docs] == [
        0,
        *accumulate(doc["n_tokens"] for doc in docs[:-1]),
    ]

    manifest = records(store.manifest().orderBy("part"))
    unmasked_ids = []
    assert len(manifest) == 3
    for entry in manifest:
        with SequenceFile(f"{tmp_path}/sequences", entry["file"]) as file:
            for ids, mask in (file[i] for i in range(entry["n_sequences"])):
                assert (
                    ids.shape == (7,)
                    and ids.dtype == np.uint16
                    and not ids.flags.owndata
                )
                unmasked_ids += ids[mask.to_pylist()].tolist()
            with pytest.raises(IndexError):
                file[entry["n_sequences"]]
    assert unmasked_ids == [token for doc in docs for token in doc["token_ids"]]


def test_sequence_lookup_ignores_orphaned_file_from_failed_attempt(
    spark, tmp_path, by_word, monkeypatch
):
    monkeypatch.setattr("assayer.llm.token_files._STRETCH_BITS", 7)
    with session_settings(spark, THREE_PARTITIONS_CONF):
        docs = frame(
            spark, [(n, generate_text(300, seed=n)) for n in range(6)], DOCS_SCHEMA
        )
        store = TokenStore.write(docs, str(tmp_path), by_word, 1, sequence_length=5)
    (tmp_path / "sequences" / "part-000001-lost.arrow").write_bytes(b"ARROW1")

    stored = []
    for entry in records(store.manifest().orderBy("part")):
        with SequenceFile(f"{tmp_path}/sequences", entry["file"]) as file:
            stored += [(ids.tolist(), mask.to_pylist()) for ids, mask in file]
    assert len(stored) > 3 * SEQUENCES_PER_BATCH
    indices = [i for i, (_, mask) in enumerate(stored) if i % 3 == 0 or not all(mask)]
    requested_df = frame(
        spark, [[i] for i in [*indices, 0, None, -1, len(stored)]], "sequence int"
    )
    fetched = records(store.sequences(requested_df))
    assert sorted(tuple(row.values()) for row in fetched) == [
        (i, *stored[i]) for i in indices
    ]


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \n\x1c\xa0'śΣe1."), min_size=1))
def test_per_word_encoding_matches_whole_text_encoding(by_word, whole_text_ids, texts):
    [encoded] = by_word.encode_texts(pa.array(texts))
    assert encoded.to_pylist() == list(map(whole_text_ids, texts))


def test_supports_whitespace_preserving_tokenizer_and_ids_over_16_bits(
    spark, tmp_path, library_ids
):
    tokenizer = LibraryTokenizer(resolve_vocabulary_path("byte_bpe_50k.json"))
    store = TokenStore.write(
        frame(spark, [(1, "two  words")], DOCS_SCHEMA),
        str(tmp_path),
        tokenizer,
        end_id=70_000,
    )
    assert store.documents().first()["token_ids"] == [
        *library_ids("two  words"),
        70_000,
    ]


def test_empty_input(spark, tmp_path, codec):
    store = TokenStore.write(make_empty_docs(spark), str(tmp_path), codec, 1)
    assert_rows_equal(store.documents(), [])
    assert_rows_equal(store.sequences(spark.range(3).toDF("sequence")), [])
