from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.llm import jobs
from assayer.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_empty_docs,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows_equal, frame, read_rows, records


def encode_to_ids(codec: BytePairCodec, texts: list[str]) -> list[list[int]]:
    return pa.concat_arrays(list(codec.encode_texts(pa.array(texts)))).to_pylist()


def test_round_trip_job_matches_tiktoken(spark, data_root, library_ids):
    expected = []
    for doc in read_rows(data_root / "sf0.001", "documents"):
        token_ids = library_ids(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert_rows_equal(jobs.byte_pair_round_trip(spark, data_root / "sf0.001"), expected)


def test_round_trip_preserves_edge_case_rows(spark, codec, library_ids):
    rows = records(
        codec.decode(codec.encode(make_edge_case_docs(spark, "token_ids", "decoded")))
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    for row in rows:
        assert row["token_ids"] == library_ids(row["text"])
        assert (row["decoded"].decode(), row["odd.name"]) == (row["text"] or "", "mine")


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=30),
    st.lists(st.text("ab", max_size=30), min_size=1, max_size=20),
)
def test_merges_follow_rank_order_for_any_vocabulary(tokens, texts):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    reference = tiktoken.Encoding(
        "made up", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert encode_to_ids(BytePairCodec(ranks), texts) == list(
        map(reference.encode_ordinary, texts)
    )


def test_chunked_encoding_of_large_batch_matches_tiktoken(codec, library_ids):
    texts = [generate_text(100_000, seed) for seed in range(3)] + [""]
    assert encode_to_ids(codec, texts) == list(map(library_ids, texts))


def test_pretokenization_matches_tiktoken_for_every_character(codec, library_ids):
    # After a letter or digit, "'s" is one token. Otherwise, the apostrophe is grouped with the preceding character.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points[start : start + 500])
        for start in range(0, len(code_points), 500)
    ]
    assert [
        text[0]
        for text, ids in zip(texts, encode_to_ids(codec, texts))
        if ids != library_ids(text)
    ] == []


def test_invalid_token_ids_decode_to_null(spark, codec):
    token_id_lists = [None, [], [64, 65], [64, None], [-1], [10**6, 64], [127]]
    decoded_df = codec.decode(
        frame(spark, enumerate(token_id_lists), "n int, token_ids array<int>").coalesce(
            1
        )
    )
    assert_rows_equal(
        decoded_df.select("n", "decoded"),
        enumerate([None, b"", b"ab", None, None, None, b"\xc3"]),
    )


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, codec):
    assert_rows_equal(codec.round_trip(make_empty_docs(spark)), [])
    with pytest.raises(ValueError):
        BytePairCodec({b"a": 0})
