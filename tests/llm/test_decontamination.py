import hashlib
import re

from assayer.llm.decontamination import find_contamination
from assayer.llm.jobs import benchmark_overlap
from assayer.llm.phrase_index import PhraseIndex
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    lowercase_ascii,
    make_empty_docs,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows_equal, frame

ITEMS_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = [
    "doc_id",
    "n_words",
    "n_hit",
    "concat_ws(',', CAST(item_ids AS array<string>))",
    "contaminated",
]


def reference_overlap(
    doc_id: int | None, text: str | None, items: list[tuple]
) -> tuple:
    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(raw_text))

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + ngram_size]) in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    item_ids_csv = ",".join(map(str, sorted(matched_item_ids - {None})))
    return (
        doc_id,
        len(words),
        len(matched_positions),
        item_ids_csv,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def test_edge_cases_match_reference_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("assayer.llm.layout.MAX_BROADCAST_BYTES", -1)
    passage = generate_text(20, seed=1).split()
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[3:16])),
        (9, "a a"),
        (9, "a a"),
        (None, "ONE!"),
        (2, None),
    ]
    items += [(3, "?!"), (4, "東京 😀😀"), (5, "été"), (6, "nowhere to be found")]
    overlapping_texts = [
        " ".join(passage[:12]),
        ", ".join(passage).upper(),
        " ".join([*passage[:13], generate_text(247, seed=2)]),
        " ".join([*passage[:13], generate_text(248, seed=2)]),
        " ".join([*passage[:3], "a", *passage[4:13]]),
        " ".join(passage * 2),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(overlapping_texts, 100),
        (None, overlapping_texts[1]),
    ]
    index = PhraseIndex.build(
        make_edge_case_docs(
            spark, "doc", "row", "matches", "n_hit", "candidates", rows=rows
        )
    )
    result_df = find_contamination(index, frame(spark, items, ITEMS_SCHEMA))
    expected = [(*reference_overlap(*row, items), "mine", "mine") for row in rows]
    assert [row[4] for row in expected[-7:-1]] == [
        False,
        True,
        True,
        False,
        False,
        True,
    ]
    assert_rows_equal(
        result_df.selectExpr(*RESULT_COLUMNS, "doc", "candidates"), expected
    )


def test_proximity_search_respects_slop_and_word_order(spark, tmp_path):
    texts = [
        "so red fox runs",
        "red old fox runs",
        "red big old fox now runs",
        "red runs fox",
        "red red fox so runs",
    ]
    docs_df = frame(spark, enumerate(texts), DOCS_SCHEMA)
    PhraseIndex.build(docs_df, f"{tmp_path}/postings")
    index = PhraseIndex.open(docs_df, f"{tmp_path}/postings")
    assert index.postings.count() == 22
    matches_df = index.search(
        frame(
            spark,
            [("fox", ["red", "fox", "runs"])],
            "label string, words array<string>",
        ),
        slop=2,
    )
    assert_rows_equal(
        matches_df.filter("label = 'fox'").drop("label"),
        [(0, 1, 4), (1, 0, 4), (4, 0, 5), (4, 1, 5)],
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert_rows_equal(
        find_contamination(
            PhraseIndex.build(make_empty_docs(spark)),
            frame(spark, [(1, "a b")], ITEMS_SCHEMA),
        ),
        [],
    )
    result_df = find_contamination(
        PhraseIndex.build(frame(spark, [(1, "a b")], DOCS_SCHEMA)),
        frame(spark, [], ITEMS_SCHEMA),
    )
    assert_rows_equal(result_df.selectExpr(*RESULT_COLUMNS), [(1, 2, 0, "", False)])


def test_handles_skew_from_shared_instruction_and_repeated_word(spark, tmp_path):
    def hash_item_ids(item_ids) -> str:
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    instruction = generate_text(20, seed=3)
    items = [
        (item_id, f"{instruction} question {item_id}") for item_id in range(1000)
    ] + [(1000, "a " * 20)]
    docs = [
        (1, " ".join(f"{instruction} question {n}" for n in range(750, 1250))),
        (2, "a " * 500_000),
    ]
    frame(spark, items, ITEMS_SCHEMA).write.parquet(f"{tmp_path}/benchmark.parquet")
    frame(spark, docs, DOCS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (1, 11_000, 10_750, 1000, hash_item_ids(range(1000)), True),
        (2, 500_000, 500_000, 1, hash_item_ids([1000]), True),
    ]
    assert_rows_equal(benchmark_overlap(spark, str(tmp_path)), expected)
