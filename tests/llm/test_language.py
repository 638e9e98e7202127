import zlib
from dataclasses import replace

import numpy as np
import pytest

from assayer.llm import jobs
from assayer.llm.language import LanguageModel
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    make_empty_docs,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows_equal, frame, read_rows, records

# Synthetic languages.
SYLLABLES = {
    "aa": "ba de fi go hu",
    "bb": "sch tz ung ei ck",
    "cc": "ña ció qué ll rr",
    "dd": "ky wo xi zu vy",
}
LABELLED_ROWS = [
    (0, generate_text(30, seed, SYLLABLES[lang], glue=""), lang)
    for lang in SYLLABLES
    for seed in range(25)
]
LABELLED_ROWS += [
    (None, generate_text(30, seed, SYLLABLES["aa"]), "aa") for seed in range(400)
]
LABELLED_ROWS += [(1, None, "ee"), (2, "123", "ee"), (3, "unlabelled", None)]


def fit_model(spark, rows) -> LanguageModel:
    return LanguageModel.fit(
        frame(spark, rows, f"{DOCS_SCHEMA}, lang string"), max_examples=80
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, LABELLED_ROWS)


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, data_root):
    langs = {
        doc["doc_id"]: doc["lang"]
        for doc in read_rows(data_root / "sf0.01", "documents")
    }
    rows = records(jobs.predicted_languages(spark, data_root / "sf0.01"))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 3 == 1 for n in langs
    }
    held_out = [row for row in rows if row["held_out"]]
    accuracy = np.mean([row["lang_pred"] == langs[row["doc_id"]] for row in held_out])
    assert accuracy > 0.98 and np.mean(
        [row["score"] for row in held_out]
    ) == pytest.approx(accuracy, abs=0.02)
    assert np.mean([row["rejected"] for row in rows]) < 0.01


def test_learns_rare_languages_and_rejects_unknown_script(spark, model):
    texts = [
        generate_text(20, 999, syllables, glue="") for syllables in SYLLABLES.values()
    ] + ["съешь ещё этих мягких булок"]
    rows = records(
        model.identify(frame(spark, enumerate(texts), DOCS_SCHEMA).coalesce(1))
    )
    assert (
        [row["lang_pred"] for row in rows[:4]]
        == list(model.languages)
        == list(SYLLABLES)
    )
    assert [row["rejected"] for row in rows] == [False] * 4 + [True]


@pytest.mark.parametrize("known", [("bb",), ("bb", "cc")])
def test_one_or_two_language_model_rejects_other_languages(spark, known):
    texts = [
        generate_text(40, seed, syllables, glue="")
        for syllables in SYLLABLES.values()
        for seed in range(900, 910)
    ]
    subset_model = fit_model(spark, [row for row in LABELLED_ROWS if row[2] in known])
    accepted_df = (
        subset_model.identify(frame(spark, enumerate(texts), DOCS_SCHEMA))
        .filter("NOT rejected")
        .select("doc_id", "lang_pred")
    )
    assert_rows_equal(
        accepted_df,
        [(n, lang) for n in range(40) if (lang := list(SYLLABLES)[n // 10]) in known],
    )


def test_scores_match_reference_and_ties_resolve_to_first_language(spark, model):
    def reference_probabilities(text: str) -> np.ndarray:
        words = [
            f"<{word.lower()}>".encode()
            for word in text.split()
            if any(map(str.isalpha, word))
        ]
        ngrams = [
            word[start : start + size]
            for word in words
            for size in (2, 3, 4)
            for start in range(len(word) - size + 1)
        ]
        ngram_keys = (
            int.from_bytes(ngram, "little") + (len(ngram) << 32) for ngram in ngrams
        )
        exp_logits = np.exp(
            model.logits[
                [key * 0x9E3779B97F4A7C15 % 2**64 >> 47 for key in ngram_keys]
            ].mean(axis=0)
        )
        return exp_logits / exp_logits.sum()

    texts = [
        f"{generate_text(n, n, SYLLABLES['bb'])} 12 Ña {generate_text(9, n, SYLLABLES['dd'])}"
        for n in range(1, 15)
    ]
    docs = frame(spark, enumerate(texts), DOCS_SCHEMA)
    for row in records(model.identify(docs)):
        expected = reference_probabilities(row["text"])
        assert (
            row["lang_pred"] == model.languages[expected.argmax()]
            and abs(row["score"] - expected.max()) < 1e-5
        )
    uniform_model = replace(model, logits=np.zeros_like(model.logits))
    assert_rows_equal(
        uniform_model.identify(docs).select("lang_pred", "score").distinct(),
        [("aa", 0.25)],
    )


def test_fit_is_invariant_to_row_order_and_duplicates(spark, model):
    assert np.array_equal(
        fit_model(spark, LABELLED_ROWS[::-1] + LABELLED_ROWS[:50]).logits, model.logits
    )


def test_edge_case_rows_are_undetermined_only_without_letters(spark, model):
    predictions_df = model.identify(make_edge_case_docs(spark, "score", "lang_pred"))
    actual_df = predictions_df.selectExpr(
        "doc_id", "lang_pred = 'und'", "score = 0 AND rejected", "score BETWEEN 0 AND 1"
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, *[not any(map(str.isalpha, text or ""))] * 2, True)
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_empty_training_set_and_empty_input(spark, model):
    predictions_df = fit_model(spark, []).identify(
        frame(spark, [(1, "words"), (2, "123")], DOCS_SCHEMA)
    )
    assert_rows_equal(
        predictions_df.drop("text"), [(1, "und", 0.0, False), (2, "und", 0.0, True)]
    )
    assert_rows_equal(model.identify(make_empty_docs(spark)), [])
