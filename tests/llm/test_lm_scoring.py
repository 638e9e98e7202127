import math
import random
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from assayer.llm import jobs, lm_scoring
from assayer.llm.context_mixing import (
    Mixer,
    compute_context_cells,
    init_parameters,
    extract_text_events,
)
from assayer.llm.lm_scoring import CorpusModel
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    lowercase_ascii,
    make_empty_docs,
    make_edge_case_docs,
    split_words,
)
from tests.support import assert_rows_equal, frame, read_rows, records


def tokenize(text: str | None) -> list[str | None]:
    return [*split_words(lowercase_ascii(text)), None]


def assert_baseline_score(row: dict, text: str | None, counts: Counter) -> None:
    tokens, total = tokenize(text), counts.total()
    assert row["n_tokens"] == len(tokens) and row["train_tokens"] == total
    assert row["n_known"] == sum(token in counts for token in tokens)
    probabilities = [
        (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)) for token in tokens
    ]
    assert row["base_score"] == pytest.approx(
        math.fsum(map(math.log10, probabilities)), rel=1e-10
    )


def iter_bit_contexts(text: str | None) -> Iterator[tuple[list[tuple], str]]:
    """Yield the unhashed contexts of the six predictors and the bit value for each bit of the text."""
    data = (
        "\n\n\n "
        + "".join(word + " " for word in split_words(lowercase_ascii(text)))
        + "\n"
    ).encode()
    for pos in range(4, len(data)):
        contexts = [
            *(data[pos - order : pos] for order in range(5)),
            data[data.rfind(b" ", 0, pos) : pos],
        ]
        bits = f"{data[pos]:08b}"
        for bit_index, bit in enumerate(bits):
            yield [
                (predictor, context, bits[:bit_index])
                for predictor, context in enumerate(contexts)
            ], bit


def reference_fixed_weight_score(text: str | None, counts: Counter) -> float:
    score = 0.0
    for contexts, bit in iter_bit_contexts(text):
        odds = [
            (counts[context, bit] + 0.1) / (counts[context, "10"[int(bit)]] + 0.1)
            for context in contexts
        ]
        score -= math.log10(
            1 + 1 / math.prod(map(pow, odds, [0, 0.1, 0.15, 0.2, 0.25, 0.3]))
        )
    return score


@pytest.fixture(scope="module")
def noise():
    # Synthetic random text with far more contexts than fit in the smallest broadcast table.
    rng = random.Random(7)
    return ["".join(rng.choices("abcdefgHé語\0  \t", k=200)) for _ in range(60)]


@pytest.fixture(scope="module")
def texts(data_root):
    return list(
        dict.fromkeys(
            doc["text"] for doc in read_rows(data_root / "sf0.001", "documents")
        )
    )


@pytest.fixture(scope="module")
def model(spark, texts):
    return CorpusModel.fit(
        frame(spark, enumerate(texts[30:]), DOCS_SCHEMA).coalesce(2), table_bits=21
    )


def test_job_fits_on_training_fold_only(spark, data_root):
    docs = {
        doc["doc_id"]: doc["text"]
        for doc in read_rows(data_root / "sf0.001", "documents")
    }
    held_out = {doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for doc_id in docs.keys() - held_out for token in tokenize(docs[doc_id])
    )
    rows = records(jobs.language_model_scores(spark, data_root / "sf0.001"))
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    for row in rows:
        assert row["held_out"] == (row["doc_id"] in held_out) and row["score"] < 0
        assert_baseline_score(row, docs[row["doc_id"]], counts)


def test_scores_edge_case_rows_with_most_words_joined_instead_of_broadcast(spark):
    docs = make_edge_case_docs(spark, "score", "row", "rare", "count").selectExpr(
        "*", "text AS original"
    )
    rows = records(CorpusModel.fit(docs, table_bits=16).score(docs, broadcast_words=5))
    assert Counter((row["doc_id"], row["original"]) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    counts = Counter(token for _, text in EDGE_CASE_ROWS for token in tokenize(text))
    for row in rows:
        assert_baseline_score(row, row["original"], counts)
        assert (
            -math.inf < row["score"] < 0
            and row["row"] == row["rare"] == row["odd.name"] == "mine"
        )
    assert len({row["score"] for row in rows if not split_words(row["original"])}) == 1


def test_unseen_text_has_lower_bits_per_byte_than_shuffled_text(spark, model, texts):
    unseen = " ".join(texts[:30])
    shuffled = "".join(random.Random(1).sample(unseen, len(unseen)))
    scored = records(
        model.score(frame(spark, enumerate([unseen, shuffled]), DOCS_SCHEMA)).orderBy(
            "doc_id"
        )
    )
    assert scored[0]["bits_per_byte"] < 3 and scored[1]["bits_per_byte"] > 5
    code_lengths = Mixer(model.table.value, model.parameters).code_lengths(
        extract_text_events(pa.array([unseen]))[0]
    )
    assert scored[0]["score"] == pytest.approx(
        -code_lengths.sum(dtype=float) * math.log10(2)
    )


def test_trained_mixer_outperforms_fixed_weights_on_unseen_text(model, texts):
    events, _ = extract_text_events(pa.array(texts[:30]))
    trained_mixer, fixed_mixer = (
        Mixer(model.table.value, weights)
        for weights in (model.parameters, init_parameters())
    )
    assert (
        trained_mixer.code_lengths(events).sum()
        < fixed_mixer.code_lengths(events).sum()
    )


def test_next_byte_probabilities_sum_to_one(model):
    mixer = Mixer(model.table.value, model.parameters)
    candidate_bytes = np.arange(256, dtype=np.uint64) << np.uint64(32)
    for window, prior_context in extract_text_events(pa.array(["the qz"]))[0]:
        windows = window & ~np.uint64(0xFF << 32) | candidate_bytes
        lengths = mixer.code_lengths(
            np.column_stack([windows, np.full(256, prior_context)])
        )
        assert (2.0**-lengths).sum() == pytest.approx(1, abs=1e-4)


def test_events_are_independent_of_later_bytes_and_other_texts():
    events, offsets = extract_text_events(pa.array(["before", " Abc  de", "abc dx"]))
    events_a = events[offsets[1] : offsets[2]]
    events_b = events[offsets[2] :]
    assert events_a.tolist() == extract_text_events(pa.array(["abc de"]))[0].tolist()
    assert (events_a[:6] ^ events_b[:6]).tolist() == [[0, 0]] * 5 + [
        [(ord("e") ^ ord("x")) << 32, 0]
    ]


def test_rare_and_unseen_context_counts_do_not_collide(spark, noise):
    train_texts = noise[:50]
    eval_texts = [*noise[45:], None, "a b c", "unheard of"]
    counts = Counter(
        (context, bit)
        for text in train_texts
        for contexts, bit in iter_bit_contexts(text)
        for context in contexts
    )
    model = CorpusModel.fit(
        frame(spark, enumerate(train_texts), DOCS_SCHEMA), table_bits=15
    )
    rows = records(
        replace(model, parameters=init_parameters()).score(
            frame(spark, enumerate(eval_texts), DOCS_SCHEMA)
        )
    )
    expected = {
        doc_id: reference_fixed_weight_score(text, counts)
        for doc_id, text in enumerate(eval_texts)
    }
    assert {row["doc_id"]: row["score"] for row in rows} == pytest.approx(
        expected, rel=1e-3
    )


def test_scores_are_independent_of_broadcast_table_size(spark, noise, monkeypatch):
    for setting in ("_EVENTS_PER_STREAM", "_PIECE_BYTES_PER_STREAM", "_CELLS_PER_PAGE"):
        monkeypatch.setattr(lm_scoring, setting, 2000, raising=False)
    docs = frame(spark, enumerate(noise), DOCS_SCHEMA)
    partial_broadcast_df, full_broadcast_df = (
        CorpusModel.fit(docs.filter("doc_id < 50"), table_bits).score(docs)
        for table_bits in (15, 23)
    )
    assert dict(partial_broadcast_df.select("doc_id", "score").collect()) == dict(
        full_broadcast_df.select("doc_id", "score").collect()
    )


def test_words_with_same_suffix_have_distinct_contexts():
    words = ["abacadation", "acabadation", *(f"{n}ation" for n in range(50_000))]
    events, offsets = extract_text_events(pa.array(words))
    assert len(set(compute_context_cells(events[offsets[1:] - 2])[-1])) == len(words)


def test_empty_training_set_and_empty_input(spark):
    empty_model = CorpusModel.fit(make_empty_docs(spark), table_bits=15)
    [row] = records(empty_model.score(frame(spark, [(1, "a b")], DOCS_SCHEMA)))
    assert_baseline_score(row, "a b", Counter())
    assert row["bits_per_byte"] == pytest.approx(8)
    assert_rows_equal(empty_model.score(make_empty_docs(spark)), [])
