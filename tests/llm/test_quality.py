from collections import Counter

from assayer.llm import jobs
from assayer.llm.quality import QualityRule, apply_quality_rules
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    make_empty_docs,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, frame, read_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_rows_match_reference_counts_and_preserve_columns(spark):
    result_df = apply_quality_rules(
        make_edge_case_docs(spark, "kept", "N_WORDS", "words")
    )
    assert_rows_equal(
        result_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_quality_counts(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert_rows_equal(
        result_df.filter("kept").select("doc_id", "words", "`odd.name`"),
        [(10, "mine", "mine")],
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    distinct_words = " ".join(map(str, range(250_000)))
    assert_rows_equal(
        apply_quality_rules(frame(spark, [(1, distinct_words)], DOCS_SCHEMA)).select(
            "n_repeat_words"
        ),
        [[0]],
    )


def test_each_rule_flags_its_violation(spark):
    lines = [generate_text(12, seed) for seed in range(10)]
    cases = {
        generate_text(50): "",
        generate_text(49): "too_short",
        f"{generate_text(15)} {generate_text(30, 1)} {generate_text(15)}": "",
        f"{generate_text(15)} {generate_text(29, 1)} {generate_text(15)}": "repeated_phrases",
        generate_text(
            60, syllables="balderdash gibberish poppycock rigmarole"
        ): "odd_word_length",
        generate_text(60) + "######": "",
        generate_text(60) + "#######": "many_symbols",
        generate_text(60, glue="zzz"): "few_stop_words",
        "".join(f"{line}\nhome\nnext\n" for line in lines): "repeated_lines",
        "".join(f"• {line}\n" for line in lines): "mostly_bullets",
        "".join(f"{line}... \n" for line in lines): "cut_off_lines",
    }
    result_df = apply_quality_rules(frame(spark, enumerate(cases), DOCS_SCHEMA))
    actual_df = result_df.selectExpr("doc_id", "concat_ws(',', failed_rules)", "kept")
    assert_rows_equal(
        actual_df,
        [
            (n, failed_rule, not failed_rule)
            for n, failed_rule in enumerate(cases.values())
        ],
    )


def test_custom_rules(spark):
    docs = frame(spark, [(1, "a b"), (2, "a b c")], DOCS_SCHEMA)
    result_df = apply_quality_rules(docs, [QualityRule("long", "n_words", most=2)])
    assert_rows_equal(result_df.select("doc_id", "kept"), [(1, True), (2, False)])
    assert apply_quality_rules(docs, []).filter("kept").count() == 2


def test_empty_input(spark):
    assert_rows_equal(apply_quality_rules(make_empty_docs(spark)), [])


def test_job_matches_reference_without_shuffle_or_python_udfs(spark, data_root, capsys):
    result_df = jobs.quality_verdicts(spark, data_root / "sf0.001")
    expected_counts = [
        (doc["doc_id"], *reference_quality_counts(doc["text"]))
        for doc in read_rows(data_root / "sf0.001", "documents")
    ]
    expected = [
        (*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in expected_counts
    ]
    assert_rows_equal(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
