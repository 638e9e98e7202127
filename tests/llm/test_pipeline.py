from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from assayer.llm.tables import CORPUS_SCHEMAS
from assayer.sources.files import get_shared_folder
from tests.llm.corpus import make_empty_docs, make_edge_case_docs, generate_text
from tests.support import make_arrow_table, assert_rows_equal, records

# Synthetic benchmark item and languages.
BENCHMARK_QUESTION = generate_text(30, seed=77)
SYLLABLES = {
    "aa": "ba de fi go hu ka le mi no pu",
    "bb": "sch tz ung ei ck",
    "cc": "ña ció qué ll rr",
    "dd": "ky wo xi zu",
}


def write_corpus(data_dir: Path, documents: list[tuple]) -> str:
    for name, rows in {
        "documents": documents,
        "benchmark": [(1, BENCHMARK_QUESTION), (2, "another")],
    }.items():
        pq.write_table(
            make_arrow_table(rows, CORPUS_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_filters_its_target_rows_and_cleans_up_intermediate_files(
    spark, tmp_path, library_ids
):
    clean_rows = [
        (generate_text(80, seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    clean_rows.append((generate_text(80, seed=50), None))
    unknown_lang_text = generate_text(80, 1, "жы ще фю дя цэ")
    contaminated_text = f"{generate_text(80, 51)} {BENCHMARK_QUESTION}"
    rejected_texts = [
        None,
        generate_text(20),
        unknown_lang_text,
        clean_rows[0][0],
        clean_rows[1][0] + " more",
        contaminated_text,
    ]
    documents = [
        (n, *row)
        for n, row in enumerate(
            [*clean_rows, *((text, None) for text in rejected_texts)]
        )
    ]
    scratch_dir = Path(get_shared_folder(spark), "assayer/scratch")
    existing_paths = set(scratch_dir.glob("*"))

    rows = records(corpus_pipeline.run(spark, write_corpus(tmp_path, documents)))

    expected = [(n, library_ids(text)) for n, (text, _) in enumerate(clean_rows)]
    assert sorted((row["doc_id"], row["token_ids"]) for row in rows) == expected
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [10]),
        ("language_id", [*range(3, 11), 3, 3, None]),
        ("near_dedup", [*range(11), 3, None]),
        ("decontamination", [*range(11), 3, None, None]),
    ],
)
def test_filter_stage_preserves_input_columns_of_edge_case_rows(
    spark, tmp_path, name, kept
):
    docs = make_edge_case_docs(
        spark, "lang", "row", "kept", "rejected", "score", "digest", "contaminated"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_corpus(tmp_path, []))
    assert result.dtypes == docs.dtypes
    assert_rows_equal(result.drop("text"), [(doc_id, *["mine"] * 8) for doc_id in kept])


def test_encode_tokens_handles_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_docs(spark, "n_tokens", "decoded")
    assert (
        corpus_pipeline.encode_tokens(spark, docs, str(tmp_path))
        .filter("n_tokens = 0")
        .count()
        == 3
    )
    assert_rows_equal(
        corpus_pipeline.encode_tokens(spark, make_empty_docs(spark), str(tmp_path)), []
    )


def test_empty_corpus(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_corpus(tmp_path, [])), [])
