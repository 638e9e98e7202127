"""Turn raw documents into token ids: quality filtering, language ID, near-deduplication, decontamination, byte-level BPE.

Each stage reads the previous stage's output back from Parquet in the shared directory, so losing an executor costs at
most one stage of work. The four filters return their input columns unchanged, whatever their names, and every stage
accepts empty input. Texts are processed whole, regardless of length. Duplicate rows are treated identically, and only
the near-duplicate stage removes them.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.byte_pairs import BytePairCodec, round_trip_digests
from assayer.llm.decontamination import find_contamination
from assayer.llm.jobs import BYTE_VOCABULARY_FILE
from assayer.llm.language import LanguageModel
from assayer.llm.memory import trim_native_memory
from assayer.llm.near_duplicates import NearDuplicates
from assayer.llm.phrase_index import PhraseIndex
from assayer.llm.quality import apply_quality_rules
from assayer.llm.storage import resolve_vocabulary_path
from assayer.llm.tables import read_corpus_table
from assayer.plans.lineage import apply_materialized_steps

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, **options: Any
) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short; duplicate rows are kept.

    ``options`` accepts ``rules`` and ``stop_words`` for ``apply_quality_rules``. Other languages need their own stop words.
    """
    return (
        apply_quality_rules(_pack_documents(docs), **options)
        .filter("kept")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the ``lang`` labels, then drop texts that have no letters or match no language well.

    A null ``lang`` alone does not drop a document. If no document is labeled, only texts without letters are dropped.
    """
    return (
        LanguageModel.fit(docs)
        .identify(_pack_documents(docs))
        .filter(~F.col("rejected"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact or near duplicates. Texts without words are all kept."""
    trim_native_memory(spark)
    return NearDuplicates.find(docs).survivors()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5 percent of their words in benchmark passages. Documents without words are kept."""
    trim_native_memory(spark)
    flagged_docs = find_contamination(
        PhraseIndex.build(_pack_documents(docs)),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    return flagged_docs.filter(~F.col("contaminated")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``token_ids``, with digests of the ids and the decoded text. Null text is treated as empty."""
    trim_native_memory(spark)
    codec = BytePairCodec.from_file(resolve_vocabulary_path(BYTE_VOCABULARY_FILE))
    return codec.round_trip(docs).select("doc_id", *round_trip_digests(), "token_ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_pair_encoding", encode_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    options: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each stage's files are deleted once the next completes.

    ``options`` maps stage names to extra keyword arguments, such as ``{"quality_rules": {"stop_words": my_words}}``.
    """
    steps = [
        partial(stage, spark, sf_dir=sf_dir, **(options or {}).get(name, {}))
        for name, stage in STAGES
    ]
    return apply_materialized_steps(read_corpus_table(spark, sf_dir), steps)


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all input columns in a ``row`` struct so result columns cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
