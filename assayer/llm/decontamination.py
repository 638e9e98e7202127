"""Detect benchmark contamination in training documents using the corpus's positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.phrase_index import (
    PhraseIndex,
    assign_phrase_ids,
    extract_terms,
    with_labels,
)
from assayer.plans.lineage import materialize_in_scope

WINDOW_WORDS = 13


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's word n-grams, labelled with its ``item_id``. An item under ``ngram_size`` words gives one."""
    items_df = benchmark.select(
        F.col("item_id").alias("label"), extract_terms().alias("words")
    ).filter(F.size("words") > 0)
    start_position = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1)))
    )
    return items_df.withColumn("first", start_position).select(
        "label", F.slice("words", F.col("first"), ngram_size).alias("words")
    )


def find_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
    min_percent: float = 5,
) -> DataFrame:
    """Annotate every indexed document with its overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Adds ``matches`` (the word span of the longest match at each start position), ``n_hit`` (the number of words those
    spans cover), ``item_ids`` (sorted and distinct), ``n_words``, and ``contaminated`` (true if ``n_hit`` is positive
    and at least ``min_percent`` of the document). An n-gram may match with up to ``slop`` words inserted into it.

    Null or empty documents and items have no words, and long texts are never truncated. Each row is evaluated on its
    own text, even if its id is null or duplicated. Items sharing an id count as one item; a null ``item_id`` counts
    towards ``n_hit`` but is not listed. An empty benchmark matches nothing, and an empty corpus gives no rows. Output
    columns overwrite input columns of the same name.
    """

    def find_matches() -> DataFrame:
        phrases_df, labels_df = assign_phrase_ids(
            build_benchmark_ngrams(benchmark, ngram_size)
        )
        return _aggregate_by_document(index.occurrences(phrases_df, slop), labels_df)

    no_match_defaults = {"matches": F.array(), "n_hit": F.lit(0), "item_ids": F.array()}
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return (
        index.annotate(
            materialize_in_scope(benchmark.sparkSession, find_matches),
            otherwise=no_match_defaults,
        )
        .withColumn("n_words", F.size(extract_terms()).cast("bigint"))
        .withColumn(
            "contaminated",
            F.when(n_hit > 0, 100 * n_hit >= min_percent * n_words).otherwise(False),
        )
    )


def _aggregate_by_document(
    occurrences_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Aggregate spans and item ids separately, so that row size grows with their sum rather than their product."""
    longest_spans_df = occurrences_df.groupBy("doc", "start").agg(
        F.max("end").alias("end")
    )
    spans_df = longest_spans_df.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("matches")
    )
    doc_labels_df = (
        with_labels(occurrences_df.select("doc", "phrase").distinct(), labels_df)
        .select("doc", "label")
        .distinct()
    )
    items_df = doc_labels_df.groupBy("doc").agg(
        F.sort_array(F.collect_list("label")).alias("item_ids")
    )
    return spans_df.withColumn("n_hit", _count_covered_words(F.col("matches"))).join(
        items_df, "doc"
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of the spans, which must be sorted by start position."""

    def make_accumulator(covered: Column, max_end: Column) -> Column:
        return F.struct(
            covered.cast("bigint").alias("covered"), max_end.alias("reached")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        start, end = (
            F.greatest(span[field], acc["reached"]) for field in ("start", "end")
        )
        return make_accumulator(acc["covered"] + end - start, end)

    return F.aggregate(spans, make_accumulator(F.lit(0), F.lit(0)), merge_span)[
        "covered"
    ]
