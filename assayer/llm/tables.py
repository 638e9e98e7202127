"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from assayer.sources.tables import read_table

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, or the catalog table ``name`` if ``data_dir`` is ``catalog:<schema>``."""
    return read_table(spark, data_dir, name, CORPUS_SCHEMAS[name])
