"""Jobs that apply each corpus operator to a full table and return a compact result for comparison between runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.byte_pairs import BytePairCodec, round_trip_digests
from assayer.llm.columns import is_held_out, lower_ascii, text_or_empty
from assayer.llm.decontamination import find_contamination
from assayer.llm.language import LanguageModel
from assayer.llm.lm_scoring import CorpusModel
from assayer.llm.manifest import (
    DOCUMENT_FIELDS,
    MerkleManifest,
    leaf_digest,
    proof_digest,
)
from assayer.llm.near_duplicates import NearDuplicates
from assayer.llm.neighbours import PartitionIndex
from assayer.llm.phrase_index import PhraseIndex
from assayer.llm.quality import BASE_RULES, apply_quality_rules
from assayer.llm.sharding import assign_shards, build_exact_duplicate_edges
from assayer.llm.storage import resolve_vocabulary_path
from assayer.llm.tables import read_corpus_table
from assayer.llm.token_counts import LengthHistogram
from assayer.llm.token_files import LibraryTokenizer, TokenStore
from assayer.llm.vectors import is_finite_vector
from assayer.llm.warc import WarcArchive
from assayer.llm.whitening import WhiteningModel
from assayer.plans.lineage import materialize
from assayer.sources.files import new_scratch_path, scratch_scope

NUM_SHARDS = 24
BYTE_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
GRID_STEPS, GRID_OFFSET = 64, 1_000_000
WHITENED_COMPONENTS = 16
NEIGHBOURS, QUERY_EVERY = 5, 50


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics, whether it passes the quality filter, and which rules it fails."""
    quality_df = apply_quality_rules(read_corpus_table(spark, data_dir))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, co-locating exact duplicates where they fit."""
    docs = read_corpus_table(spark, data_dir)
    metadata_df = docs.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(
        metadata_df, build_exact_duplicate_edges(docs), NUM_SHARDS
    ).select(
        *metadata_df.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag overlaps of 5 percent or more."""
    index = PhraseIndex.build(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    overlap_df = find_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    return overlap_df.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a context-mixing model on four fifths of the documents, and score every document with it."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", is_held_out(5).alias("held_out"), "text"
    )
    return CorpusModel.fit(docs.filter(~F.col("held_out"))).score(docs)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text with byte-level BPE, and return digests of both results."""
    codec = BytePairCodec.from_file(
        resolve_vocabulary_path(BYTE_VOCABULARY_FILE, tokenizer_dir)
    )
    return codec.round_trip(read_corpus_table(spark, data_dir)).select(
        "doc_id", *round_trip_digests()
    )


def token_length_profile(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by token length, with each length's quantile and the tokens retained at that context size."""
    codec = BytePairCodec.from_file(
        resolve_vocabulary_path(BYTE_VOCABULARY_FILE, tokenizer_dir)
    )
    return LengthHistogram.of(
        codec.count_tokens(read_corpus_table(spark, data_dir))
    ).profile()


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive with deduplicated payloads, and read every record back."""
    path = f"{out_dir or new_scratch_path(spark)}/warc"
    records = WarcArchive.write(
        read_corpus_table(spark, data_dir, "pages"), path
    ).read()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def store_token_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token sequences in Arrow files, and read back each document's offset and checksum."""
    tokenizer = LibraryTokenizer(
        resolve_vocabulary_path(WORD_VOCABULARY_FILE, tokenizer_dir), by_word=True
    )
    path = f"{out_dir or new_scratch_path(spark)}/tokens"
    store = TokenStore.write(
        read_corpus_table(spark, data_dir), path, tokenizer, END_OF_DOCUMENT_ID
    )
    return store.documents(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share three quarters of their five-word shingles, and keep the first of each group."""
    return NearDuplicates.find(read_corpus_table(spark, data_dir)).assignments()


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents, and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_held_out(3))
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the embeddings to integers, and whiten them to 16 components fitted on the distinct vectors.

    ``deviation`` is the exact squared distance from the mean, times ``n`` squared; null if that overflows 64 bits.
    Invalid vectors are dropped, as are those with an element too large to quantize.
    """
    finite_df = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    points_df = finite_df.select(
        "vec_id", F.transform("embedding", _quantize).alias("point")
    )
    with scratch_scope(spark):
        distinct_df = materialize(points_df.select("point").distinct())
        model = WhiteningModel.fit(distinct_df, "point", WHITENED_COMPONENTS)
        identity_error = model.identity_error(distinct_df, "point")
    whitened_df = model.transform(points_df, "point").select(
        "vec_id", _compute_deviation(model).alias("deviation"), "whitened"
    )
    return whitened_df.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(identity_error).alias("identity_error"),
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Merkle manifest and verify each document's proof, tampering with a third by lowercasing the text."""
    should_tamper = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    tampered_leaf = leaf_digest(
        [
            lower_ascii(F.col(name)) if name == "text" else name
            for name in DOCUMENT_FIELDS
        ]
    )
    docs = read_corpus_table(spark, data_dir).withColumn(
        "tampered_leaf", F.when(should_tamper, tampered_leaf)
    )
    verification_df = MerkleManifest.build(docs, keep=["tampered_leaf"]).verify(
        F.coalesce("tampered_leaf", "leaf")
    )
    proof_sha256 = proof_digest().alias("proof_sha256")
    return verification_df.select(
        "doc_id", "leaf", "subroot", "root", proof_sha256, "folded_root", "verified"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings by learned partition, and find the five nearest neighbours for each id divisible by 50."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return PartitionIndex.build(embeddings_df, NEIGHBOURS).search(
        embeddings_df.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def _quantize(entry: Column) -> Column:
    return F.when(
        F.abs(entry * GRID_STEPS) < 2.0**62, F.floor(entry * GRID_STEPS) + GRID_OFFSET
    )


def _compute_deviation(model: WhiteningModel) -> Column:
    """Compute ``deviation`` from integer means and remainders, so nothing overflows 64 bits unless the result does."""
    divmod_pairs = [divmod(total, model.count) for total in model.sums]
    means, remainders = (
        F.lit([pair[i] for pair in divmod_pairs]).cast("array<bigint>") for i in (0, 1)
    )

    def compute_scaled_diff(entry: Column, index: Column) -> Column:
        centered = F.try_subtract(entry, F.get(means, index))
        return F.try_subtract(
            F.try_multiply(centered, F.lit(model.count)), F.get(remainders, index)
        )

    scaled_diffs = F.transform("point", compute_scaled_diff)
    return F.aggregate(
        scaled_diffs,
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
