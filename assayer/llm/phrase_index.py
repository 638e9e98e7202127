"""A positional inverted index of a corpus, with exact phrase and proximity search, in built-in functions only.

The index is a Parquet table of postings ``(term, doc, position)``. It is laid out by document, so writing it takes
no shuffle and the list of a frequent term is spread over all files. A search shuffles only the postings of each
phrase's rarest terms, keyed by document, so neither a frequent word nor a much-copied passage makes a hot key.

Terms and documents are stored as 64-bit hashes. A collision can only add a candidate, and every candidate is
confirmed against the words of its document.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.llm.columns import lower_ascii, split_words, text_or_empty
from assayer.llm.layout import (
    broadcast_or_salted_join,
    sparse_join,
    salted_join,
    prefilter_by_keys,
)
from assayer.plans.lineage import (
    materialize,
    materialize_in_scope,
    with_column_evaluated_once,
)
from assayer.sources.files import new_scratch_path

# Every ASCII character but the digits and the lower-case letters.
TERM_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

POSTINGS_SCHEMA = "term bigint, doc bigint, position int"
# Small row groups keep each one's terms within a dictionary; positions are stored as differences.
_POSTINGS_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.block.size": 32 << 20,
    "parquet.dictionary.page.size": 8 << 20,
    "parquet.enable.dictionary#position": "false",
}


def extract_terms(text: Column | str = "text") -> Column:
    """The words that are indexed: runs of digits, letters and non-ASCII characters, with A to Z in lower case."""
    return split_words(lower_ascii(text_or_empty(text)), TERM_SEPARATORS)


@dataclass(frozen=True)
class PhraseIndex:
    """Documents with ``doc_id`` and ``text``, and their stored postings."""

    docs: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> Self:
        """Write the postings of every word to ``path``, which must be new; by default to a scratch folder."""
        path = path or new_scratch_path(docs.sparkSession)
        words = docs.select(_doc_key().alias("doc"), "text").select(
            "doc", F.posexplode(extract_terms())
        )
        postings = words.select(
            F.xxhash64("col").alias("term"), "doc", F.col("pos").alias("position")
        )
        postings.write.options(**_POSTINGS_WRITE_OPTIONS).parquet(path)
        return cls.open(docs, path)

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> Self:
        """Use the postings that an earlier ``build`` wrote for the same documents."""
        return cls(docs, docs.sparkSession.read.schema(POSTINGS_SCHEMA).parquet(path))

    def search(self, phrases: DataFrame, slop: int = 0, rarest: int = 2) -> DataFrame:
        """A row per match: ``doc_id``, ``start`` and ``end`` in word positions from 0, and the phrase's ``label``.

        ``phrases`` has a ``label`` and its ``words``, as ``terms_of`` gives them. A match holds a phrase's words in
        order with at most ``slop`` others between them, and ``end`` is just past the last. The lists of the
        ``rarest`` terms of each phrase are intersected; that number changes the cost but never the result.
        Repeated rows, of documents or of phrases, count once.
        """
        numbered, labels = assign_phrase_ids(phrases)
        found = with_labels(self.occurrences(numbered, slop, rarest), labels)
        return found.select("doc_id", "start", "end", "label")

    def occurrences(
        self, numbered: DataFrame, slop: int = 0, rarest: int = 2
    ) -> DataFrame:
        """The matches of numbered phrases, stored as ``doc``, ``doc_id``, ``phrase``, ``start`` and ``end``."""
        if slop < 0 or not 1 <= rarest <= 30:
            raise ValueError(
                "slop must not be negative, and rarest must be from 1 to 30"
            )

        def confirmed() -> DataFrame:
            candidates = materialize(
                self._intersect(self._anchors(numbered, rarest), slop)
            )
            phrase_bytes = (
                32 + 16 * F.size("words") + F.octet_length(F.concat_ws("", "words"))
            )
            return self._confirm(
                broadcast_or_salted_join(
                    candidates, numbered, "phrase", "doc", phrase_bytes
                ),
                slop,
            )

        return materialize_in_scope(numbered.sparkSession, confirmed)

    def annotate(
        self, findings: DataFrame, otherwise: Mapping[str, Column]
    ) -> DataFrame:
        """Every document with the columns of a stored table that has a row for some ``doc``, and else ``otherwise``.

        Texts without findings are not shuffled, except the few that a filter of many findings lets through.
        """
        keyed = self.docs.drop(*otherwise).select(
            F.struct("*").alias("row"), _doc_key().alias("doc")
        )
        suspects, clear = (
            sparse_join(keyed, findings.select("doc"), "doc", 16, how)
            for how in ("semi", "anti")
        )
        defaults = (
            value.cast(findings.schema[name].dataType)
            for name, value in otherwise.items()
        )
        return (
            suspects.join(findings, "doc")
            .select("row.*", *otherwise)
            .union(clear.select("row.*", *defaults))
        )

    def _anchors(self, phrases: DataFrame, rarest: int) -> DataFrame:
        """The rarest terms of each phrase with their offsets. Each has a ``bit``, and ``all_bits`` is their sum."""
        terms = phrases.select("phrase", F.posexplode("words").alias("offset", "word"))
        terms = terms.select("phrase", "offset", F.xxhash64("word").alias("term"))
        lengths = materialize(
            prefilter_by_keys(self.postings, terms, "term").groupBy("term").count()
        )
        of_phrase = Window.partitionBy("phrase")
        return materialize(
            broadcast_or_salted_join(terms, lengths, "term", "phrase", 24, "left")
            .withColumn(
                "rank", F.row_number().over(of_phrase.orderBy("count", "offset"))
            )
            .filter(F.col("rank") <= rarest)
            .withColumn("bit", F.expr("shiftleft(1, rank - 1)"))
            .withColumn("all_bits", F.bit_or("bit").over(of_phrase))
            .withColumn(
                "can_occur", F.every(F.col("count").isNotNull()).over(of_phrase)
            )
            .filter("can_occur")
            .select("term", "phrase", "offset", "bit", "all_bits")
        )

    def _intersect(self, anchors: DataFrame, slop: int) -> DataFrame:
        """The ``(doc, phrase, start)`` on which all anchors agree, once each posting is moved back by its offset."""
        latest_start = F.col("position") - F.col("offset")
        return (
            broadcast_or_salted_join(self.postings, anchors, "term", "doc", 48)
            .withColumn(
                "start",
                F.explode(F.array(*(latest_start - gap for gap in range(slop + 1)))),
            )
            .filter(F.col("start") >= 0)
            .groupBy("doc", "phrase", "start", "all_bits")
            .agg(F.bit_or("bit").alias("bits"))
            .filter(F.col("bits") == F.col("all_bits"))
            .select("doc", "phrase", "start")
        )

    def _confirm(self, candidates: DataFrame, slop: int) -> DataFrame:
        """Check the candidates word by word.

        They stay flat rows, since any number of phrases may be suspected at one place. A document gathers only its
        distinct places, which are fewer than its words, and hands out the passage at each.
        """
        reaches = candidates.groupBy("doc", "start").agg(
            (F.max(F.size("words")) + slop).alias("reach")
        )
        places = materialize(
            reaches.groupBy("doc").agg(
                F.collect_list(F.struct("start", "reach")).alias("places")
            )
        )
        keyed = self.docs.select(_doc_key().alias("doc"), "doc_id", "text")
        suspects = sparse_join(
            keyed, places.select("doc"), "doc", 16, "semi"
        ).dropDuplicates(["doc"])
        passages = (
            with_column_evaluated_once(
                suspects.join(places, "doc"), "terms", extract_terms()
            )
            .select("doc", "doc_id", "terms", F.inline("places"))
            .select(
                "doc",
                "doc_id",
                "start",
                F.slice("terms", F.col("start") + 1, F.col("reach")).alias("passage"),
            )
        )
        followed = with_column_evaluated_once(
            candidates.join(passages, ["doc", "start"]), "length", _match_length(slop)
        )
        end = (F.col("start") + F.col("length")).alias("end")
        return followed.dropna(subset="length").select(
            "doc", "doc_id", "phrase", "start", end
        )


def assign_phrase_ids(phrases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct ``words``, each with a number as ``phrase``, and every ``label`` that each ``phrase`` has.

    A phrase that many labels share, such as a benchmark's instruction, is thus searched only once.
    """
    labelled = materialize(
        phrases.filter(F.size("words") > 0).select("label", "words").distinct()
    )
    numbered = materialize(
        labelled.select("words")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    return numbered, materialize(
        salted_join(labelled, numbered, "words", "label").select("phrase", "label")
    )


def with_labels(found: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``doc`` and ``phrase``, once for each ``label`` of the phrase."""
    label_bytes = 32 + F.coalesce(
        F.octet_length(F.col("label").cast("string")), F.lit(0)
    )
    return broadcast_or_salted_join(found, labels, "phrase", "doc", label_bytes)


def _doc_key() -> Column:
    """A number for a document that also tells apart rows whose id is shared or null."""
    return F.xxhash64("doc_id", "text")


def _match_length(slop: int) -> Column:
    """Follow a phrase's ``words`` from the start of a ``passage``, counting those read; null if it does not fit."""
    phrase, passage = F.col("words"), F.col("passage")

    def progress(found: Column, read: Column) -> Column:
        return F.struct(found.alias("found"), read.alias("read"))

    def step(so_far: Column, word: Column) -> Column:
        found = so_far["found"]
        moved_on = progress(
            found + (word == F.get(phrase, found)).cast("int"), so_far["read"] + 1
        )
        return F.when(found < F.size(phrase), moved_on).otherwise(so_far)

    def length(last: Column) -> Column:
        return F.when(
            (last["found"] == F.size(phrase)) & (F.get(passage, 0) == phrase[0]),
            last["read"],
        )

    reach = F.slice(passage, 1, F.size(phrase) + slop)
    if not slop:
        return F.when(reach == phrase, F.size(phrase))
    return F.aggregate(reach, progress(F.lit(0), F.lit(0)), step, length)
