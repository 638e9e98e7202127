"""Exact token statistics for a corpus, computed from a histogram of document lengths in tokens.

A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths, so the histogram is tiny by comparison. It is
partially aggregated in each task before the only shuffle of the corpus, and later queries never rescan the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.layout import with_exclusive_prefix_sums
from assayer.plans.lineage import materialize

_LENGTHS_PER_BUCKET = 256


@dataclass(frozen=True)
class LengthHistogram:
    """Histogram of document lengths.

    ``table`` has one row per length ``n_tokens``, with the document count ``n_docs`` and the totals over all longer
    documents, ``longer_docs`` and ``longer_tokens``.
    """

    table: DataFrame

    @classmethod
    def of(cls, token_counts_df: DataFrame) -> Self:
        """Build a histogram from the ``n_tokens`` column of a codec's ``count_tokens``. Other columns are ignored.

        Every row is counted, including duplicates. A null length counts as 0, like a null or empty text. Empty input
        produces an empty histogram, totals of 0 and null quantiles.
        """
        length = F.col("n_tokens")
        n_docs = F.col("n_docs")
        lengths_df = token_counts_df.select(
            F.coalesce(length, F.lit(0)).cast("bigint").alias("n_tokens")
        )
        histogram_df = materialize(
            lengths_df.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
        )
        suffix_sum_cols = {"longer_docs": n_docs, "longer_tokens": n_docs * length}
        descending_bucket = -F.floor(length / _LENGTHS_PER_BUCKET)
        return cls(
            materialize(
                with_exclusive_prefix_sums(
                    histogram_df, [], descending_bucket, [-length], suffix_sum_cols
                )
            )
        )

    def totals(self) -> tuple[int, int]:
        """Return the total document and token counts, which are the inclusive suffix sums at the shortest length."""
        totals_df = self.table.selectExpr(
            "max(longer_docs + n_docs)", "max(longer_tokens + n_docs * n_tokens)"
        )
        total_docs, total_tokens = totals_df.first()
        return total_docs or 0, total_tokens or 0

    def profile(self) -> DataFrame:
        """Return the histogram with truncation and quantile statistics, treating each length as a context limit.

        ``truncated_tokens`` is the number of tokens remaining after truncating every document to that length. Up to
        the next length, it grows by ``longer_docs`` per extra token of context. ``quantile`` is the fraction of
        documents that fit within the limit.
        """
        total_docs, total_tokens = self.totals()
        longer_docs = F.col("longer_docs")
        return self.table.withColumns(
            {
                "truncated_tokens": total_tokens
                - F.col("longer_tokens")
                + F.col("n_tokens") * longer_docs,
                "quantile": (total_docs - longer_docs) / max(total_docs, 1),
                "total_docs": F.lit(total_docs).cast("bigint"),
                "total_tokens": F.lit(total_tokens).cast("bigint"),
            }
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return the exact length quantile ``n_tokens`` for each probability in [0, 1], listed as ``share``.

        The quantile is the smallest length that at least that fraction of documents does not exceed.
        """
        if not probabilities or not all(
            0 <= probability <= 1 for probability in probabilities
        ):
            raise ValueError("give one or more shares from 0 to 1")
        total_docs, _ = self.totals()
        result_structs = []
        for probability in probabilities:
            max_longer_docs = int((1 - Decimal(str(probability))) * total_docs)
            min_length = F.min(
                F.when(F.col("longer_docs") <= max_longer_docs, F.col("n_tokens"))
            )
            result_structs.append(
                F.struct(
                    F.lit(float(probability)).alias("share"),
                    min_length.alias("n_tokens"),
                )
            )
        return self.table.agg(F.array(*result_structs).alias("answers")).select(
            F.inline("answers")
        )

    def truncated(self, limits: Sequence[int]) -> DataFrame:
        """For each context ``limit``, count documents truncated (``longer_docs``) and tokens kept (``truncated_tokens``)."""
        if not limits or min(limits) < 0:
            raise ValueError("give one or more limits, none of them negative")
        total_docs, total_tokens = self.totals()
        result_structs = []
        for limit in limits:
            longer_docs, longer_tokens = (
                F.coalesce(
                    F.min(F.when(F.col("n_tokens") <= limit, F.col(col_name))),
                    F.lit(total),
                )
                for col_name, total in (
                    ("longer_docs", total_docs),
                    ("longer_tokens", total_tokens),
                )
            )
            remaining_tokens = (
                total_tokens - longer_tokens + limit * longer_docs
            ).alias("truncated_tokens")
            limit_col = F.lit(limit).cast("bigint").alias("limit")
            result_structs.append(
                F.struct(limit_col, longer_docs.alias("longer_docs"), remaining_tokens)
            )
        return self.table.agg(F.array(*result_structs).alias("answers")).select(
            F.inline("answers")
        )
