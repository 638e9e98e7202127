"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

DOCS_SCHEMA = "doc_id bigint, text string"


def generate_text(
    num_words: int,
    seed: int = 0,
    syllables: str = "ba de fi go hu ka le mi no pu",
    glue: str = "the",
) -> str:
    """Generate random pseudo-words, with the stop word ``glue`` at regular intervals so the text resembles prose."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        glue if n % 7 == 3 else "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for n in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two\x00three\x1cfour\x85five\xa0six seven",
    "ÉTÉ İstanbul ΣΑΣ straße 東京 😀😀 é ́",
    "it's 12,345.6   spaced  \n\n out <|endoftext|> #*$%&|<>",
    "a a a a a a a a a a a a a a a a",
    "line\nline\n\n \nline\r\n- item...\n",
    "x" * 20_001,
    generate_text(30_000),
]
# The edge-case texts, plus a duplicate row, an ID with two different texts, and rows with null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (3, "another"),
    (None, "one"),
    (None, None),
]


def make_edge_case_docs(
    spark: SparkSession, *conflicting_cols: str, rows: list[tuple] = EDGE_CASE_ROWS
) -> DataFrame:
    """Build a DataFrame with extra columns set to ``mine``: ``conflicting_cols`` and one whose name needs quoting."""
    extra_cols = [*conflicting_cols, "odd.name"]
    schema = ", ".join([DOCS_SCHEMA, *(f"`{name}` string" for name in extra_cols)])
    return frame(
        spark, [(*row, *["mine"] * len(extra_cols)) for row in rows], schema
    ).coalesce(2)


def make_empty_docs(spark: SparkSession) -> DataFrame:
    return frame(spark, [], f"{DOCS_SCHEMA}, lang string")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None) -> frozenset[tuple]:
    words = split_words(lowercase_ascii(text))
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    """Group near-duplicates by all-pairs Jaccard similarity.

    Return each row's ID, shingle count, minimum ID in its group, and whether its own ID is that minimum.
    """
    shingle_sets = [get_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if (
                left
                and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
                and labels[i] != labels[j]
            ):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    ids_by_label = defaultdict(set)
    for label, (doc_id, _) in zip(labels, rows):
        ids_by_label[label].add(doc_id)
    min_ids = [min(ids_by_label[label] - {None}, default=None) for label in labels]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]
