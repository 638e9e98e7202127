"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_digest(text: Column | str = "text") -> Column:
    """Return the text's 32-byte SHA-256 digest, used in place of the text in shuffles. Null is treated as empty."""
    return F.unhex(F.sha2(text_or_empty(text), 256))


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII texts use Spark's much faster ``lower``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_words(text: Column, separator_pattern: str = WHITESPACE_PATTERN) -> Column:
    """Split the text on ``separator_pattern`` and drop empty strings."""
    return F.array_remove(F.split(text, separator_pattern), "")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``num_folds``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it for each array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name.

    The struct is evaluated once per row, regardless of how many downstream filters and expressions use its fields.
    """
    fields = F.inline(F.array(struct_col))
    return df.drop(*df.select(fields).columns).select("*", fields)
