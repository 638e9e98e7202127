"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions.

Each document is measured on its own, so there is no shuffle and no Python on the executors.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.columns import bind, split_words, text_or_empty, with_struct_fields

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# Common function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from have in is it not of on or that the this to was with
    au avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui sur un une
    auch auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu
    al como con del el es las lo los no para por se su una y
    """.split())

# Every measure that a rule may name besides the counts themselves: its numerator and its denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """One row of a threshold table: a count or one of ``RATIOS`` must lie within the bounds, which are inclusive."""

    name: str
    measure: str
    least: float = float("-inf")
    most: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        """Whether a struct of ``text_counts`` breaks the rule. A ratio over nothing is 0."""
        if self.measure in RATIOS:
            part, whole = RATIOS[self.measure]
            return ~(counts[part] / F.greatest(counts[whole], F.lit(1))).between(
                self.least, self.most
            )
        return ~counts[self.measure].between(self.least, self.most)


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "repeat_word_ratio", most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_length", least=3, most=12),
    QualityRule("many_symbols", "symbol_ratio", most=0.1),
    QualityRule("few_stop_words", "stop_word_ratio", least=0.02),
    QualityRule("repeated_lines", "dup_line_ratio", most=0.5),
    QualityRule("mostly_bullets", "bullet_line_ratio", most=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_ratio", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``text_counts`` of each ``text``, the names of its ``failed_rules``, and ``kept`` if there are none.

    A null or empty text has all counts 0. Every row is judged alone and whole, so repeated rows get the same
    verdict, other columns may be null, and no rows give no rows. Input columns with a result's name are replaced.
    """

    def judged(counts: Column) -> Column:
        failed = F.array_compact(
            F.array(*(F.when(rule.is_broken(counts), rule.name) for rule in rules))
        )
        return counts.withField("failed_rules", failed.cast("array<string>")).withField(
            "kept", F.size(failed) == 0
        )

    return with_struct_fields(
        docs, bind(compute_text_counts(text_or_empty(), stop_words), judged)
    )


def compute_text_counts(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """A struct of what the rules measure. Words lie between ASCII white space; only lines with a word count."""

    def counts(words: Column, lines: Column) -> Column:
        measured = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(*sorted(stop_words)))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in measured.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind(
        split_words(text),
        lambda words: bind(worded_lines, lambda lines: counts(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once, found in O(n log n) by sorting.

    A first sort, of numbers that hold a window's hash above its position, leaves few suspects. Only those are
    sorted again by their words, which makes the count exact.
    """

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + step) for step in range(REPEAT_WINDOW)]

    def hashed(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(*window(start)).cast("bigint"), 32) + start

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    # The windows that run over the end are shorter than all others, so they equal none.
    suspects = _filter_duplicate_keys(
        F.transform(words, hashed), lambda number: F.shiftright(number, 32)
    )
    starts = _filter_duplicate_keys(
        F.transform(suspects, spelled), lambda entry: entry["words"]
    )["start"]
    covered = F.flatten(
        F.transform(
            starts, lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1))
        )
    )
    return F.size(F.array_distinct(covered))


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries whose ``key``, which must lead their sort order, occurs more than once."""

    def repeated(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return key(entry).isin(
                key(F.get(ordered, at - 1)), key(F.get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return bind(F.sort_array(entries), repeated)
