"""Language identification using averaged hashed-subword embeddings, a linear softmax, and calibrated rejection.

Spark takes a bounded sample of the labelled texts and converts it to subword counts. The model is trained on these
with stochastic gradient descent, then applied to each full text on the executors, without a shuffle.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.batches import (
    GOLDEN_RATIO_64,
    MEGABYTE,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    sliding_byte_windows,
    to_byte_buffer,
    map_texts,
    sum_lists,
    words_of,
)
from assayer.llm.columns import with_struct_fields
from assayer.llm.memory import release_freed_memory
from assayer.plans.lineage import materialize
from assayer.sources.files import scratch_scope

UNDETERMINED_LANGUAGE = "und"
MAX_EXAMPLES = 2000
MIN_CONFIDENCE = 0.5

_LETTER_PATTERN = r"\p{L}"
_NGRAM_SIZES = np.array([2, 3, 4])
_BUCKET_BITS = 17
_CALIBRATION_STRIDE = 5
# A text is out of distribution if its subword coverage is well below that of nearly all held-out texts of the language.
_LEAST_FAMILIAR_QUANTILE = 0.01
_FAMILIARITY_MARGIN = 0.85


class _Example(NamedTuple):
    label: int
    buckets: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over hashed subwords.

    ``logits`` has one row per subword bucket and one column per language. It is the product of the embeddings and the
    softmax weights, divided by the calibrated temperature. Both layers are linear, so averaging its rows is equivalent
    to classifying the mean embedding. ``familiar`` flags the subwords seen in each language's training examples, and
    ``min_familiarity`` is the minimum fraction of a text's subwords that must be among them (its subword coverage).
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    familiar: np.ndarray
    min_familiarity: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = 16,
        epochs: int = 3,
    ) -> Self:
        """Train on the ``text`` and ``lang`` columns, skipping rows with no label or no letters.

        Samples at most ``max_examples`` distinct, untruncated texts by hash, roughly balanced across languages, so the
        model does not depend on row order or duplicates. Every fifth example is held out to calibrate the temperature
        and ``min_familiarity``. Allow a few hundred examples per language.
        """
        features = map_texts(
            partial(map, _compute_subword_frequencies),
            "buckets array<int>, shares array<float>",
            MEGABYTE,
        )
        with scratch_scope(labelled_df.sparkSession):
            sample_df = with_struct_fields(
                _sample_examples(labelled_df, max_examples), features
            ).drop("text")
            model = cls(*_train(sample_df.toArrow(), dimensions, epochs))
        # Arrow's memory pool would otherwise retain several times the sample's size until the application exits.
        release_freed_memory()
        return model

    def identify(
        self, docs: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Add each text's predicted language ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

        A text is rejected if its score is below ``min_confidence``: by default, if the prediction is more likely
        wrong than right. A softmax can only choose among the languages it was trained on, however few, so a text is
        also rejected if its subword coverage in the predicted language is too low.

        A text that is null or has no letters is labelled ``und`` with score 0 and rejected. A model trained without
        labels predicts ``und`` for every text, but does not reject those with letters. Rows are classified
        independently and without truncation, so duplicates are allowed and empty input gives empty output. Ties are
        broken alphabetically. Input columns with the same name as an output column are overwritten.
        """
        predict = partial(
            _predict,
            self.languages,
            self.logits,
            self.familiar,
            self.min_familiarity,
            min_confidence,
        )
        output_schema = "lang_pred string, score double, rejected boolean"
        return with_struct_fields(
            docs, map_texts(partial(map, predict), output_schema, 4 * MEGABYTE)
        )


def _predict(
    languages: tuple[str, ...],
    logits: np.ndarray,
    familiar: np.ndarray,
    min_familiarity: np.ndarray,
    min_confidence: float,
    texts: pa.Array,
) -> pa.StructArray:
    words = words_of(texts)
    subwords = _hash_subwords(words.distinct)
    counts = sum_lists(
        subwords.value_lengths().to_numpy()[words.codes], words.bounds, np.int64
    )
    if not languages:
        return to_struct_array(
            lang_pred=[UNDETERMINED_LANGUAGE] * len(texts),
            score=np.zeros(len(texts)),
            rejected=counts == 0,
        )
    buckets = subwords.values.to_numpy().astype(np.intp)
    offsets = subwords.offsets.to_numpy()

    def mean_pool(per_bucket: np.ndarray) -> np.ndarray:
        per_word = (
            sum_lists(language.take(buckets), offsets, np.float32)
            for language in per_bucket.T
        )
        per_text = np.column_stack(
            [
                sum_lists(sums.take(words.codes), words.bounds, np.float64)
                for sums in per_word
            ]
        )
        return per_text / np.maximum(counts, 1)[:, None]

    probs = _softmax(mean_pool(logits))
    score = np.where(counts > 0, probs.max(axis=1), 0.0)
    pred_index = probs.argmax(axis=1)
    has_low_coverage = (mean_pool(familiar) < min_familiarity)[
        np.arange(len(texts)), pred_index
    ]
    predictions = pa.array([*languages, UNDETERMINED_LANGUAGE]).take(
        np.where(counts > 0, pred_index, len(languages))
    )
    return to_struct_array(
        lang_pred=predictions,
        score=score,
        rejected=(counts == 0) | (score < min_confidence) | has_low_coverage,
    )


def _sample_examples(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    """Return a stratified sample with columns ``draw`` (the row hash), ``lang`` and ``text``.

    Sampling runs on the hashes, so only the selected texts are shuffled.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    hashed_df = valid_df.select(
        F.shiftrightunsigned(F.xxhash64("lang", "text"), 1).alias("draw"),
        "lang",
        "text",
    )
    hashes_df = materialize(hashed_df.select("draw", "lang").distinct())
    lang_counts_df = (
        hashes_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_examples)
    )
    # The hash scaled to [0, 1), times the language's text count, approximates the text's rank within that language.
    rank = F.col("draw") / 2.0**63 * F.col("count")
    candidates_df = hashes_df.join(F.broadcast(lang_counts_df), "lang").filter(
        rank <= 2 * max_examples
    )
    sampled_hashes_df = (
        candidates_df.orderBy(rank, "draw").limit(max_examples).select("draw")
    )
    return hashed_df.join(
        F.broadcast(sampled_hashes_df), "draw", "semi"
    ).dropDuplicates(["draw"])


def _hash_subwords(words: pa.Array) -> pa.ListArray:
    """Return the hash buckets of each word's byte n-grams, after lowercasing and wrapping it in ``<`` and ``>``.

    Words with no letters have no subwords.
    """
    wrapped = pc.binary_join_element_wise("<", pc.utf8_lower(words), ">", "")
    data, offsets = to_byte_buffer(
        pc.if_else(pc.match_substring_regex(words, _LETTER_PATTERN), wrapped, "")
    )
    lengths = np.diff(offsets)
    bytes_left = np.repeat(offsets[1:], lengths) - np.arange(len(data))
    windows = sliding_byte_windows(data, "<u4").astype(np.uint64)
    buckets = np.empty((len(data), len(_NGRAM_SIZES)), np.int32)
    for column, size in enumerate(_NGRAM_SIZES.tolist()):
        subword = windows & np.uint64(256**size - 1) | np.uint64(size << 32)
        buckets[:, column] = subword * GOLDEN_RATIO_64 >> np.uint64(64 - _BUCKET_BITS)
    counts = np.maximum(lengths[:, None] - _NGRAM_SIZES + 1, 0).sum(axis=1)
    return to_list_array(
        buckets[bytes_left[:, None] >= _NGRAM_SIZES], lengths_to_offsets(counts)
    )


def _compute_subword_frequencies(texts: pa.Array) -> pa.StructArray:
    """Return each text's distinct subword buckets and their relative frequencies."""
    words = words_of(texts)
    per_text = words.spell_out(_hash_subwords(words.distinct))
    bucket_counts = [
        np.unique(subwords.values.to_numpy(), return_counts=True)
        for subwords in per_text
    ]
    return to_struct_array(
        buckets=pa.array(
            [buckets for buckets, _ in bucket_counts], pa.list_(pa.int32())
        ),
        shares=pa.array(
            [np.float32(counts / counts.sum()) for _, counts in bucket_counts],
            pa.list_(pa.float32()),
        ),
    )


def _train(sample: pa.Table, dimensions: int, epochs: int) -> tuple:
    """Train and return the fields of a ``LanguageModel``. Examples are views of the sample, sorted by ``draw``."""
    labels = sample["lang"].to_pylist()
    buckets = sample["buckets"]
    frequencies = sample["shares"]
    languages = tuple(sorted(set(labels)))
    examples = [
        _Example(
            languages.index(labels[row]),
            buckets[row].values.to_numpy(),
            frequencies[row].values.to_numpy(),
        )
        for row in pc.sort_indices(sample["draw"]).to_pylist()
    ]
    training, calibration = _split(examples)
    logits = _fit_sgd(training, len(languages), dimensions, epochs)
    logits /= np.float32(_calibrate_temperature(logits, calibration))
    return (
        languages,
        logits,
        *_fit_subword_coverage(training, calibration, len(languages)),
    )


def _fit_subword_coverage(
    training: list[_Example], held_out: list[_Example], languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's known-subword mask and minimum coverage, which is 0 if it has no held-out examples."""
    familiar = np.zeros((1 << _BUCKET_BITS, languages), bool)
    coverages = [[] for _ in range(languages)]
    for label, buckets, _ in training:
        familiar[buckets, label] = True
    for label, buckets, frequencies in held_out:
        coverages[label].append(frequencies @ familiar[buckets, label])
    quantiles = [
        np.quantile(values or [0], _LEAST_FAMILIAR_QUANTILE) for values in coverages
    ]
    return familiar, _FAMILIARITY_MARGIN * np.array(quantiles)


def _split(examples: list[_Example]) -> tuple[list[_Example], list[_Example]]:
    """Hold out every fifth example per language, so that even the rarest language has training data."""
    training, calibration, label_counts = [], [], {}
    for example in examples:
        label_counts[example.label] = label_counts.get(example.label, 0) + 1
        (
            training
            if label_counts[example.label] % _CALIBRATION_STRIDE
            else calibration
        ).append(example)
    return training, calibration


def _fit_sgd(
    examples: list[_Example],
    languages: int,
    dimensions: int,
    epochs: int,
    learning_rate: float = 0.2,
) -> np.ndarray:
    """Fit embeddings and softmax weights by SGD with linear learning rate decay, and return their product."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, languages)).astype(
        np.float32
    )
    order = [index for _ in range(epochs) for index in rng.permutation(len(examples))]
    for step, index in enumerate(order):
        label, buckets, frequencies = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ weights)
        error[label] -= 1
        error *= learning_rate * (1 - step / len(order))
        # Divide by the squared norm of the frequencies so a step moves the mean embedding equally for any text length.
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), weights @ error
        )
        weights -= np.outer(mean_embedding, error)
    return embeddings @ weights


def _calibrate_temperature(logits: np.ndarray, examples: list[_Example]) -> float:
    """Return the temperature that minimizes log loss on held-out examples.

    Labels are smoothed with a pseudocount of one error; otherwise a model with perfect accuracy would be overconfident.
    """
    if not examples:
        return 1.0
    mean_logits = np.array(
        [frequencies @ logits[buckets] for _, buckets, frequencies in examples],
        np.float64,
    )
    num_languages = logits.shape[1]
    smoothing = 1 / (len(examples) + 2)
    targets = (
        np.eye(num_languages)[[example.label for example in examples]] * (1 - smoothing)
        + smoothing / num_languages
    )

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(mean_logits / temperature) + 1e-300)).sum()

    return min(np.geomspace(0.05, 20, 121), key=log_loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
