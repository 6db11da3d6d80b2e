"""Language identification by logistic regression on TF-IDF weighted character n-grams.

Document frequencies are counted by Spark over all labelled texts, and prediction is a map over the
corpus. Only the classifier itself is fitted on a sample, of at most ``max_examples`` texts.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from buycast.errors import RefusedInputError
from buycast.functions.columns import with_optimizer_barrier
from buycast.llm.frames import select_texts, pack_row_struct
from buycast.llm.softmax_regression import (
    Example,
    FtrlOptimizer,
    fit_temperature,
    softmax,
)
from buycast.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    prepare_session,
    slice_batches,
    to_utf8_bytes,
)
from buycast.operators.frames import create_small_dataframe

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
MAX_LANGUAGES = 256
MAX_EXAMPLES = 2000

# Every Nth sampled text of each language is held out from training to calibrate the scores.
CALIBRATION_INTERVAL = 5
# Each sampled text is augmented with excerpts of these lengths so the model learns short texts.
EXCERPT_WORDS = (1, 3, 10)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NON_LETTERS = (string.digits + string.punctuation).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_PREDICTION_SCHEMA = "lang_pred string, score double"
_NGRAM_COUNTS_SCHEMA = "struct<features: array<int>, counts: array<int>>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size is bounded by ``N_FEATURES`` times the number of languages.

    Attributes:
        idf: The inverse document frequency of every feature.
        rows: Each feature's row index in ``weights``. Features pruned by the L1 penalty use row 0.
        weights: The weight matrix, with one column per language.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the most likely language and its calibrated probability, breaking ties by name."""
        words = _words(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        features, counts = _count_ngrams(words)
        weights = self.weights.take(self.rows[features], axis=0)
        logits = _compute_tf_idf(features, counts, self.idf) @ weights
        probabilities = softmax(logits.astype(np.float64) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageModel:
    """Train on the rows that have an id, a non-null ``lang`` and at least one letter in ``text``.

    Sampling is stratified: each language gets an equal share of ``max_examples``, or all its texts
    if it has fewer. Rows are sampled by id hash, so the model does not depend on partitioning. With
    no eligible rows, the model has no languages and predicts every text as undetermined.
    """
    labelled_texts = select_texts(
        docs, col("lang").cast("string").alias("lang")
    ).filter("lang IS NOT NULL")
    idf = _compute_idf(labelled_texts)
    sample = _sample_training_examples(labelled_texts, max_examples, optimizer.seed)
    languages = tuple(sorted(sample["lang"].unique().to_pylist()))

    training_set, calibration_set = [], []
    language_counts = dict.fromkeys(languages, 0)
    for lang, views in zip(sample["lang"].to_pylist(), sample["views"], strict=True):
        language_counts[lang] += 1
        examples = (
            training_set
            if language_counts[lang] % CALIBRATION_INTERVAL
            else calibration_set
        )
        for view in views:
            features, counts = (
                view[name].values.to_numpy() for name in ("features", "counts")
            )
            values = _compute_tf_idf(features, counts, idf)
            examples.append(Example(features, values, languages.index(lang)))

    weights = optimizer.fit(training_set, N_FEATURES, len(languages))
    is_active = weights.any(axis=1)
    return LanguageModel(
        languages,
        idf,
        rows=(np.cumsum(is_active) * is_active).astype(np.int32),
        weights=np.pad(weights[is_active], [(1, 0), (0, 0)]),
        temperature=fit_temperature(calibration_set, weights),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row with an id as a ``row`` struct, with its ``lang_pred`` and ``score``.

    A text that is null or has no letters gets ``und`` with score 0. Duplicate rows are preserved.
    """
    texts = select_texts(docs, pack_row_struct())
    return texts.select(
        "row",
        with_optimizer_barrier(_build_prediction_column(docs, model).alias("found")),
    ).select("row", "found.*")


def _build_prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    prepare_session(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [broadcast_model.value.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions,
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
        )

    return predict(col("text").cast("binary"))


def _words(text: bytes) -> list[str]:
    """Return lowercase tokens without digits or ASCII punctuation; none if there are no letters."""
    cleaned = text.translate(_NON_LETTERS_TO_SPACES).decode(errors="replace")
    return cleaned.lower().split() if any(map(str.isalpha, cleaned)) else []


def _count_ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of 1 to ``MAX_NGRAM_LENGTH`` characters, with counts."""
    code_points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4")
    ngrams = [code_points * _HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        prefixes = ngrams[-1][:-1]
        ngrams.append(
            (prefixes ^ (prefixes >> 15) ^ code_points[length:]) * _HASH_MULTIPLIER
        )
    features = np.concatenate(ngrams)
    features >>= 32 - FEATURE_BITS
    return np.unique(features.view(np.int32), return_counts=True)


def _compute_tf_idf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return L2-normalized TF-IDF. TF is linear, which favours a mixed text's dominant language."""
    values = counts.astype(np.float32) * idf[features]
    return values / np.sqrt(values @ values)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    partial_counts = map_partitions(
        texts.select("text"), _count_document_frequencies, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counts[N_FEATURES]) / (1 + counts[:N_FEATURES]))).astype(
        np.float32
    )


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each feature's document frequency, with the document total at index ``N_FEATURES``."""
    counts = np.zeros(N_FEATURES + 1, np.int64)
    for rows in slice_batches(batches, "text"):
        for words in filter(None, map(_words, to_utf8_bytes(rows["text"]))):
            counts[_count_ngrams(words)[0]] += 1
            counts[N_FEATURES] += 1
    features = np.flatnonzero(counts)
    yield features, counts[features]


def _sample_training_examples(
    labelled_texts: DataFrame, max_examples: int, seed: int
) -> pa.Table:
    """Return ``lang`` and ``views`` (n-gram counts of a text and its excerpts) in sample order."""
    language_counts = labelled_texts.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise RefusedInputError(f"the labels name more than {MAX_LANGUAGES} languages")
    fractions = [
        (lang, max_examples / len(language_counts) / count)
        for lang, count in language_counts
    ]
    fractions = create_small_dataframe(
        labelled_texts.sparkSession, fractions, "lang string, share double"
    )
    sampled_texts = (
        labelled_texts.join(broadcast(fractions), "lang")
        .withColumn("draw", expr(f"shiftrightunsigned(xxhash64({seed}, doc_id), 1)"))
        .withColumn("order", expr("draw / pow(2, 63) / share"))
        .filter("order < 1")
    )
    schema = f"order double, tie long, lang string, views array<{_NGRAM_COUNTS_SCHEMA}>"
    examples = map_slices(sampled_texts, _featurize_texts_and_excerpts, schema).filter(
        "size(views) > 0"
    )
    return examples.orderBy("order", "tie", "lang").limit(max_examples).toArrow()


def _featurize_texts_and_excerpts(rows: pa.RecordBatch) -> Columns:
    views = []
    for text, seed in zip(
        to_utf8_bytes(rows["text"]), rows["draw"].to_pylist(), strict=True
    ):
        words = _words(text)
        rng = np.random.default_rng(seed)
        excerpts = [
            words[rng.integers(len(words) - length) :][:length]
            for length in EXCERPT_WORDS
            if length < len(words)
        ]
        ngram_counts = map(_count_ngrams, [words, *excerpts] if words else [])
        views.append(
            [(features, counts.astype(np.int32)) for features, counts in ngram_counts]
        )
    return rows["order"], rows["text_hash"], rows["lang"], views
