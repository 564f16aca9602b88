"""Text quality scoring with two heuristic filters and a calibrated hashed n-gram classifier."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.llm.batches import apply_arrow_udf, lengths_to_offsets
from logtimeline.llm.frames import expand_struct, unpack_row, pack_row
from logtimeline.llm.words import WHITESPACE_BYTES, WordBatch, dense_ids
from logtimeline.workspace import delete_materialized, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

KEEP_PROBABILITY = 0.5
HIGH_PROBABILITY = 0.9

WORD_NGRAMS = 2
CHARACTER_NGRAMS = 3
FEATURE_BITS = 17

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_FOLDS = 4
_ROWS_PER_TRAINING_TASK = 700


@dataclass(frozen=True)
class QualityModel:
    """Linear model: a text's log odds of being good are `intercept` plus each n-gram type's mean weight."""

    weights: np.ndarray
    intercept: float


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4_000
) -> QualityModel:
    """Fit a logistic regression to labelled documents and calibrate it on a 25% held-out split.

    Args:
        labels: `doc_id` and `quality`, 1 for good and 0 for bad. Other values, null ids and
            documents with conflicting labels are ignored.
        max_rows: maximum sample size. Documents are sampled by a hash of their id.

    Training uses only texts that pass the heuristic filters, since the rest are rejected regardless
    of their score. If the training set lacks either class, the model predicts its smoothed positive
    rate for every text. For an empty training set that is 0.5, so the model rejects nothing.
    """
    untrained = QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0)
    labelled_docs = _sample_labelled_documents(docs, labels, max_rows)
    sample = materialize(
        score_quality(
            labelled_docs.repartition(max_rows // _ROWS_PER_TRAINING_TASK + 1),
            untrained,
        )
        .filter(~F.col("base_failed"))
        .select("text", "label")
        .withColumn(
            "held_out", F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
        )
    )
    training = sample.filter(~F.col("held_out"))
    training_labels = [row.label for row in training.select("label").collect()]
    if len(set(training_labels)) < 2:
        odds = (training_labels.count(1) + 1) / (training_labels.count(0) + 1)
        model = QualityModel(untrained.weights, float(np.log(odds)))
    else:
        model = _calibrate_model(_fit_model(training), sample.filter("held_out"))
    delete_materialized(sample)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add document-level quality metrics and a keep/drop decision.

    Returns:
        One row per input row, including duplicates, with the columns below. Null and blank texts
        have counts of 0 and fail the filters. Empty input returns an empty DataFrame.

        - `n_words`, `word_chars`: number of words, and of code points in those words.
        - `n_symbols`: number of characters that are in `SYMBOLS`.
        - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
        - `n_repeat_words`: number of words covered by a word trigram that occurs more than once.
        - `base_failed`: the text has fewer than 50 words, or over half are in repeated trigrams.
        - `probability` that the text is good, and its `tier`: low, medium from 0.5, high from 0.9.
        - `kept`: the text passes the heuristic filters and its tier is not low.
    """
    probability = F.round(1 / (1 + F.exp(-F.col("log_odds"))), 6)
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    meets_threshold = probability >= KEEP_PROBABILITY
    tier = (
        F.when(probability >= HIGH_PROBABILITY, "high")
        .when(meets_threshold, "medium")
        .otherwise("low")
    )
    return unpack_row(
        _with_quality_metrics(docs, model),
        **{name: F.col(name) for name in _COUNT_COLUMNS},
        base_failed=base_failed,
        kept=~base_failed & meets_threshold,
        probability=probability,
        tier=tier,
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _fit_model(training: DataFrame) -> QualityModel:
    features = F.udf(_feature_vector, VectorUDT(), useArrow=False)(
        F.col("text").cast("binary")
    )
    estimator = LogisticRegression(regParam=0.1, maxIter=20)
    lr_model = estimator.fit(training.select(features.alias("features"), "label"))
    return QualityModel(
        lr_model.coefficients.toArray().astype(np.float32), lr_model.intercept
    )


def _calibrate_model(model: QualityModel, held_out: DataFrame) -> QualityModel:
    """Apply Platt scaling (Platt, "Probabilistic Outputs for Support Vector Machines")."""
    scored = (
        _with_quality_metrics(held_out, model).select("log_odds", "row.label").collect()
    )
    if len({row.label for row in scored}) < 2:
        return model
    log_odds, labels = np.array(sorted(scored)).T
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([log_odds, np.ones(len(labels))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (predicted - targets))
    slope, bias = coefficients.tolist()
    return QualityModel(model.weights * slope, model.intercept * slope + bias)


def _with_quality_metrics(docs: DataFrame, model: QualityModel) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS) + ", log_odds double"
    return docs.select(
        pack_row(),
        expand_struct(
            apply_arrow_udf(
                partial(_compute_quality_metrics, model=model), schema, "text"
            )
        ),
    )


def _compute_quality_metrics(texts: pa.Array, model: QualityModel) -> list:
    words = WordBatch(texts)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in words.texts
    )
    return [
        words.counts,
        [
            len(text.translate(None, WHITESPACE_BYTES + _CONTINUATION_BYTES))
            for text in words.texts
        ],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in words.texts],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(words),
        _log_odds(words, model),
    ]


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    text_indices, _ = words.locate(starts)
    window_ids = dense_ids(
        text_indices * len(words) + words.window_ids(REPEAT_WINDOW)[starts]
    )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return np.diff(lengths_to_offsets(covered)[words.bounds])


def _log_odds(words: WordBatch, model: QualityModel) -> np.ndarray:
    log_odds = np.full(len(words.counts), model.intercept)
    for features, starts, counts in _ngrams(words):
        weights = np.pad(model.weights.take(features), (0, 1))
        bounds = np.column_stack([starts, starts + counts]).ravel()
        sums = np.add.reduceat(weights, bounds, dtype=np.float64)[::2]
        log_odds += np.where(counts > 0, sums / np.maximum(counts, 1), 0)
    return log_odds


def _feature_vector(text: bytes) -> SparseVector:
    feature_groups = [
        features[: counts[0]]
        for features, _, counts in _ngrams(WordBatch(pa.array([text])))
    ]
    features, inverse = np.unique(np.concatenate(feature_groups), return_inverse=True)
    frequencies = np.concatenate(
        [np.ones(len(group)) / len(group) for group in feature_groups]
    )
    return SparseVector(1 << FEATURE_BITS, features, np.bincount(inverse, frequencies))


def _ngrams(words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield hashed feature indices, with per-text start offsets and counts, for each n-gram type."""
    for n in range(1, WORD_NGRAMS + 1):
        features = (words.window_hashes(n) >> (64 - FEATURE_BITS)).astype(np.uint32)
        yield features, words.bounds[:-1], np.maximum(words.counts - n + 1, 0)

    normalised_texts = words.phrases(words.bounds[:-1], words.bounds[1:])
    texts = [text.decode(errors="replace") for text in normalised_texts]
    lengths = np.array([len(text) for text in texts])
    bounds = lengths_to_offsets(lengths)
    code_points = np.frombuffer(
        "".join([*texts, " " * CHARACTER_NGRAMS]).encode("utf-32-le"), "<u4"
    )
    hashes = np.ones(bounds[-1], np.uint32)
    for n in range(1, CHARACTER_NGRAMS + 1):
        hashes += code_points[n - 1 : n - 1 + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        yield hashes >> (32 - FEATURE_BITS), bounds[:-1], np.maximum(lengths - n + 1, 0)
