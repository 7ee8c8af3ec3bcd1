"""Document quality scoring with two co-trained classifiers (Blum and Mitchell, 1998).

One classifier uses only text statistics, the other only page metadata. Both are first fitted on
the labelled documents; then, for several rounds, each pseudo-labels its most confident unlabelled
documents for the other. Co-training runs on every shard of the corpus and the weights are averaged.
Each view is calibrated on held-out labels, and the two are combined as independent evidence, so
an uninformative view has little effect on the score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.llm.batches import TokenizedTexts, to_byte_buffer, with_arrow_columns
from meterbook.llm.columns import row_key, text_or_empty
from meterbook.llm.frames import unique_column_name
from meterbook.llm.training import (
    clean_binary_labels,
    bounded_sample,
    fit_in_shards,
    fit_logistic,
    log_odds,
    sigmoid,
)
from meterbook.sinks.scratch import materialize

# Character classes. Non-ASCII bytes map to the first class, and unlisted bytes to an extra class.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " \t\r", "\n", ".,;:?'\"()-")
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars),
            len(_CHAR_CLASSES),
        )
        for b in range(128)
    ]
    + [0] * 128,
    np.uint8,
)

# Knots of the piecewise linear encoding applied to each statistic. All statistics lie in [0, 1].
_KNOTS = np.array([0, 0.02, 0.06, 0.15, 0.3, 0.5, 0.7, 0.85, 1])

# Number of feature hashing buckets per categorical metadata column.
_HASH_BUCKETS = 64

# Every Nth labelled document is held out for calibration.
_CALIBRATION_STEP = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. All unlabelled documents are used.

    Attributes:
        categories: Categorical metadata columns. Null is treated as its own category.
        length: Metadata column holding the page length. Null is treated as zero.
        max_labelled: Maximum number of labelled documents to use.
        shard_rows: Number of unlabelled documents per shard. Each shard fits a classifier pair.
        exchanges: Number of co-training rounds.
        share: Fraction of a shard that each classifier may pseudo-label per round.
        confidence: Minimum predicted probability required to assign a pseudo-label.
    """

    categories: Sequence[str] = ("lang", "source")
    length: str = "n_chars"
    max_labelled: int = 16_000
    shard_rows: int = 25_000
    exchanges: int = 3
    share: float = 0.1
    confidence: float = 0.98

    def metadata(self) -> Column:
        """Return an array of each categorical column's hashed feature index, then the length."""
        feature_indices = (
            i * _HASH_BUCKETS + F.pmod(F.xxhash64(name), F.lit(_HASH_BUCKETS))
            for i, name in enumerate(self.categories)
        )
        return F.array(
            *feature_indices, F.greatest(F.col(self.length).cast("long"), F.lit(0))
        )


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights for the text and metadata views, plus the prior log-odds."""

    training: CoTrainingConfig
    weights: Sequence[np.ndarray] | None
    prior_odds: float

    def scores(self, texts: pa.Array, metadata: pa.Array) -> list[np.ndarray]:
        """Return the combined, text-only and metadata-only probabilities of high quality."""
        if self.weights is None:
            return [np.full(len(texts), sigmoid(self.prior_odds))] * 3
        views = _text_features(compute_text_statistics(texts)), _metadata_features(
            _lists_to_matrix(metadata)
        )
        logits = [view @ weights for view, weights in zip(views, self.weights)]
        return [sigmoid(sum(logits) - self.prior_odds), *map(sigmoid, logits)]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train a quality model from ``labels`` (``doc_id``, ``quality``) for a subset of ``docs``.

    Null and conflicting labels are ignored. If the labelled documents do not include both classes,
    the model always predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    label_sample = bounded_sample(
        clean_binary_labels(labels, "quality"), config.max_labelled
    )
    input_df = docs.select(
        "doc_id",
        "text",
        F.xxhash64(row_key()).alias("draw"),
        config.metadata().alias("metadata"),
    )
    features_df = with_arrow_columns(
        input_df,
        [text_or_empty()],
        lambda texts: [list(compute_text_statistics(texts))],
        "statistics array<float>",
    )
    examples = materialize(
        features_df.drop("text").join(F.broadcast(label_sample), "doc_id", "left"),
        "quality-views",
    )
    labelled = examples.filter(F.col("label").isNotNull()).dropDuplicates(["doc_id"])
    labelled = labelled.toArrow().sort_by(
        [("label", "ascending"), ("draw", "ascending")]
    )
    targets = labelled["label"].to_numpy()
    prior_odds = log_odds((targets.sum() + 1) / (len(targets) + 2))
    if len(np.unique(targets)) < 2:
        return QualityModel(config, None, prior_odds)

    is_held_out = np.arange(1, len(targets) + 1) % _CALIBRATION_STEP == 0
    seed_examples = labelled.filter(~is_held_out)
    averaged_weights = fit_in_shards(
        examples,
        config.shard_rows,
        lambda shard: _co_train(seed_examples, shard, config),
    )
    views = _build_feature_views(labelled)
    calibrated_weights = [
        _calibrate_weights(weights, view[is_held_out], targets[is_held_out])
        for view, weights in zip(views, np.split(averaged_weights, [views[0].shape[1]]))
    ]
    return QualityModel(config, calibrated_weights, prior_odds)


def with_quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, ``text_score`` and ``metadata_score`` columns.

    Each is a probability of high quality. All statistics are zero for null or empty text.
    """
    inputs = [text_or_empty(), model.training.metadata()]
    return with_arrow_columns(
        docs,
        inputs,
        model.scores,
        "score double, text_score double, metadata_score double",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, preserving all columns and duplicate rows."""
    score_col = unique_column_name(docs, "score")
    inputs = [text_or_empty(), model.training.metadata()]
    scored_df = with_arrow_columns(docs, inputs, model.scores, f"{score_col} double")
    return scored_df.filter(F.col(score_col) >= threshold).drop(score_col)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute character class, word shape, repetition and length statistics for each text."""
    n_texts, (data, offsets), words = (
        len(texts),
        to_byte_buffer(texts),
        TokenizedTexts.split(texts),
    )
    n_classes = len(_CHAR_CLASSES) + 1
    bin_indices = (
        np.repeat(np.arange(n_texts) * n_classes, np.diff(offsets))
        + _BYTE_TO_CHAR_CLASS[data]
    )
    class_counts = np.bincount(bin_indices, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )

    n_words = np.bincount(words.row, minlength=n_texts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.index]
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    has_previous = np.diff(words.row, prepend=-1) == 0
    previous_ids = np.where(has_previous, np.roll(words.index, 1), len(words.distinct))
    word_features = [
        np.minimum(word_lengths / 20, 1),
        word_lengths <= 3,
        ~has_letter[words.index],
        words.index == previous_ids,
    ]
    totals = [np.bincount(words.row, values, n_texts) for values in word_features]
    base = len(words.distinct) + 1
    for ngram_ids in (words.index, previous_ids.astype(np.int64) * base + words.index):
        sorted_keys = np.sort(words.row * base**2 + ngram_ids)
        totals.append(
            np.bincount(
                sorted_keys[1:][np.diff(sorted_keys) == 0] // base**2, minlength=n_texts
            )
        )

    word_ratios = np.column_stack(totals) / np.maximum(n_words, 1)[:, None]
    columns = [
        class_counts / np.maximum(np.diff(offsets), 1)[:, None],
        word_ratios,
        _log_scale(n_words),
    ]
    return np.column_stack(columns).astype(np.float32)


def _log_scale(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1.0 + counts) / 20, 1)


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _text_features(statistics: np.ndarray) -> np.ndarray:
    """Return an intercept column followed by the piecewise linear encoding of each statistic."""
    ramps = np.clip((statistics[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1)
    return np.column_stack(
        [np.ones(len(statistics)), ramps.reshape(len(statistics), -1)]
    )


def _metadata_features(metadata: np.ndarray) -> np.ndarray:
    one_hot = np.zeros((len(metadata), (metadata.shape[1] - 1) * _HASH_BUCKETS))
    np.put_along_axis(one_hot, metadata[:, :-1], 1, axis=1)
    return np.column_stack([_text_features(_log_scale(metadata[:, -1:])), one_hot])


def _build_feature_views(examples: pa.Table) -> list[np.ndarray]:
    return [
        _text_features(_lists_to_matrix(examples["statistics"].combine_chunks())),
        _metadata_features(_lists_to_matrix(examples["metadata"].combine_chunks())),
    ]


def _co_train(
    seed_examples: pa.Table, shard: pa.Table, config: CoTrainingConfig
) -> np.ndarray:
    """Co-train both views on one shard and return their concatenated weights.

    The total sample weight of the pseudo-labels never exceeds that of the true labels.
    """
    seed_views = _build_feature_views(seed_examples)
    shard_views = _build_feature_views(shard)
    targets = seed_examples["label"].to_numpy()
    is_unlabelled = shard["label"].is_null().to_numpy()
    pseudo_labels = np.full((2, len(shard)), np.nan)

    def fit_view(view: int) -> np.ndarray:
        rows = np.flatnonzero(~np.isnan(pseudo_labels[view]))
        sample_weights = np.ones(len(targets) + len(rows))
        sample_weights[len(targets) :] = min(1, len(targets) / max(1, len(rows)))
        features = np.vstack([seed_views[view], shard_views[view][rows]])
        labels = np.append(targets, pseudo_labels[view, rows])
        return fit_logistic(
            features, labels, sample_weights, np.zeros(features.shape[1])
        )

    weights = [fit_view(0), fit_view(1)]
    for _ in range(config.exchanges):
        for teacher, student in ((0, 1), (1, 0)):
            probability = sigmoid(shard_views[teacher] @ weights[teacher])
            for label, confidence in ((1, probability), (0, 1 - probability)):
                eligible = (
                    is_unlabelled
                    & np.isnan(pseudo_labels[student])
                    & (confidence >= config.confidence)
                )
                ranked_rows = np.flatnonzero(eligible)[
                    np.argsort(-confidence[eligible], kind="stable")
                ]
                quota = config.share * len(shard) * np.mean(targets == label)
                pseudo_labels[student, ranked_rows[: int(np.ceil(quota))]] = label
        weights = [fit_view(0), fit_view(1)]
    return np.concatenate(weights)


def _calibrate_weights(
    weights: np.ndarray, features: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Apply Platt scaling to the weights. With few labels, they remain almost unchanged."""
    design_matrix = np.column_stack([features @ weights, np.ones(len(targets))])
    slope, intercept = fit_logistic(
        design_matrix, targets, np.ones(len(targets)), np.array([1.0, 0.0])
    )
    return np.append(slope * weights[0] + intercept, slope * weights[1:])
