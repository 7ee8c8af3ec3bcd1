"""Toxicity scoring with positive-unlabelled (PU) learning from confirmed toxic documents.

No document is assumed to be a negative. The negative-class risk is estimated as the risk on the
unlabelled corpus minus the contribution of its positives, and is constrained to be non-negative
(nnPU; Kiryo et al., 2017). One classifier is trained per shard, and their weights are averaged.

The features are words and prefix stems that are significantly more frequent in the positives than
in the whole corpus. A score depends only on the document's text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.batches import (
    TokenizedTexts,
    to_byte_buffer,
    from_byte_buffer,
    slices,
    with_arrow_columns,
)
from meterbook.llm.columns import row_key, text_or_empty
from meterbook.llm.training import (
    Adam,
    bounded_sample,
    fit_in_shards,
    log_odds,
    sigmoid,
)
from meterbook.operators.bloom import apply_bloom_filter
from meterbook.sinks.scratch import materialize

_STEM_LENGTHS = (4, 5, 6)

# Term counts in longer texts are normalised to this many words, so chance matches do not add up.
_PASSAGE_WORDS = 200

# Caps one text's contribution to a term's count during feature selection.
_MAX_TERM_COUNT = 3

# Maps every non-alphanumeric ASCII byte to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class PuTrainingConfig:
    """Hyperparameters for PU training. The unlabelled documents are never subsampled.

    Attributes:
        max_positives: Maximum number of positive examples to use.
        min_evidence: Minimum log-likelihood ratio for a term to be selected as a feature.
        sparsity: L1 penalty per unit of weight, measured in misclassified positives.
        shard_rows: Number of unlabelled documents per classifier.
        steps: Number of gradient steps per classifier.
    """

    max_positives: int = 20_000
    min_evidence: float = 3.5
    sparsity: float = 0.02
    shard_rows: int = 100_000
    steps: int = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over log term frequencies. Stems are marked with a trailing ``*``."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            sigmoid(
                _TermCountMatrix.of_texts(texts, self.terms).odds(self.weights)
                + self.bias
            )
        ]


def train_toxicity_model(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    config: PuTrainingConfig = PuTrainingConfig(),
) -> ToxicityModel:
    """Train on the ``doc_id`` values in ``positive_ids``, with all of ``docs`` as unlabelled data.

    ``prior`` is the fraction of toxic documents in the corpus. Null, duplicate and unmatched ids
    are ignored. If no term is selected, e.g. without positives, every score equals the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    sampled_ids = bounded_sample(
        positive_ids.select("doc_id").dropna().distinct(), config.max_positives
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    positives = materialize(
        texts.join(F.broadcast(sampled_ids), "doc_id").distinct(), "confirmed"
    )
    terms = _select_informative_terms(positives, texts, prior, config)
    if not len(terms):
        return ToxicityModel(terms, np.zeros(0), log_odds(prior))

    def vectorize(df: DataFrame) -> DataFrame:
        return with_arrow_columns(
            df.select(F.xxhash64(row_key()).alias("draw"), "text"),
            [text_or_empty()],
            lambda batch: _TermCountMatrix.of_texts(batch, terms).as_lists(),
            "terms array<int>, values array<double>",
        ).drop("text")

    positive_features = _TermCountMatrix.of_lists(
        vectorize(positives).toArrow().sort_by("draw")
    )
    weights = fit_in_shards(
        materialize(vectorize(texts), "term-counts"),
        config.shard_rows,
        lambda shard: _fit_nnpu(
            positive_features, _TermCountMatrix.of_lists(shard), prior, config
        ),
    )
    return ToxicityModel(terms, weights[:-1], weights[-1])


def with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column in [0, 1]. Null or empty texts get the model's minimum score."""
    return with_arrow_columns(docs, [text_or_empty()], model.scores, "score double")


@dataclass(frozen=True)
class _TermCountMatrix:
    """A sparse document-term matrix with ``size`` rows, in COO format and sorted by row."""

    size: int
    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, terms: pa.Array) -> _TermCountMatrix:
        words = _words(texts)
        term_lookup = (
            pc.index_in(_words_and_stems(words.distinct), terms)
            .fill_null(-1)
            .to_numpy()
        )
        coords = []
        for word_to_term in np.split(term_lookup, 1 + len(_STEM_LENGTHS)):
            term_ids = word_to_term[words.index]
            coords.append(words.row[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
        coords, counts = np.unique(np.concatenate(coords), return_counts=True)
        length_norm = np.maximum(1, np.bincount(words.row) / _PASSAGE_WORDS)[
            coords >> 32
        ]
        return cls(
            len(texts),
            coords >> 32,
            coords.astype(np.int32),
            np.log1p(counts / length_norm),
        )

    @classmethod
    def of_lists(cls, table: pa.Table) -> _TermCountMatrix:
        terms = table["terms"].combine_chunks()
        values = table["values"].combine_chunks()
        row_ids = pc.list_parent_indices(terms).to_numpy()
        return cls(
            len(table), row_ids, terms.flatten().to_numpy(), values.flatten().to_numpy()
        )

    def as_lists(self) -> list[pa.Array]:
        offsets = np.searchsorted(self.row, np.arange(self.size + 1)).astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.term, self.value)
        ]

    def odds(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.term] * self.value, self.size)

    def gradient(self, logit_grad: np.ndarray, num_terms: int) -> np.ndarray:
        """Backpropagate per-row logit gradients to the weights, with the bias gradient last."""
        weight_grad = np.bincount(
            self.term, logit_grad[self.row] * self.value, num_terms
        )
        return np.append(weight_grad, logit_grad.sum())


def _words(texts: pa.Array) -> TokenizedTexts:
    data, offsets = to_byte_buffer(texts)
    return TokenizedTexts.split(
        from_byte_buffer(_BYTE_NORMALIZATION_TABLE[data], offsets, pa.string())
    )


def _words_and_stems(words: pa.Array) -> pa.Array:
    """Return the lowercased words, then their stems of each length (null if a word is too short)."""
    lowercased = pc.utf8_lower(words)
    stems = [
        pc.if_else(
            pc.greater(pc.utf8_length(lowercased), length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(lowercased, 0, length), "*", ""
            ),
            None,
        )
        for length in _STEM_LENGTHS
    ]
    return pa.concat_arrays([lowercased, *stems])


def _count_terms_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield document frequency (``holders``) and capped term frequency (``mentions``) per slice."""
    for texts in (
        batch["text"][chunk] for batch in batches for chunk in slices(batch["text"])
    ):
        terms = _words_and_stems(_words(texts).distinct).drop_null().unique()
        counts = _TermCountMatrix.of_texts(texts, terms)
        doc_freq = np.zeros(len(terms), np.int64)
        term_freq = np.zeros(len(terms))
        np.add.at(doc_freq, counts.term, 1)
        np.add.at(
            term_freq, counts.term, np.minimum(np.expm1(counts.value), _MAX_TERM_COUNT)
        )
        yield pa.record_batch(
            {"term": terms, "holders": doc_freq, "mentions": term_freq}
        )


def _compute_term_stats(texts: DataFrame) -> DataFrame:
    return texts.select("text").mapInArrow(
        _count_terms_in_batches, "term string, holders long, mentions double"
    )


def _select_informative_terms(
    positives: DataFrame, corpus: DataFrame, prior: float, config: PuTrainingConfig
) -> pa.Array:
    """Select terms that are overrepresented in the positives and have P(toxic | term) > 0.5.

    Every term found in at least two positives is tested on the executors, and all that pass are
    collected to the driver.
    """
    positive_stats = (
        _compute_term_stats(positives)
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"), F.sum("mentions").alias("seen"))
        .filter("holders > 1")
    )
    candidates = materialize(positive_stats, "candidate-terms")
    term_hash = F.xxhash64("term")
    if candidates.isEmpty():
        return pa.array([], pa.string())
    corpus_stats = (
        apply_bloom_filter(
            _compute_term_stats(corpus), candidates.select(term_hash), term_hash
        )
        .groupBy("term")
        .agg((F.sum("mentions") * positives.count() / corpus.count()).alias("expected"))
    )
    observed = F.col("seen")
    expected = F.col("expected")
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    is_informative = (log_likelihood_ratio >= config.min_evidence) & (
        prior * observed / expected > 0.5
    )
    selected = (
        candidates.join(corpus_stats, "term").filter(is_informative).select("term")
    )
    return selected.toArrow().sort_by("term")["term"].combine_chunks()


def _fit_nnpu(
    positive: _TermCountMatrix,
    unlabelled: _TermCountMatrix,
    prior: float,
    config: PuTrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative PU risk under the sigmoid loss. The last weight is the bias.

    When the estimated negative-class risk falls below zero, the model is overfitting the positives,
    so the step does gradient ascent on that risk instead. Term weights are clipped at zero, so a
    term can only increase a score.
    """
    num_terms = positive.term.max() + 1
    sample_weight = prior / positive.size
    weights = np.append(np.zeros(num_terms), log_odds(prior))
    optimiser = Adam([weights])
    for step in range(config.steps):
        pos_probs, unl_probs = (
            sigmoid(x.odds(weights) + weights[-1]) for x in (positive, unlabelled)
        )
        pos_grad = positive.gradient(
            sample_weight * pos_probs * (1 - pos_probs), num_terms
        )
        neg_grad = (
            unlabelled.gradient(unl_probs * (1 - unl_probs) / len(unl_probs), num_terms)
            - pos_grad
        )
        neg_risk = unl_probs.mean() - prior * pos_probs.mean()
        grad = neg_grad - pos_grad if neg_risk >= 0 else -neg_grad
        grad[:-1] += config.sparsity * sample_weight
        optimiser.step([grad], 0.3 * (1 - step / config.steps))
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights
