"""Exchange clustering for a class bigram model (Brown et al., 1992; Martin et al., 1998)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

# Log-likelihood gains below this threshold are treated as ties.
_GAIN_TOLERANCE = 1e-6


def count_class_bigrams(
    bigrams: np.ndarray, word_to_class: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate a matrix of unit bigram counts into a matrix of class bigram counts."""
    one_hot = np.eye(num_classes)[word_to_class]
    return one_hot.T @ bigrams @ one_hot


def run_exchange_clustering(
    bigrams: np.ndarray, num_classes: int, sweeps: int
) -> np.ndarray:
    """Assign a class to every unit. Class 0 is reserved for unit 0, the text boundary.

    Each unit in turn is removed from its class and reassigned to the one that maximises the bigram
    likelihood, so the likelihood never decreases. Ties are broken by the lowest class id.
    """
    unigrams = bigrams.sum(axis=1)
    transposed = np.ascontiguousarray(bigrams.T)
    by_frequency = 1 + np.argsort(-unigrams[1:], kind="stable")
    word_to_class = np.zeros(len(bigrams), np.int64)
    word_to_class[by_frequency] = 1 + np.arange(len(by_frequency)) % (num_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, word_to_class, num_classes)

    for _ in range(sweeps):
        previous = word_to_class.copy()
        for unit in by_frequency[unigrams[by_frequency] > 0]:
            old_class = word_to_class[unit]
            self_loops = bigrams[unit, unit]
            outgoing = np.bincount(word_to_class, bigrams[unit], num_classes)
            incoming = np.bincount(word_to_class, transposed[unit], num_classes)
            outgoing[old_class] -= self_loops
            incoming[old_class] -= self_loops
            _add_unit_counts(
                class_bigrams, old_class, -outgoing, -incoming, -self_loops
            )
            word_to_class[unit] = new_class = 1 + np.argmax(
                _log_likelihood_gains(class_bigrams, outgoing, incoming, self_loops)[1:]
            )
            _add_unit_counts(class_bigrams, new_class, outgoing, incoming, self_loops)
        if np.array_equal(previous, word_to_class):
            break
    return word_to_class


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the bigram log-likelihood, omitting terms that do not depend on the classes."""
    return _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=1)).sum()


def find_best_classes(
    class_bigrams: np.ndarray,
    current: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return each word's maximum-likelihood class, holding all other assignments fixed.

    ``outgoing`` and ``incoming`` count a word's successors and predecessors by class. They exclude
    bigrams of the word with itself, which are counted in ``self_loops``. A word keeps its
    ``current`` class on a tie, and the text boundary is never reassigned.
    """
    num_classes = len(class_bigrams)
    word_indices = np.arange(len(current))
    class_totals = class_bigrams.sum(axis=1)
    word_totals = outgoing.sum(axis=1) + self_loops
    distinct, inverse = np.unique(word_totals, return_inverse=True)
    gains = (-2 * _x_log_x_delta(class_totals, distinct[:, None]))[inverse]
    current_gains = -2 * _x_log_x_delta(
        class_totals[current] - word_totals, word_totals
    )

    for matrix, forward, backward in (
        (class_bigrams, outgoing, incoming),
        (class_bigrams.T, incoming, outgoing),
    ):
        # Most words share a few small counts, so compute deltas once per distinct (count, class).
        other_class, word = np.divmod(np.flatnonzero((forward > 0).T), len(current))
        count = forward[word, other_class]
        own_class = current[word]
        distinct, inverse = np.unique(
            count.astype(np.int64) * num_classes + other_class, return_inverse=True
        )
        deltas = _x_log_x_delta(
            matrix.T[distinct % num_classes], (distinct // num_classes)[:, None]
        )
        deltas[np.arange(len(distinct)), distinct % num_classes] = 0
        for start, end in pairwise(
            np.searchsorted(other_class, np.arange(num_classes + 1))
        ):
            gains[word[start:end]] += deltas[inverse[start:end]]
        reinsert_gains = _x_log_x_delta(
            matrix[own_class, other_class] - count, count
        ) * (other_class != own_class)
        current_gains += np.bincount(word, reinsert_gains, len(current))

        # Correct for cells that link the current and new class, which both lose and gain counts.
        overlap = np.flatnonzero(backward[word, own_class])
        cell = matrix[own_class[overlap], other_class[overlap]]
        added = backward[word[overlap], own_class[overlap]]
        gains[word[overlap], other_class[overlap]] += _x_log_x_delta(
            cell - count[overlap], added
        ) - _x_log_x_delta(cell, added)

    diagonal = class_bigrams.diagonal()
    intra_class = outgoing + incoming + self_loops[:, None]
    word, other_class = np.divmod(np.flatnonzero(intra_class > 0), num_classes)
    gains[word, other_class] += _x_log_x_delta(
        diagonal[other_class], intra_class[word, other_class]
    )
    current_gains += _x_log_x_delta(
        diagonal[current] - intra_class[word_indices, current],
        intra_class[word_indices, current],
    )
    gains[word_indices, current] = current_gains + _GAIN_TOLERANCE
    gains[:, 0] = -np.inf
    return np.where(current == 0, 0, gains.argmax(axis=1))


def _x_log_x_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + added) - _x_log_x(counts)


def _add_unit_counts(
    class_bigrams: np.ndarray,
    class_id: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    class_bigrams[class_id] += outgoing
    class_bigrams[:, class_id] += incoming
    class_bigrams[class_id, class_id] += self_loops


def _log_likelihood_gains(
    class_bigrams: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the log-likelihood gain from adding a unit with these bigram counts to each class."""
    baseline = _x_log_x(class_bigrams)
    diagonal = class_bigrams.diagonal()
    class_totals = class_bigrams.sum(axis=1) + incoming
    outgoing_gains = _x_log_x(class_bigrams + outgoing) - baseline
    incoming_gains = _x_log_x(class_bigrams + incoming[:, None]) - baseline
    return (
        outgoing_gains.sum(axis=1)
        - outgoing_gains.diagonal()
        + incoming_gains.sum(axis=0)
        - incoming_gains.diagonal()
        + _x_log_x(diagonal + outgoing + incoming + self_loops)
        - baseline.diagonal()
        - 2
        * (
            _x_log_x(class_totals + outgoing.sum() + self_loops)
            - _x_log_x(class_totals)
        )
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
