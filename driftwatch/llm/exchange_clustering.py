"""Word clustering with the exchange algorithm (Kneser and Ney, 1993).

Each word in turn is reassigned to the class that maximizes the likelihood of the class bigram
model of Brown et al. (1992). Sweeps repeat until few assignments change.
"""

import numpy as np

from driftwatch.llm.arrays import lengths_to_offsets, distinct_numbers

CONVERGENCE_THRESHOLD = 0.01

# A gain below this fraction of the largest likelihood term may be floating-point error.
_ROUNDING_TOLERANCE = 1e-14


def count_class_bigrams(
    bigrams: np.ndarray, assignment: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(num_classes)[assignment]
    return membership.T @ bigrams @ membership


def run_exchange_clustering(
    bigrams: np.ndarray, num_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign a class to each word of a bigram count matrix. Class 0 is reserved for word 0."""
    counts = bigrams.sum(axis=0)
    by_frequency = 1 + np.argsort(-counts[1:], kind="stable")
    assignment = np.zeros(len(bigrams), np.int64)
    assignment[by_frequency] = 1 + np.arange(len(by_frequency)) % (num_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, assignment, num_classes)
    for _ in range(max_sweeps):
        prev_assignment = assignment.copy()
        for word in by_frequency[counts[by_frequency] > 0]:
            _reassign_word(word, bigrams, assignment, class_bigrams)
        if (
            counts[assignment != prev_assignment].sum()
            <= CONVERGENCE_THRESHOLD * counts.sum()
        ):
            break
    return assignment


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Compute the class-dependent part of the log likelihood from class bigram counts."""
    return _x_log_x(class_bigrams).sum() - sum(
        _x_log_x(class_bigrams.sum(axis=axis)).sum() for axis in (0, 1)
    )


def best_classes(
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_counts: np.ndarray,
    assignment: np.ndarray,
    class_bigrams: np.ndarray,
) -> np.ndarray:
    """Return the best class for each word, holding all other assignments fixed.

    `next_counts` and `prev_counts` count each word's neighbours by class, excluding bigrams of the
    word with itself, which are in `self_counts`. Text boundaries ensure that no row is all zeros.
    """
    words = np.arange(len(assignment))
    class_totals = class_bigrams.sum(axis=1)
    word_totals = next_counts.sum(axis=1) + self_counts
    unique_totals, inverse = np.unique(word_totals, return_inverse=True)
    gains = (-2 * _x_log_x_delta(class_totals, unique_totals[:, None])).take(
        inverse, axis=0
    )
    gains[words, assignment] = -2 * _x_log_x_delta(
        class_totals[assignment] - word_totals, word_totals
    )

    word, target, added = _nonzero_entries(
        next_counts + prev_counts + self_counts[:, None]
    )
    gains[word, target] += _x_log_x_delta(
        class_bigrams.diagonal()[target] - added * (target == assignment[word]), added
    )
    gains += _off_diagonal_gains(next_counts, prev_counts, assignment, class_bigrams)
    gains += _off_diagonal_gains(prev_counts, next_counts, assignment, class_bigrams.T)

    best = 1 + gains[:, 1:].argmax(axis=1)
    tolerance = 1e-9 + _ROUNDING_TOLERANCE * _x_log_x(class_bigrams.sum())
    return np.where(
        gains[words, best] > gains[words, assignment] + tolerance, best, assignment
    )


def _off_diagonal_gains(
    context_counts: np.ndarray,
    reverse_counts: np.ndarray,
    assignment: np.ndarray,
    class_bigrams: np.ndarray,
) -> np.ndarray:
    """Compute each word's off-diagonal gain per class row, after removing it from its class."""
    num_classes, (word, context_class, counts) = len(class_bigrams), _nonzero_entries(
        context_counts
    )
    # Most counts are small, so only a few distinct (count, class) pairs need logarithms.
    unique_pairs, inverse = distinct_numbers(
        counts.astype(np.int64) * num_classes + context_class
    )
    increments, columns = np.divmod(unique_pairs, num_classes)
    terms = (
        _x_log_x(class_bigrams.T[columns] + increments[:, None])
        - _x_log_x(class_bigrams.T)[columns]
    )
    terms[np.arange(len(unique_pairs)), columns] = 0
    gains = _segment_row_sums(
        terms, inverse, np.bincount(word, minlength=len(assignment))
    )

    # Account for removing the word's bigrams from the row and column of its current class.
    source = assignment[word]
    same_class = np.flatnonzero(context_class == source)
    entry, target, removed = _nonzero_entries(reverse_counts[word[same_class]])
    base = class_bigrams[target, source[same_class[entry]]]
    added = counts[same_class[entry]]
    gains[word[same_class[entry]], target] += _x_log_x_delta(
        base - removed, added
    ) - _x_log_x_delta(base, added)
    reinsertion_gains = _x_log_x_delta(
        class_bigrams[source, context_class] - counts, counts
    )
    reinsertion_gains[same_class] = 0
    gains[np.arange(len(assignment)), assignment] = np.bincount(
        word, reinsertion_gains, len(assignment)
    )
    return gains


def _segment_row_sums(
    rows: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum `rows[indices]` per segment, processing one position at a time across all segments."""
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    totals = np.zeros((len(lengths), rows.shape[1]))
    for position, num_active in enumerate(
        len(lengths) - np.bincount(lengths).cumsum()[:-1]
    ):
        totals[:num_active] += rows.take(
            indices.take(starts[:num_active] + position), axis=0
        )
    result = np.empty_like(totals)
    result[order] = totals
    return result


def _nonzero_entries(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of the positive counts."""
    flat_idx = np.flatnonzero(counts > 0)
    rows = flat_idx // counts.shape[1]
    return rows, flat_idx - rows * counts.shape[1], counts.take(flat_idx)


def _reassign_word(
    word: int, bigrams: np.ndarray, assignment: np.ndarray, class_bigrams: np.ndarray
) -> None:
    """Move a word to its best class, updating `assignment` and `class_bigrams` in place."""
    source = assignment[word]
    self_count = bigrams[word, word]
    next_counts = np.bincount(assignment, bigrams[word], len(class_bigrams))
    prev_counts = np.bincount(assignment, bigrams[:, word], len(class_bigrams))
    next_counts[source] -= self_count
    prev_counts[source] -= self_count

    def update_counts(class_id: int, sign: int) -> None:
        class_bigrams[class_id] += sign * next_counts
        class_bigrams[:, class_id] += sign * prev_counts
        class_bigrams[class_id, class_id] += sign * self_count

    update_counts(source, -1)
    base = _x_log_x(class_bigrams)
    row_gains = _x_log_x(class_bigrams + next_counts) - base
    column_gains = _x_log_x(class_bigrams + prev_counts[:, None]) - base
    gains = (
        row_gains.sum(axis=1)
        + column_gains.sum(axis=0)
        - (row_gains + column_gains).diagonal()
        + _x_log_x_delta(
            class_bigrams.diagonal(), next_counts + prev_counts + self_count
        )
        - _x_log_x_delta(
            class_bigrams.sum(axis=1) + prev_counts, next_counts.sum() + self_count
        )
        - _x_log_x_delta(
            class_bigrams.sum(axis=0) + next_counts, prev_counts.sum() + self_count
        )
    )
    best = 1 + gains[1:].argmax()
    assignment[word] = best if gains[best] > gains[source] + 1e-9 else source
    update_counts(assignment[word], 1)


def _x_log_x_delta(counts: np.ndarray, added: np.ndarray | float) -> np.ndarray:
    return _x_log_x(counts + added) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
