"""Exchange clustering of a bigram matrix, or of a distributed table of bigrams.

See Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering" (1998).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from martkit.llm.bigrams import iter_contexts, aggregate_bigrams_by_group

SCORING_BATCH_SIZE = 2048
# Most word-class co-occurrence counts are this small; each value is scored in one matrix product.
COMMON_COUNTS = (1, 2, 3)


def aggregate_bigrams_by_class(
    bigrams: np.ndarray, classes: np.ndarray, count: int
) -> np.ndarray:
    """Sum the bigram counts, grouped by the classes of both words."""
    class_word_counts = np.zeros((count, len(classes)))
    np.add.at(class_word_counts, classes, bigrams)
    return np.array([np.bincount(classes, row, count) for row in class_word_counts])


def exchange_classes(bigrams: np.ndarray, count: int, sweeps: int) -> np.ndarray:
    """Reassign each word to its maximum-likelihood class, until convergence or `sweeps` passes.

    Classes are initialized round-robin in order of word frequency. Class 0 is reserved for word 0,
    the text boundary. Every word's row and column sums must be equal, which holds when each text
    starts and ends with the boundary.
    """
    word_counts = bigrams.sum(axis=1)
    by_frequency = 1 + np.argsort(-word_counts[1:], kind="stable")
    classes = np.zeros(len(word_counts), np.int64)
    classes[by_frequency] = 1 + np.arange(len(by_frequency)) % (count - 1)
    pairs = aggregate_bigrams_by_class(bigrams, classes, count)
    for _ in range(sweeps):
        previous_classes = classes.copy()
        for word in by_frequency[word_counts[by_frequency] > 0]:
            _reassign_word(word, bigrams, classes, pairs)
        if np.array_equal(previous_classes, classes):
            break
    return classes


def exchange_classes_distributed(
    bigrams: DataFrame, classes: np.ndarray, count: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Refine word `classes` on a `build_bigram_table` result; return them and their bigram counts.

    In each sweep, the executors find every word's best class from its own contexts. Moves that help
    individually may hurt in combination, so every second move is deferred until likelihood improves.
    """
    pairs = aggregate_bigrams_by_group(bigrams, classes, count)
    for _ in range(sweeps):
        classes_bc = bigrams.sparkSession.sparkContext.broadcast(classes)
        moves = bigrams.mapInArrow(
            partial(_propose_moves, classes_bc, pairs), "word int, target smallint"
        )
        words, targets = (
            column.to_numpy() for column in moves.toArrow().sort_by("word").columns
        )
        classes_bc.destroy()
        while len(words):
            candidate_classes = classes.copy()
            candidate_classes[words] = targets
            candidate_pairs = aggregate_bigrams_by_group(
                bigrams, candidate_classes, count
            )
            if _log_likelihood(candidate_pairs) > _log_likelihood(pairs):
                classes = candidate_classes
                pairs = candidate_pairs
                break
            words, targets = words[1::2], targets[1::2]
        if not len(words):
            break
    return classes, pairs


def _propose_moves(
    shared: Broadcast, pairs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    classes = shared.value
    num_classes = len(pairs)
    pairs = pairs.astype(float)
    for batch in batches:
        for word_ids, sides, neighbours, counts in iter_contexts(batch, len(classes)):
            is_group_start = np.append(True, word_ids[1:] != word_ids[:-1])
            words = word_ids[is_group_start]
            rows = np.cumsum(is_group_start) - 1
            # Each side has an extra bin for self-bigrams (a word followed by itself).
            bins = (2 * rows + sides) * (num_classes + 1)
            bins += np.where(
                word_ids == neighbours, np.int64(num_classes), classes[neighbours]
            )
            context_counts = np.bincount(
                bins, counts, 2 * len(words) * (num_classes + 1)
            )
            context_counts = context_counts.reshape(len(words), 2, num_classes + 1)
            for start in range(0, len(words), SCORING_BATCH_SIZE):
                chunk = slice(start, start + SCORING_BATCH_SIZE)
                current = classes[words[chunk]]
                best = _best_classes(context_counts[chunk], current, pairs).astype(
                    np.int16
                )
                moved_words = words[chunk][best != current].astype(np.int32)
                yield pa.record_batch(
                    {"word": moved_words, "target": best[best != current]}
                )


def _best_classes(
    context_counts: np.ndarray, current: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return the class `_reassign_word` would choose for each word if no other word moved.

    Logarithms are computed only for classes that co-occur with a word, and reused for equal counts.
    """
    right = context_counts[:, 0, :-1]
    left = context_counts[:, 1, :-1]
    self_counts = context_counts[:, 0, -1]
    totals = context_counts[:, 0].sum(axis=1)
    current_idx = (np.arange(len(current)), current)
    gain = np.zeros(right.shape)
    current_gain = np.zeros(len(current))
    for side, opposite, matrix in ((right, left, pairs.T), (left, right, pairs)):
        cross_class = side.copy()
        cross_class[current_idx] = 0
        gain += _total_x_log_x_delta(matrix, cross_class)
        words, class_ids = np.nonzero(cross_class > 0)
        current_gain -= np.bincount(
            words,
            _x_log_x_delta(
                matrix[class_ids, current[words]], -cross_class[words, class_ids]
            ),
            len(current),
        )
        # Exclude the word's own counts from the row of its current class.
        same_class = np.flatnonzero(side[current_idx])
        gain[same_class] += _x_log_x_delta(
            matrix[current[same_class]] - opposite[same_class],
            side[current_idx][same_class, None],
        )

    # A diagonal entry receives the row and column updates together.
    overlap = words, class_ids = np.nonzero(
        (right > 0) & (left > 0) | (self_counts > 0)[:, None]
    )
    diagonal = pairs.diagonal()
    class_totals = pairs.sum(axis=1)
    gain[overlap] += _x_log_x_delta(
        diagonal[class_ids] + right[overlap], left[overlap] + self_counts[words]
    )
    gain[overlap] -= _x_log_x_delta(diagonal[class_ids], left[overlap])
    unique_totals, inverse = np.unique(totals, return_inverse=True)
    gain -= (2 * _x_log_x_delta(class_totals, unique_totals[:, None]))[inverse]
    current_gain -= _x_log_x_delta(
        diagonal[current], -(right[current_idx] + left[current_idx] + self_counts)
    )
    gain[current_idx] = current_gain + 2 * _x_log_x_delta(
        class_totals[current], -totals
    )
    best = 1 + gain[:, 1:].argmax(axis=1)
    return np.where(
        (gain[current_idx[0], best] > gain[current_idx] + 1e-9 * totals)
        & (current > 0),
        best,
        current,
    )


def _total_x_log_x_delta(matrix: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """For each word, sum `_x_log_x_delta` over the matrix rows, using its increment for each row."""
    gain = sum(
        (increments == n).astype(float) @ _x_log_x_delta(matrix, n)
        for n in COMMON_COUNTS
    )
    words, class_ids = np.nonzero(increments > COMMON_COUNTS[-1])
    keys = increments[words, class_ids].astype(np.int64) * len(matrix) + class_ids
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    deltas = _x_log_x_delta(
        matrix[unique_keys % len(matrix)], (unique_keys // len(matrix))[:, None]
    )
    for class_id in np.unique(class_ids):
        gain[words[class_ids == class_id]] += deltas[inverse[class_ids == class_id]]
    return gain


def _reassign_word(
    word: int, bigrams: np.ndarray, classes: np.ndarray, pairs: np.ndarray
) -> None:
    """Reassign a word to its best class, updating `classes` and `pairs` in place."""
    current = classes[word]
    self_count = bigrams[word, word]
    right = np.bincount(classes, bigrams[word], len(pairs))
    left = np.bincount(classes, bigrams[:, word], len(pairs))
    total = right.sum()
    right[current] -= self_count
    left[current] -= self_count

    def update_counts(target: int, sign: int) -> None:
        pairs[target] += sign * right
        pairs[:, target] += sign * left
        pairs[target, target] += sign * self_count

    update_counts(current, -1)
    baseline = _x_log_x(pairs)
    diagonal = pairs.diagonal()
    class_totals = pairs.sum(axis=1) + left
    gain = (_x_log_x(pairs + right) - baseline).sum(axis=1)
    gain += (_x_log_x(pairs + left[:, None]) - baseline).sum(axis=0)
    # A diagonal entry receives the row and column updates together.
    gain += _x_log_x(diagonal + right + left + self_count) + _x_log_x(diagonal)
    gain -= _x_log_x(diagonal + right) + _x_log_x(diagonal + left)
    gain -= 2 * (_x_log_x(class_totals + total) - _x_log_x(class_totals))
    best = 1 + gain[1:].argmax()
    if gain[best] > gain[current] + 1e-9 * total:
        classes[word] = best
    update_counts(classes[word], 1)


def _log_likelihood(pairs: np.ndarray) -> float:
    return _x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=1)).sum()


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
