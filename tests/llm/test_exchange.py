"""Test that batch scoring assigns the same classes as per-word scoring with far fewer logarithms."""

import numpy as np

from martkit.llm import exchange


def test_rare_words_are_scored_using_only_cooccurring_classes(monkeypatch):
    n_words = 1500
    n_classes = 24
    rng = np.random.default_rng(3)
    tokens = rng.permutation(
        np.append(np.arange(n_words).repeat(3), rng.zipf(1.5, 900) % n_words)
    )
    bigrams = np.zeros((n_words, n_words))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    classes = np.append(0, rng.integers(1, n_classes, n_words - 1))
    class_bigrams = exchange.aggregate_bigrams_by_class(bigrams, classes, n_classes)
    expected = [0]
    for word in range(1, n_words):
        exchange._reassign_word(
            word, bigrams, reassigned := classes.copy(), class_bigrams.copy()
        )
        expected.append(reassigned[word])

    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    one_hot = np.eye(n_classes + 1)[classes]
    context_counts = np.stack(
        [off_diagonal @ one_hot, off_diagonal.T @ one_hot], axis=1
    )
    context_counts[:, :, -1] = bigrams.diagonal()[:, None]
    input_sizes, x_log_x = [], exchange._x_log_x
    monkeypatch.setattr(
        exchange, "_x_log_x", lambda x: input_sizes.append(x.size) or x_log_x(x)
    )
    assert (
        exchange._best_classes(context_counts, classes, class_bigrams).tolist()
        == expected
    )
    assert sum(input_sizes) < 4 * n_words * n_classes
