"""Viterbi decoding of label sequences, vectorised over a batch of texts (Viterbi, 1967)."""

import numpy as np

from topicmill.kernels.arrow import lengths_to_offsets


def decode_labels(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the token labels that maximise each text's total emission and transition score.

    ``scores`` has shape ``(n_tokens, n_labels)`` and covers concatenated texts of the given
    lengths. ``transitions`` is indexed by ``[previous_label, next_label]``.
    """
    best_scores = scores.copy()
    backpointers = np.zeros(scores.shape, np.int32)
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    lengths = lengths[lengths > 0]
    steps = range(1, lengths.max(initial=0))
    for step in steps:
        token_idx = starts[lengths > step] + step
        path_scores = best_scores[token_idx - 1, :, None] + transitions
        backpointers[token_idx] = path_scores.argmax(axis=1)
        best_scores[token_idx] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for step in reversed(steps):
        token_idx = starts[lengths > step] + step
        labels[token_idx - 1] = backpointers[token_idx, labels[token_idx]]
    return labels
