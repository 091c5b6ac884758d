"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a fixed set of landmark words.

Two words are similar if they share character subsequences, with the weight of each occurrence decaying for every
skipped character. An insertion therefore down-weights a word's features instead of replacing them as with n-grams.
"""

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm import words

ORDER = 3
DECAY = 0.7
_MAX_BLOCK_CELLS = 2**18


class Landmarks:
    """The normalised kernel against landmark words, computed with an explicit feature map of their subsequences."""

    def __init__(self, values: pa.StringArray):
        self.values = values
        self._alphabet = np.unique(
            words.to_code_points(" " + "".join(values.to_pylist()))
        )
        blocks = [self._letters(block) for _, block in _iter_blocks_by_length(values)]
        subsequences = np.hstack(
            [
                char_ids[_enumerate_subsequence_positions(len(char_ids))[0]].reshape(
                    ORDER, -1
                )
                for char_ids in blocks
            ]
        )
        # Build a trie of the subsequences, with one transition table per character after the first.
        # Node 0 represents subsequences that do not occur in any landmark.
        self._trie, nodes, width = [], subsequences[0], len(self._alphabet) + 1
        self.size = width
        for char_ids in subsequences[1:]:
            transitions, nodes = np.unique(
                nodes * width + char_ids, return_inverse=True
            )
            self._trie.append(np.zeros(self.size * width, np.int32))
            self._trie[-1][transitions] = np.arange(1, len(transitions) + 1)
            nodes, self.size = nodes + 1, len(transitions) + 1

    def features(self, values: pa.StringArray) -> np.ndarray:
        """Return a matrix of landmark subsequence weights with one row per word; inner products are kernel values."""
        matrix = np.zeros((len(values), self.size), np.float32)
        for row_indices, block in _iter_blocks_by_length(values):
            weights = np.outer(
                _enumerate_subsequence_positions(len(block))[1],
                1 / _compute_kernel_norms(block),
            )
            np.add.at(
                matrix.ravel(),
                (row_indices * self.size + self._subsequences(block)).ravel(),
                weights.ravel(),
            )
        matrix[:, 0] = 0
        return matrix

    def project(self, values: pa.StringArray, direction: np.ndarray) -> np.ndarray:
        """Compute ``features(values) @ direction`` without materializing the feature matrix.

        This evaluates a weighted sum of kernel values at the cost of a single kernel evaluation.
        """
        projections = np.zeros(len(values), np.float32)
        for row_indices, block in _iter_blocks_by_length(values):
            projections[row_indices] = (
                _enumerate_subsequence_positions(len(block))[1]
                @ direction.take(self._subsequences(block))
                / _compute_kernel_norms(block)
            )
        return projections

    def _letters(self, block: np.ndarray) -> np.ndarray:
        char_ids = np.searchsorted(self._alphabet, block, "right").astype(np.int32)
        return char_ids * (self._alphabet[char_ids - 1] == block)

    def _subsequences(self, block: np.ndarray) -> np.ndarray:
        char_ids, (first_positions, *remaining_positions) = (
            self._letters(block),
            _enumerate_subsequence_positions(len(block))[0],
        )
        nodes = char_ids[first_positions]
        for transition_table, positions in zip(
            self._trie, remaining_positions, strict=True
        ):
            nodes = transition_table.take(
                nodes * np.int32(len(self._alphabet) + 1) + char_ids[positions]
            )
        return nodes


def _iter_blocks_by_length(
    values: pa.StringArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, code points) for blocks of equal-length words.

    The code point matrix has one column per word, padded with a space at both ends.
    """
    padded = pc.binary_join_element_wise(" ", values, " ", "")
    code_points = words.to_code_points(
        words.to_utf8_buffers(padded)[0].tobytes().decode()
    )
    lengths = pc.utf8_length(padded).to_numpy()
    starts = words.sizes_to_bounds(lengths)
    for length in np.unique(lengths[lengths >= ORDER]).tolist():
        group_indices = np.flatnonzero(lengths == length)
        for row_indices in np.array_split(
            group_indices,
            len(group_indices)
            * len(_enumerate_subsequence_positions(length)[1])
            // _MAX_BLOCK_CELLS
            + 1,
        ):
            yield row_indices, code_points[
                np.arange(length)[:, None] + starts[row_indices]
            ]


@cache
def _enumerate_subsequence_positions(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all combinations of ``ORDER`` positions in a word, one per column, and their gap-decayed weights."""
    positions = np.array(list(combinations(range(length), ORDER))).T
    return positions, (DECAY ** (positions[-1] - positions[0] + 1 - ORDER)).astype(
        np.float32
    )


def _compute_kernel_norms(block: np.ndarray) -> np.ndarray:
    """Compute ``sqrt(K(word, word))`` for each word by dynamic programming over pairs of positions."""
    gaps = np.subtract.outer(np.arange(len(block)), np.arange(len(block))) - 1
    decay_matrix = np.tril(DECAY**gaps, -1).astype(np.float32)
    partial_kernel = char_matches = (block[:, None] == block).astype(np.float32)
    for _ in range(ORDER - 1):
        partial_kernel = char_matches * (
            decay_matrix @ np.tensordot(decay_matrix, partial_kernel, 1)
        )
    return np.sqrt(partial_kernel.sum(axis=(0, 1)))
