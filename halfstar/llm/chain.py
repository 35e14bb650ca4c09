"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

import numpy as np

from halfstar.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)


class PackedSequences:
    """Variable-length sequences packed in time-major order: all first elements, then all second elements, and so on.

    Within a time step, sequences are sorted by descending length, so each step continues a prefix of the previous one
    and can be computed with one matrix product for all sequences. No padding is needed.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        ranks = np.empty(len(lengths), np.int64)
        ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        time_steps = concat_ranges(0, lengths)
        step_offsets = lengths_to_offsets(np.bincount(time_steps))
        self._places = step_offsets[time_steps] + ranks[lengths_to_row_indices(lengths)]
        self._elements = np.empty_like(self._places)
        self._elements[self._places] = np.arange(len(time_steps))
        step_offsets = step_offsets.tolist()
        self._links = [
            (slice(prev_start, prev_start + stop - start), slice(start, stop))
            for prev_start, start, stop in zip(
                step_offsets, step_offsets[1:], step_offsets[2:]
            )
        ]

    def marginals(
        self,
        potentials: np.ndarray,
        transitions: np.ndarray,
        counts: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the marginal probability of each label for each element, given its whole sequence.

        Args:
            potentials: Positive unary potentials, with one row per element (sequences concatenated) and one column
                per label.
            transitions: Positive transition potentials from one label (row) to the next (column).
            counts: Optional accumulator to which the expected transition counts are added in place.
        """
        potentials = potentials.take(self._elements, axis=0)
        ones = np.ones_like(transitions)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for prev_step, next_step in self._links:
            unnormalized = forward[next_step] * forward[prev_step].dot(transitions)
            forward[next_step] = unnormalized / unnormalized.dot(ones)
        for prev_step, next_step in reversed(self._links):
            backward_message = backward[next_step] * potentials[next_step]
            backward_message /= backward_message.dot(ones)
            backward[prev_step] = backward_message.dot(transitions.T)
            if counts is not None:
                scaled_forward = forward[prev_step] / (
                    forward[prev_step] * backward[prev_step]
                ).dot(ones)
                counts += transitions * scaled_forward.T.dot(backward_message)
        forward *= backward
        forward /= forward.dot(ones)
        return forward.take(self._places, axis=0)
