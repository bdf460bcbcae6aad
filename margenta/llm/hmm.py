"""Forward and backward algorithms for a hidden Markov model, vectorized over a task's sequences."""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise, starmap
from typing import Self

import numpy as np

from margenta.llm.arrays import sizes_to_offsets, concat_ranges


def _to_time_major(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, Iterator[slice]]:
    """Pack ragged sequences in time-major order, longest first, for one matrix product per step.

    Return the sequence order, the source index of each packed value, and each time step's slice.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.bincount(lengths)[:0:-1].cumsum()[::-1]
    indices = offsets[order][concat_ranges(0, batch_sizes)] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    return (
        order,
        indices,
        starmap(slice, pairwise(map(int, sizes_to_offsets(batch_sizes)))),
    )


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities or expected counts, with one column per state.

    ``starts`` has two rows: the initial state of a text, and that of a continuation segment in
    training. ``transitions`` has one row per source state and ``emissions`` one per symbol.
    """

    starts: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls, symbol_counts: np.ndarray, n_states: int, seed: int) -> Self:
        """Initialize with randomly perturbed unigram emissions and high self-transition rates.

        Sticky states pool evidence from many tokens, so they specialize within a few iterations.
        """
        rng = np.random.default_rng(seed)
        noise = rng.lognormal(0, 0.5, (len(symbol_counts), n_states))
        transitions = 0.98 * np.eye(n_states) + 0.02 / n_states
        emissions = _normalize((symbol_counts[:, None] + 1) * noise, 0)
        return cls(np.full((2, n_states), 1 / n_states), transitions, emissions)

    @classmethod
    def from_counts(cls, counts: np.ndarray, prior_tokens: float) -> Self:
        """Run the Baum-Welch M-step on ``stacked`` expected counts.

        Each state is smoothed with ``prior_tokens`` unigram pseudocounts to avoid zero probability.
        """
        starts, transitions, emissions = np.split(counts, [2, 2 + counts.shape[1]])
        unigram = _normalize(emissions.sum(axis=1, keepdims=True) + 1, 0)
        return cls(
            _normalize(starts + 0.1, 1),
            _normalize(transitions + 0.1, 1),
            _normalize(emissions + prior_tokens * unigram, 0),
        )

    def in_single_precision(self) -> Self:
        """Return a float32 copy, which is half the size and precise enough for expected counts."""
        return type(self)(*(matrix.astype(np.float32) for matrix in astuple(self)))

    def stacked(self) -> np.ndarray:
        """Stack the start, transition and emission matrices vertically."""
        return np.concatenate([self.starts, self.transitions, self.emissions])

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each sequence's exact log10 likelihood with the scaled forward algorithm.

        The state distribution is normalized at every step, and the likelihood is the product of
        the scale factors. Only one step's distributions are stored, regardless of sequence length.
        """
        order, indices, steps = _to_time_major(offsets)
        packed_symbols = symbols[indices]
        scales = np.empty(len(symbols))
        predicted = np.tile(self.starts[0], (len(order), 1))
        ones = np.ones(len(self.transitions))
        for step in steps:
            forward = self.emissions.take(packed_symbols[step], axis=0)
            forward *= predicted[: len(forward)]
            scales[step] = scale = forward @ ones
            forward /= scale[:, None]
            predicted = forward @ self.transitions
        log_scales = np.empty_like(scales)
        log_scales[indices] = np.log10(scales)
        return np.add.reduceat(log_scales, offsets[:-1])

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, is_continuation: np.ndarray
    ) -> Self:
        """Run the Baum-Welch E-step: a forward and a backward pass over the sequences."""
        order, indices, steps = _to_time_major(offsets)
        steps = list(steps)
        packed_symbols = symbols[indices].astype(np.intp)
        start_rows = is_continuation[order].astype(np.intp)
        likelihoods = self.emissions.take(packed_symbols, axis=0)
        ones = np.ones_like(self.starts[0])
        posteriors = np.empty_like(likelihoods)
        predicted = self.starts[start_rows]
        for step in steps:
            forward = np.multiply(
                likelihoods[step],
                predicted[: step.stop - step.start],
                out=posteriors[step],
            )
            inverse_scale = 1 / (forward @ ones)[:, None]
            forward *= inverse_scale
            likelihoods[step] *= inverse_scale
            predicted = forward @ self.transitions

        transition_weights = np.zeros_like(self.transitions)
        for prev_step, next_step in zip(steps[-2::-1], steps[:0:-1], strict=True):
            active = slice(
                prev_step.start, prev_step.start + next_step.stop - next_step.start
            )
            transition_weights += posteriors[active].T @ likelihoods[next_step]
            backward = likelihoods[next_step] @ self.transitions.T
            posteriors[active] *= backward
            likelihoods[active] *= backward

        starts = np.zeros_like(self.starts)
        np.add.at(starts, start_rows, posteriors[steps[0]])
        emissions = [
            np.bincount(packed_symbols, posterior, len(self.emissions))
            for posterior in posteriors.T
        ]
        return type(self)(
            starts, transition_weights * self.transitions, np.stack(emissions, axis=1)
        )
