"""Scaled forward-backward algorithm for a hidden Markov model, vectorized across sequences."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from callsift.llm.batches import offsets

# Weight of the overall symbol frequencies when smoothing each state's emission distribution.
_BACKGROUND_WEIGHT = 0.02

# Rescale beliefs after this many steps, or sooner if they could drop this many orders of magnitude.
_UNSCALED_STEPS, _UNSCALED_DIGITS = 32, 200

# Accumulate beliefs into the counts in batches of this size so the work fits in the CPU cache.
_BELIEF_BATCH_SIZE = 2**12


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities ``start[i]``, ``transition[i, j]`` and ``emission[symbol, i]``.

    ``i`` and ``j`` index states. Methods take the concatenated sequences as ``symbols`` and their
    lengths, which must be positive, as ``sizes``.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, states: int, seed: int = 0
    ) -> HiddenMarkovModel:
        """Initialize sticky states whose emissions are randomly perturbed symbol frequencies.

        These states specialize by language and style within an iteration or two, whereas a uniform
        initialization stays close to the unigram model for dozens of iterations.
        """
        noise = np.random.default_rng(seed).gamma(2.0, size=(len(frequencies), states))
        emission = (frequencies[:, None] + 1) * noise
        transition = 0.98 * np.eye(states) + 0.02 / states
        return cls(
            np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Estimate the smoothed maximum-likelihood model from summed :meth:`expected_counts`."""
        n_states = counts.shape[1]
        transitions = counts[: n_states + 1] + 1 / n_states
        emission_counts = counts[n_states + 1 :]
        transitions /= transitions.sum(axis=1, keepdims=True)
        background = emission_counts.sum(axis=1, keepdims=True) + 1
        emission = (
            emission_counts
            + (_BACKGROUND_WEIGHT * emission_counts.sum(axis=0) + 1)
            * background
            / background.sum()
        )
        return cls(transitions[0], transitions[1:], emission / emission.sum(axis=0))

    def log10_likelihoods(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        longest_first = np.argsort(-sizes, kind="stable")
        starts = offsets(sizes)[longest_first]
        active_counts = _count_active_sequences(sizes)
        beliefs = np.tile(self.start, (len(sizes), 1))
        ones = np.ones(len(self.start))
        log_likelihoods = np.zeros(len(sizes))
        period = self._scaling_period()
        for time in range(0, len(active_counts), period):
            counts = active_counts[time : time + period]
            positions = (
                np.arange(time, time + len(counts))[:, None] + starts[: counts[0]]
            )
            # Transitions preserve a belief's sum, so the extra one after the last symbol is safe.
            for n, step_symbols in zip(
                counts, symbols.take(positions, mode="clip").astype(np.intp)
            ):
                belief = beliefs[:n]
                joint = self.emission.take(step_symbols[:n], axis=0)
                joint *= belief
                joint.dot(self.transition, out=belief)
            scale = beliefs[: counts[0]].dot(ones)
            beliefs[: counts[0]] /= scale[:, None]
            log_likelihoods[: counts[0]] += np.log10(scale)
        return log_likelihoods[np.argsort(longest_first)]

    def expected_counts(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the expected start, transition and emission counts, with one column per state.

        The first row holds start counts, followed by a row per previous state and a row per symbol.
        """
        starts = offsets(sizes)[np.argsort(-sizes, kind="stable")]
        active_counts = _count_active_sequences(sizes)
        symbols_by_step = [
            symbols[time:].take(starts[:n]) for time, n in enumerate(active_counts)
        ]
        observations = np.concatenate(symbols_by_step, dtype=np.intp)
        beliefs = self.emission.astype(float, copy=False).take(observations, axis=0)
        steps = [
            beliefs[start:end]
            for start, end in pairwise(offsets(active_counts).tolist())
        ]
        self._forward(steps)
        transition_weights = np.zeros_like(self.transition)
        transition_t = self.transition.T.copy()
        # Backward pass: reweight each belief by the next step's ratio of smoothed to predicted
        # belief. This also gives it the same sum as the next belief, regardless of its own scale.
        for next_belief, belief in pairwise(reversed(steps)):
            active_belief = belief[: len(next_belief)]
            ratio = active_belief.dot(self.transition)
            np.divide(next_belief, ratio, out=ratio)
            transition_weights += active_belief.T.dot(ratio)
            active_belief *= ratio.dot(transition_t)
        emission_counts = self._sum_by_symbol(observations, beliefs)
        return np.vstack(
            [
                steps[0].sum(axis=0),
                transition_weights * self.transition,
                emission_counts,
            ]
        )

    def _forward(self, steps: list[np.ndarray]) -> None:
        """Convert each step's emission probabilities to scaled forward probabilities, in place.

        The last step of each sequence is normalized to sum to one.
        """
        period = self._scaling_period()
        ones = np.ones_like(self.transition)
        predicted = self.start
        for time, (belief, next_belief) in enumerate(pairwise([*steps, ()]), 1):
            belief *= predicted
            to_normalize = belief[len(next_belief) :] if time % period else belief
            if len(to_normalize):
                to_normalize /= to_normalize.dot(ones)
            predicted = belief[: len(next_belief)].dot(self.transition)

    def _scaling_period(self) -> int:
        """Return how many steps cannot underflow, even if each emits the least likely symbol."""
        digits = -np.log10(max(self.emission.min(), 10.0**-_UNSCALED_DIGITS))
        return max(
            int(_UNSCALED_DIGITS / max(digits, _UNSCALED_DIGITS / _UNSCALED_STEPS)), 1
        )

    def _sum_by_symbol(self, symbols: np.ndarray, beliefs: np.ndarray) -> np.ndarray:
        # View pairs of states as complex numbers to accumulate two states per operation.
        packed = beliefs if len(self.start) % 2 else beliefs.view(complex)
        sums = np.zeros((packed.shape[1], len(self.emission)), packed.dtype)
        for start in range(0, len(symbols), _BELIEF_BATCH_SIZE):
            batch = slice(start, start + _BELIEF_BATCH_SIZE)
            for total, column in zip(sums, packed[batch].T):
                np.add.at(total, symbols[batch], column)
        return sums.T.copy().view(float)


def _count_active_sequences(sizes: np.ndarray) -> list[int]:
    """Count the sequences still active at each time step. These are always the longest ones."""
    return (len(sizes) - np.cumsum(np.bincount(sizes))[:-1]).tolist()
