"""Forward and backward algorithms for a hidden Markov model, vectorized across a batch of sequences."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from leasetrail.llm.arrays import batch_slices

# The backward pass needs one forward vector per token. To bound memory, vectors are checkpointed at multiples of this
# length and each segment is recomputed when the backward pass reaches it. The counts match those of a single full pass.
PIECE_TOKENS = 4096
_TOKENS_PER_BATCH = 2**19

# Emission pseudo-counts per state, distributed by corpus frequency, so that no symbol has zero probability.
_PRIOR_TOKENS = 2000


@dataclass(frozen=True)
class HiddenMarkov:
    """HMM parameters: the `start`, `transitions[from, to]` and `emissions[symbol, state]` probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, num_states: int, symbol_counts: np.ndarray, seed: int = 0
    ) -> "HiddenMarkov":
        """Initialize from randomly perturbed unigram counts, with sticky states that can learn languages and topics."""
        rng = np.random.default_rng(seed)
        transitions = 20 * num_states * np.eye(num_states)
        emissions = symbol_counts[:, None] * rng.lognormal(
            size=(len(symbol_counts), num_states)
        )
        return cls.from_counts(
            np.vstack([np.zeros(num_states), transitions, emissions]), symbol_counts
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, symbol_counts: np.ndarray
    ) -> "HiddenMarkov":
        """Run the M-step: estimate the parameters from `counts`, which uses the layout of `no_counts`."""
        transitions, emissions = np.split(counts, [1 + counts.shape[1]])
        transitions = (transitions + 1) / (transitions + 1).sum(axis=1, keepdims=True)
        emissions = (
            emissions
            + _PRIOR_TOKENS * ((symbol_counts + 1) / (symbol_counts + 1).sum())[:, None]
        )
        return cls(transitions[0], transitions[1:], emissions / emissions.sum(axis=0))

    @property
    def states(self) -> int:
        return len(self.start)

    def no_counts(self) -> np.ndarray:
        """Return zeroed counts with a column per state: one start row, then one per source state and one per symbol."""
        return np.zeros((1 + self.states + len(self.emissions), self.states))

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, computed from the forward pass's scaling factors."""
        order = np.argsort(-np.diff(bounds), kind="stable")
        totals = np.zeros(len(order))
        for *_, scales in self._forward(
            symbols, bounds[order], np.diff(bounds)[order], float, self.start[:, None]
        ):
            totals[: len(scales)] += np.log10(scales)
        return totals[np.argsort(order)]

    def add_expected_counts(
        self, symbols: np.ndarray, bounds: np.ndarray, counts: np.ndarray
    ) -> float:
        """Run the E-step: add the expected counts to `counts` in place and return the total log10 likelihood."""
        starts, lengths = bounds[:-1], np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        batches = (
            order[batch]
            for batch in batch_slices(
                np.minimum(lengths[order], PIECE_TOKENS), _TOKENS_PER_BATCH
            )
        )
        return sum(
            self._forward_backward(symbols, starts[batch], lengths[batch], counts)
            for batch in batches
        )

    def _forward(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        dtype: type,
        prior: np.ndarray,
    ) -> Iterator:
        """Yield the active sequences' symbols, emission probabilities, scaled alphas and scaling factors per step.

        Sequences must be sorted longest first. Each is a column, so NumPy's inner loops run over the many sequences
        rather than the few states. `prior` holds their initial state distributions.
        """
        emissions, transitions_t = (
            np.ascontiguousarray(matrix.T, dtype)
            for matrix in (self.emissions, self.transitions)
        )
        prior = prior.astype(dtype)
        ones = np.ones(self.states, dtype)
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()
        ):
            observed = symbols[step:].take(starts[:num_active])
            emission_probs = emissions.take(observed, axis=1)
            alpha = emission_probs * prior[:, :num_active]
            scales = ones.dot(alpha)
            alpha /= scales
            prior = transitions_t.dot(alpha)
            yield observed, emission_probs, alpha, scales

    def _forward_backward(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        counts: np.ndarray,
    ) -> float:
        def forward_segment(offset: int) -> Iterator:
            segment_lengths = np.minimum(
                lengths[lengths > offset] - offset, PIECE_TOKENS
            )
            return self._forward(
                symbols,
                starts + offset,
                segment_lengths,
                np.float32,
                checkpoints[offset],
            )

        checkpoints = {0: self.start[:, None]}
        for offset in range(PIECE_TOKENS, lengths[0], PIECE_TOKENS):
            ((_, _, alphas, _),) = deque(
                forward_segment(offset - PIECE_TOKENS), maxlen=1
            )
            checkpoints[offset] = self.transitions.T.dot(alphas)

        message = np.empty((self.states, 0), np.float32)
        log_likelihood = 0.0
        for offset in reversed(checkpoints):
            observed, emission_probs, alphas, scales = zip(*forward_segment(offset))
            message = self._backward(emission_probs, alphas, scales, message, counts)
            observed = np.concatenate(observed, dtype=np.intp)
            for state, posteriors in enumerate(np.concatenate(alphas, axis=1)):
                counts[1 + self.states :, state] += np.bincount(
                    observed, posteriors, len(self.emissions)
                )
            log_likelihood += float(np.log10(np.concatenate(scales)).sum(dtype=float))
        counts[0] += alphas[0].sum(axis=1)
        return log_likelihood

    def _backward(
        self,
        emission_probs: tuple,
        alphas: tuple,
        scales: tuple,
        message: np.ndarray,
        counts: np.ndarray,
    ):
        """Convert one segment's `alphas` to posteriors in place and add its expected transitions to `counts`.

        Takes the backward `message` from the next segment and returns the message for the previous one.
        """
        transition_sums = np.zeros_like(self.transitions)
        transitions = self.transitions.astype(np.float32)
        for step in reversed(range(len(alphas))):
            active_alpha = alphas[step][:, : message.shape[1]]
            beta = transitions.dot(message)
            transition_sums += active_alpha.dot(message.T)
            active_alpha *= beta
            message = emission_probs[step] / scales[step]
            message[:, : beta.shape[1]] *= beta
        counts[1 : 1 + self.states] += transition_sums * self.transitions
        return message
