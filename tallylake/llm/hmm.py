"""A hidden Markov model over integer symbol sequences, trained with Baum-Welch on Spark.

The recursions are scaled as in Rabiner, "A Tutorial on Hidden Markov Models" (1989), and each
time step is vectorized across sequences. A sequence is stored as a binary value of 16-bit symbols.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.llm import arrays, tasks

MAX_SYMBOLS = 1 << 16

_BATCH_BYTES = 1024 * 1024

# To avoid zero probabilities, each state gets this many emission pseudocounts, distributed by
# corpus frequency, and one pseudocount for each transition.
_PRIOR_PSEUDOCOUNT = 500.0


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial state, transition (from, to) and emission (symbol, state) probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def train(
        cls,
        sequences: DataFrame,
        frequencies: np.ndarray,
        states: int,
        iterations: int,
    ) -> "HiddenMarkovModel":
        """Fit a model to the ``symbols`` column, treating each row as one sequence of any length.

        Each iteration accumulates expected counts per partition, sums them in Spark, and collects
        one row per symbol and per state to the driver.

        Args:
            frequencies: The positive relative frequency of each symbol, used for initialization
                and smoothing.
        """
        model = cls.initial(frequencies, states)
        for _ in range(iterations):
            model = cls.from_counts(_sum_expected_counts(sequences, model), frequencies)
        return model

    @classmethod
    def initial(cls, frequencies: np.ndarray, states: int) -> "HiddenMarkovModel":
        """Create a model that favours self-transitions, with seeded noise to break symmetry."""
        noise = np.random.default_rng(0).lognormal(size=(len(frequencies), states))
        emissions = frequencies[:, None] * noise
        transitions = 0.98 * np.eye(states) + 0.02 / states
        return cls(
            np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray
    ) -> "HiddenMarkovModel":
        """Estimate a smoothed model from ``expected_counts`` (the M-step)."""
        emissions = (
            counts[: len(frequencies)] + _PRIOR_PSEUDOCOUNT * frequencies[:, None]
        )
        transitions = counts[len(frequencies) :] + 1
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(transitions[-1], transitions[:-1], emissions / emissions.sum(axis=0))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute expected counts with the forward-backward algorithm (the E-step).

        The result has one column per state. Its rows are the emission counts per symbol, then the
        transition counts per source state, then the initial state counts.
        """
        steps = _Steps(lengths)
        symbols = symbols[steps.positions]
        emission_probs = self.emissions.take(symbols, axis=0)
        state_probs = emission_probs.copy()
        emission_probs /= self._forward(state_probs, steps)[:, None]

        transition_sums = np.zeros_like(self.moves)
        beta = np.ones_like(state_probs[steps.rows[0]])
        for step, prev_step in pairwise(reversed(steps.rows)):
            n_active = step.stop - step.start
            evidence = emission_probs[step] * beta[:n_active]
            transition_sums += state_probs[prev_step][:n_active].T @ evidence
            np.matmul(evidence, self.moves.T, out=beta[:n_active])
            state_probs[prev_step][:n_active] *= beta[:n_active]

        symbols = symbols.astype(np.int64)
        emission_counts = [
            np.bincount(symbols, probs, len(self.emissions)) for probs in state_probs.T
        ]
        start_counts = state_probs[steps.rows[0]].sum(axis=0)
        return np.vstack(
            [np.transpose(emission_counts), transition_sums * self.moves, start_counts]
        )

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each sequence, marginalized over all state paths."""
        steps = _Steps(lengths)
        scales = self._forward(
            self.emissions.take(symbols[steps.positions], axis=0), steps
        )
        return np.bincount(steps.sequences, np.log10(scales), len(lengths))

    def score(self, sequences: DataFrame) -> DataFrame:
        """Add the ``log_likelihood`` of each row's ``symbols``."""
        broadcast_model = sequences.sparkSession.sparkContext.broadcast(self)

        def score_batch(packed: pa.Array) -> pa.StructArray:
            return arrays.to_struct_array(
                log_likelihood=broadcast_model.value.log_likelihoods(
                    *_unpack_sequences(packed)
                )
            )

        schema = "log_likelihood double"
        return tasks.with_arrow_columns(
            sequences, score_batch, ["symbols"], schema, 2 * _BATCH_BYTES
        )

    def _forward(self, probs: np.ndarray, steps: "_Steps") -> np.ndarray:
        """Run the forward pass and return the scaling factor of each row.

        Overwrites the emission probabilities in ``probs`` with normalized forward probabilities.
        """
        transitions = self.moves.astype(probs.dtype)
        prior = self.start[None].astype(probs.dtype)
        scales = np.empty(len(probs), probs.dtype)
        ones = np.ones_like(transitions)
        for step in steps.rows:
            alpha = probs[step]
            alpha *= prior[: len(alpha)]
            totals = alpha @ ones
            alpha /= totals
            scales[step] = totals[:, 0]
            prior = alpha @ transitions
        return scales


class _Steps:
    """A time-major layout of sequences, longest first, where each time step is a slice of rows.

    Attributes:
        rows: The row slice of each time step.
        sequences: The sequence index of each row.
        positions: The index of each row's symbol in the concatenated sequences.
    """

    def __init__(self, lengths: np.ndarray):
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.rows = [
            slice(*bounds)
            for bounds in pairwise(arrays.lengths_to_offsets(n_active).tolist())
        ]
        self.sequences = np.argsort(-lengths)[
            arrays.concat_ranges(np.zeros_like(n_active), n_active)
        ]
        time_steps = np.repeat(np.arange(len(n_active)), n_active)
        self.positions = arrays.lengths_to_offsets(lengths)[self.sequences] + time_steps


def _unpack_sequences(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_bytes_and_offsets(packed)
    return data.view(np.uint16), np.diff(offsets) // 2


def _sort_by_length_desc(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort long sequences together, since a slice takes as many steps as its longest sequence."""
    return batch.take(np.argsort(-arrays.byte_sizes(batch["symbols"])))


def _sum_expected_counts(sequences: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    broadcast_model = sequences.sparkSession.sparkContext.broadcast(model)
    n_symbols, n_states = model.emissions.shape
    shape = (n_symbols + n_states + 1, n_states)
    columns = [f"state{state}" for state in range(n_states)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        counts = np.zeros(shape)
        for batch in tasks.slices(
            map(_sort_by_length_desc, batches), "symbols", _BATCH_BYTES
        ):
            counts += broadcast_model.value.expected_counts(
                *_unpack_sequences(batch["symbols"])
            )
        rows = np.flatnonzero(counts.any(axis=1))
        yield arrays.to_struct_array(
            row=rows, **dict(zip(columns, counts[rows].T, strict=True))
        )

    schema = ", ".join(["row int", *(f"{column} double" for column in columns)])
    partial_counts = tasks.map_partitions(
        sequences.select("symbols"), count_partition, schema
    )
    totals = partial_counts.groupBy("row").sum(*columns).toArrow()
    broadcast_model.unpersist()
    counts = np.zeros(shape)
    counts[totals["row"].to_numpy()] = np.transpose(
        [col.to_numpy() for col in totals.columns[1:]]
    )
    return counts
