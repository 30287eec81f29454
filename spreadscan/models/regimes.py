"""Label every bucket of the premium history as calm, a lasting premium, or dislocated.

The regimes are the states of a hidden Markov model (HMM). Each bucket has two observed features: the size
of the premium and the jump from the previous bucket. All symbols share one set of parameters, so regimes
are comparable across symbols and thinly traded symbols also get reliable labels.

A symbol's full history is one sequence, processed in hourly chunks of at most 360 buckets. Each hour is
reduced to a 3 x 3 transfer matrix, and multiplying these gives the forward and backward probabilities at
every hour boundary. In each expectation-maximization (EM) iteration, tasks then compute the sufficient
statistics for their hours and Spark sums them into one short vector.
"""

import logging
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, element_at, lag, lit, sort_array, struct

from spreadscan.analytics.premium import BUCKET_SECONDS
from spreadscan.functions.time import HOUR, MICROS_PER_SECOND, period_index
from spreadscan.market import THRESHOLD_PCT
from spreadscan.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

REGIMES = ("calm", "lasting_premium", "dislocated")

# A change across a longer gap carries no information about the premium's volatility.
_MAX_JUMP_BUCKETS = 6

# Pseudo-count given to the initial parameters, which keeps the estimates for rare regimes well defined.
_PRIOR_BUCKETS = 20


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters per regime. A premium's size is measured as ``tanh(|premium| / threshold)``."""

    shares: np.ndarray
    transitions: np.ndarray
    size_means: np.ndarray
    size_variances: np.ndarray
    jump_variances: np.ndarray


# The initial parameters identify the regimes: small and stable, large and stable, or volatile at any size.
_INITIAL_MODEL = RegimeModel(
    shares=np.array([0.7, 0.25, 0.05]),
    transitions=np.array([[0.96, 0.02, 0.02], [0.04, 0.94, 0.02], [0.2, 0.2, 0.6]]),
    size_means=np.array([0.3, 0.8, 0.6]),
    size_variances=np.array([0.2, 0.15, 0.3]) ** 2,
    jump_variances=np.array([0.1, 0.1, 1.0]) ** 2,
)


def premium_regimes(
    premiums: DataFrame, max_passes: int = 30, tolerance: float = 1e-3
) -> DataFrame:
    """Label each bucket of a ``premium_series`` with its most likely ``regime`` and that regime's ``probability``.

    EM stops once an iteration improves the log-likelihood per bucket by less than ``tolerance``; ``converged``
    is false if that does not happen within ``max_passes``. Labels use the symbol's full history, including
    later buckets, so they have look-ahead bias and must not be used as a trading signal.
    """
    points = sort_array(collect_list(struct("bucket_start", "premium_pct"))).alias(
        "points"
    )
    by_hour = premiums.groupBy(
        period_index("bucket_start", HOUR).alias("hour"), "symbol"
    ).agg(points)
    hours = materialize(by_hour, "hours")
    previous = (
        lag(element_at("points", -1))
        .over(Window.partitionBy("symbol").orderBy("hour"))
        .alias("previous")
    )
    sequences = materialize(
        hours.join(hours.select("symbol", "hour", previous), ["symbol", "hour"]),
        "sequences",
    )
    model, converged = _fit(sequences, max_passes, tolerance)
    if not converged:
        log.warning("the regimes were still changing after %d passes", max_passes)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["points"].flatten()
            probabilities = _Posterior(model, batch).chances
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"].take(
                        pc.list_parent_indices(batch["points"])
                    ),
                    "bucket_start": buckets.field("bucket_start"),
                    "premium_pct": buckets.field("premium_pct"),
                    "regime": pa.array(REGIMES).take(probabilities.argmax(axis=1)),
                    "probability": probabilities.max(axis=1),
                }
            )

    schema = "symbol string, bucket_start timestamp, premium_pct double, regime string, probability double"
    return (
        _with_boundary_probabilities(sequences, model)
        .mapInArrow(label_batches, schema)
        .withColumn("converged", lit(converged))
    )


def _fit(
    sequences: DataFrame, max_passes: int, tolerance: float
) -> tuple[RegimeModel, bool]:
    model, log_likelihood = _INITIAL_MODEL, -np.inf
    for _ in range(max_passes):
        stats = _expected_sufficient_stats(sequences, model)
        if stats is None:
            return model, True
        (
            bucket_counts,
            size_sums,
            size_sq_sums,
            jump_counts,
            jump_sq_sums,
            log_evidence,
            *transition_counts,
        ) = stats
        smoothed_counts = bucket_counts + _PRIOR_BUCKETS
        means = (
            size_sums + _PRIOR_BUCKETS * _INITIAL_MODEL.size_means
        ) / smoothed_counts
        second_moments = (
            size_sq_sums
            + _PRIOR_BUCKETS
            * (_INITIAL_MODEL.size_variances + _INITIAL_MODEL.size_means**2)
        ) / smoothed_counts
        model = RegimeModel(
            shares=smoothed_counts / smoothed_counts.sum(),
            transitions=_normalize_rows(
                np.transpose(transition_counts)
                + _PRIOR_BUCKETS * _INITIAL_MODEL.transitions
            ),
            size_means=means,
            size_variances=second_moments - means**2,
            jump_variances=(
                jump_sq_sums + _PRIOR_BUCKETS * _INITIAL_MODEL.jump_variances
            )
            / (jump_counts + _PRIOR_BUCKETS),
        )
        prev_log_likelihood = log_likelihood
        log_likelihood = log_evidence.sum() / bucket_counts.sum()
        if log_likelihood - prev_log_likelihood < tolerance:
            return model, True
    return model, False


def _with_boundary_probabilities(sequences: DataFrame, model: RegimeModel) -> DataFrame:
    """Add each hour's incoming forward probabilities (``before``) and backward probabilities (``after``)."""

    def compute_transfer_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = (
                _HourlySequenceBatch(model, batch)
                .transfers()
                .reshape(batch.num_rows, -1)
            )
            yield batch.select(["symbol", "hour"]).append_column(
                "transfer", pa.array(list(matrices))
            )

    def propagate_probabilities(hours: pa.Table) -> pa.Table:
        hours = hours.sort_by("hour")
        transfers = np.reshape(
            hours["transfer"].to_pylist(), (-1, *model.transitions.shape)
        )
        forward = [model.shares]
        backward = [np.ones(len(REGIMES))]
        for forward_transfer, backward_transfer in zip(
            transfers[:-1], transfers[:0:-1]
        ):
            forward.append(_normalize_rows(forward[-1] @ forward_transfer))
            backward.append(_normalize_rows(backward_transfer @ backward[-1]))
        return pa.table(
            {
                "symbol": hours["symbol"],
                "hour": hours["hour"],
                "before": forward,
                "after": backward[::-1],
            }
        )

    transfers_df = sequences.mapInArrow(
        compute_transfer_matrices, "symbol string, hour bigint, transfer array<double>"
    )
    schema = "symbol string, hour bigint, before array<double>, after array<double>"
    return sequences.join(
        transfers_df.groupBy("symbol")
        .applyInArrow(propagate_probabilities, schema)
        .hint("merge"),
        ["symbol", "hour"],
    )


def _expected_sufficient_stats(
    sequences: DataFrame, model: RegimeModel
) -> np.ndarray | None:
    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = _Posterior(model, batch).totals().ravel()
            yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})

    stats_df = (
        _with_boundary_probabilities(sequences, model)
        .mapInArrow(compute_batch_stats, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    sums = [total for _, total in sorted(stats_df.collect())]
    return np.reshape(sums, (-1, len(REGIMES))) if sums else None


class _HourlySequenceBatch:
    """A batch of hourly sequences, with each bucket's emission likelihoods and incoming transition matrix."""

    def __init__(self, model: RegimeModel, batch: pa.RecordBatch):
        lengths = batch["points"].value_lengths().to_numpy()
        self._hour = np.repeat(np.arange(len(lengths)), lengths)
        position = np.arange(lengths.sum()) - (np.cumsum(lengths) - lengths)[self._hour]
        self._rows_by_place = np.split(
            np.argsort(position, kind="stable"), np.cumsum(np.bincount(position))[:-1]
        )

        # A symbol's first bucket has no predecessor, so it is used as its own, giving a gap of 0.
        buckets = batch["points"].flatten()
        previous = pc.coalesce(
            batch["previous"].cast(buckets.type), buckets.filter(position == 0)
        )
        (slot, premium), prev_values = (
            _slots_and_premiums(points) for points in (buckets, previous)
        )
        self._gap = np.diff(slot, prepend=0)
        jump = np.diff(premium, prepend=0)
        self._gap[position == 0], jump[position == 0] = (
            slot[position == 0] - prev_values[0],
            premium[position == 0] - prev_values[1],
        )

        self._size = np.tanh(np.abs(premium))
        self._has_jump = (self._gap > 0) & (self._gap <= _MAX_JUMP_BUCKETS)
        self._squared_jump = self._has_jump * jump**2
        log_emission = _normal_log_pdf(
            (self._size[:, None] - model.size_means) ** 2, model.size_variances
        )
        log_emission += self._has_jump[:, None] * _normal_log_pdf(
            self._squared_jump[:, None], model.jump_variances
        )
        self._log_scale = log_emission.max(axis=1)
        self._fit = np.exp(log_emission - self._log_scale[:, None])

        unique_gaps, gap_indices = np.unique(self._gap, return_inverse=True)
        self._step = np.array(
            [np.linalg.matrix_power(model.transitions, gap) for gap in unique_gaps]
        )[gap_indices]

    def transfers(self) -> np.ndarray:
        """Return each hour's transfer matrix, proportional to P(observations, final regime | preceding regime)."""
        matrices = np.tile(np.eye(len(REGIMES)), (len(self._rows_by_place[0]), 1, 1))
        for rows in self._rows_by_place:
            product = (
                matrices[self._hour[rows]] @ self._step[rows] * self._fit[rows, None, :]
            )
            matrices[self._hour[rows]] = product / product.sum(
                axis=(1, 2), keepdims=True
            )
        return matrices


class _Posterior(_HourlySequenceBatch):
    """The forward-backward algorithm, vectorized across hours and initialized from their boundary probabilities."""

    def __init__(self, model: RegimeModel, batch: pa.RecordBatch):
        super().__init__(model, batch)
        emission, transition = self._fit, self._step
        prev_forward, backward = (
            np.array(batch[name].to_pylist())[self._hour]
            for name in ("before", "after")
        )
        forward = np.empty_like(emission)
        for position, rows in enumerate(self._rows_by_place):
            if position:
                prev_forward[rows] = _normalize_rows(forward[rows - 1])
            forward[rows] = emission[rows] * np.einsum(
                "ni,nij->nj", prev_forward[rows], transition[rows]
            )
        for rows in reversed(self._rows_by_place[1:]):
            backward[rows - 1] = _normalize_rows(
                np.einsum(
                    "nij,nj->ni", transition[rows], emission[rows] * backward[rows]
                )
            )

        self.chances = _normalize_rows(forward * backward)
        self._evidence = np.log(forward.sum(axis=1)) + self._log_scale
        adjacent = np.flatnonzero(self._gap == 1)
        joint_probs = (
            prev_forward[adjacent, :, None]
            * model.transitions
            * (emission * backward)[adjacent, None, :]
        )
        self._moves = (joint_probs / joint_probs.sum(axis=(1, 2), keepdims=True)).sum(
            axis=0
        )

    def totals(self) -> np.ndarray:
        """Return one column per regime: six weighted sums, then its expected transition counts to each regime."""
        size = self._size
        stats = np.array(
            [
                np.ones_like(size),
                size,
                size**2,
                self._has_jump,
                self._squared_jump,
                self._evidence,
            ]
        )
        return np.vstack([stats @ self.chances, self._moves.T])


def _slots_and_premiums(points: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    slots = points.field("bucket_start").cast(pa.int64()).to_numpy() // (
        BUCKET_SECONDS * MICROS_PER_SECOND
    )
    return slots, points.field("premium_pct").to_numpy() / THRESHOLD_PCT


def _normal_log_pdf(squared_distance: np.ndarray, variances: np.ndarray) -> np.ndarray:
    return -0.5 * (squared_distance / variances + np.log(2 * np.pi * variances))


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=-1, keepdims=True)
