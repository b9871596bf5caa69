"""Query planning for Hamming distance search using the generalised pigeonhole principle.

Split the bits into `m` partitions and assign each a threshold of at least -1, so that the
thresholds sum to `distance - m + 1`. Two fingerprints within the distance are then within the
threshold in at least one partition. Any such allocation finds every neighbour, so each fingerprint
uses the one with the lowest estimated cost (Qin et al., "GPH: Similarity Search in Hamming Space",
2018).
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from driftwatch.llm.tasks import Batches, total_of

FINGERPRINT_BITS = 64

# Each probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 50.0

# Maximum bits per chunk of a partition. Candidate counts are estimated from per-chunk histograms.
CHUNK_BITS = 11


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of bits, least significant first."""
    as_bytes = fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def mask_of(bits: Sequence[int]) -> int:
    """Return a bitmask with only the given bit positions set."""
    return sum(1 << int(bit) for bit in bits)


def bit_flip_masks(bits: Sequence[int], num_flips: int) -> np.ndarray:
    """Return a bitmask for every combination of `num_flips` positions from `bits`."""
    return np.array([*map(mask_of, itertools.combinations(bits, num_flips))], np.uint64)


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's minimum-cost thresholds and their total cost, using dynamic programming.

    `costs[p, t, q]` is the cost of threshold `t` in partition `p` for query `q`, for `t` from 0 to
    the distance. A threshold of -1 skips the partition at no cost.
    """
    num_partitions, budget, num_queries = costs.shape
    costs = np.concatenate([np.zeros((num_partitions, 1, num_queries)), costs], axis=1)
    min_costs = np.full((budget + 1, num_queries), np.inf)
    min_costs[0] = 0
    allocations = np.zeros((num_partitions, budget + 1, num_queries), np.int64)
    for partition in range(num_partitions):
        for total in range(budget, 0, -1):
            options = min_costs[total::-1] + costs[partition, : total + 1]
            allocations[partition, total], min_costs[total] = options.argmin(
                axis=0
            ), options.min(axis=0)
    thresholds = np.empty((num_partitions, num_queries), np.int64)
    remaining = np.full(num_queries, budget)
    for partition in reversed(range(num_partitions)):
        thresholds[partition] = (
            allocations[partition, remaining, np.arange(num_queries)] - 1
        )
        remaining -= thresholds[partition] + 1
    return thresholds, min_costs[budget]


def choose_partition_count(num_fingerprints: float, distance: int) -> int:
    """Return the minimum-cost partition count, assuming uniformly distributed fingerprints.

    Larger datasets get fewer partitions.
    """

    def estimate_cost(count: int) -> float:
        probes = _hamming_ball_sizes(FINGERPRINT_BITS // count, distance)
        costs = probes * (
            PROBE_COST + num_fingerprints / 2 ** (FINGERPRINT_BITS // count)
        )
        return (
            count * PROBE_COST
            + allocate_thresholds(np.tile(costs[:, None], (count, 1, 1)))[1][0]
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    correlation: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Build equal-sized partitions, greedily adding the bit most correlated with their members.

    This concentrates data skew in a few partitions, which queries can then avoid.
    """
    abs_corr = np.abs(correlation)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for slots in np.array_split(np.arange(FINGERPRINT_BITS), num_partitions):
        members = []
        for _ in slots:
            members.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, members or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(members)
    return partitions


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions for a Hamming search, with a histogram of all fingerprints for each chunk."""

    distance: int
    partitions: list[list[int]]
    histograms: np.ndarray

    @classmethod
    def fitted_to(
        cls, fingerprints: DataFrame, distance: int, num_partitions: int | None = None
    ) -> Self:
        """Build a plan from fixed-size statistics over the entire `fingerprint` column."""

        def compute_moments(batches: Batches) -> np.ndarray:
            matrices = (
                bit_matrix(batch["fingerprint"].to_numpy()) for batch in batches
            )
            augmented = (
                np.column_stack([bits, np.ones(len(bits))]) for bits in matrices
            )
            return sum(bits.T @ bits for bits in augmented)

        def compute_histograms(batches: Batches) -> np.ndarray:
            counts = np.zeros((len(chunks), 2**CHUNK_BITS))
            for batch in batches:
                bits = bit_matrix(batch["fingerprint"].to_numpy())
                counts += [
                    np.bincount(_chunk_values(bits, chunk), minlength=2**CHUNK_BITS)
                    for chunk in chunks
                ]
            return counts

        cooccurrences = total_of(
            fingerprints, compute_moments, FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1
        )
        num_rows = cooccurrences[FINGERPRINT_BITS, FINGERPRINT_BITS]
        joint_probs = cooccurrences[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(
            num_rows, 1
        )
        covariance = joint_probs - np.outer(
            joint_probs.diagonal(), joint_probs.diagonal()
        )
        stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
        correlation = covariance / np.outer(stddev, stddev)
        partitions = group_correlated_bits(
            correlation, num_partitions or choose_partition_count(num_rows, distance)
        )
        chunks = [chunk for partition in partitions for chunk in _pieces(partition)]
        histograms = total_of(
            fingerprints, compute_histograms, len(chunks), 2**CHUNK_BITS
        )
        return cls(distance, partitions, histograms)

    @property
    def size(self) -> int:
        """The number of fingerprints."""
        return int(self.histograms[0].sum())

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming radius to probe for each partition and fingerprint."""
        ball_sizes = np.array(
            [_hamming_ball_sizes(len(bits), self.distance) for bits in self.partitions]
        )
        return allocate_thresholds(
            PROBE_COST * ball_sizes[:, :, None] + self.candidates(fingerprints)
        )[0]

    def candidates(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate counts by partition, threshold and fingerprint.

        Chunks are assumed to be independent.
        """
        bits = bit_matrix(fingerprints)
        histograms = iter(self.histograms)
        estimates = []
        for partition in self.partitions:
            counts_by_dist = np.zeros((self.distance + 1, len(fingerprints)))
            counts_by_dist[0] = self.size
            for chunk in _pieces(partition):
                value_probs = next(histograms) / max(self.size, 1)
                dist_probs = _distance_histograms(value_probs, self.distance)[
                    :, _chunk_values(bits, chunk)
                ]
                for dist in reversed(range(self.distance + 1)):
                    counts_by_dist[dist] = (
                        counts_by_dist[dist::-1] * dist_probs[: dist + 1]
                    ).sum(axis=0)
            estimates.append(counts_by_dist.cumsum(axis=0))
        return np.array(estimates)


def _hamming_ball_sizes(bits: int, distance: int) -> np.ndarray:
    return np.cumsum([float(math.comb(bits, radius)) for radius in range(distance + 1)])


def _pieces(partition: list[int]) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / CHUNK_BITS))


def _chunk_values(bits: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    return bits[:, chunk] @ (1 << np.arange(len(chunk)))


def _distance_histograms(value_probs: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of fingerprints at each exact Hamming distance from each chunk value."""
    dist_probs = np.zeros((distance + 1, len(value_probs)))
    dist_probs[0] = value_probs
    for bit in range(CHUNK_BITS):
        dist_probs[1:] += dist_probs[:-1, np.arange(len(value_probs)) ^ (1 << bit)]
    return dist_probs
