"""Exact Hamming-distance self-join of 64-bit codes using the generalised pigeonhole principle.

Split the bits into m partitions and give partition i a threshold t_i >= -1. If the thresholds sum
to d - m + 1, two codes within distance d are within t_i of each other in at least one partition
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such allocation finds every
neighbour, so each code uses the one with the lowest estimated cost. A code can skip a partition
where it falls in a hot bucket, in exchange for a larger probe radius in another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesift.llm.texts import prefix_sums

BITS = 64
MAX_DISTANCE = 15

# Exact histograms cover segments of at most this many bits, which bounds their size.
SEGMENT_BITS = 16

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50

# Buckets expected to hold more codes than this are salted into sub-buckets.
BUCKET_CODES = 4096

_PROBES_PER_BATCH = 2**18
_ENTRY = "part tinyint, value bigint, piece int, code bigint"


def find_hamming_pairs(
    codes: DataFrame, max_distance: int, partitions: int | None = None
) -> DataFrame:
    """Return all code pairs `a` < `b` within Hamming distance `max_distance`. Pairs may repeat.

    `codes` must have a single column, `code`, of distinct non-null longs. It is scanned several
    times, so cache or checkpoint it first. The number of bit partitions affects only performance
    and is derived from the row count by default.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    index = PigeonholeIndex.fit(codes, max_distance, partitions)
    entries = codes.mapInArrow(index.entries, _ENTRY).withColumnRenamed("code", "a")
    probes = codes.mapInArrow(index.probes, _ENTRY).withColumnRenamed("code", "b")
    candidates = probes.join(entries.hint("merge"), ["part", "value", "piece"])
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return candidates.filter(
        (F.col("a") < F.col("b")) & (distance <= max_distance)
    ).select("a", "b")


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions with one frequency table per segment. Entry `[d][v]` of a table is
    the fraction of all codes whose segment value is at Hamming distance `d` from `v`.
    """

    bits: Sequence[int]
    shares: Sequence[np.ndarray]

    def values(self, codes: np.ndarray) -> np.ndarray:
        """Mask the codes to this partition's bits."""
        return codes & np.uint64(_bitmask(self.bits))

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip up to `threshold` of this partition's bits."""
        combos_by_size = (
            combinations(self.bits, size) for size in range(threshold + 1)
        )
        return np.array(
            [_bitmask(bits) for combos in combos_by_size for bits in combos],
            dtype=np.uint64,
        )

    def share_within(self, codes: np.ndarray, threshold: int) -> np.ndarray:
        """Estimate probe selectivity, assuming independent segments.

        Row `t` holds the fraction of all codes within distance `t` of each input code.
        """
        pmf = np.zeros((threshold + 1, len(codes)))
        pmf[0] = 1
        for bits, frequencies in zip(
            _split_segments(self.bits), self.shares, strict=True
        ):
            segment_pmf = frequencies[: threshold + 1, _extract_bits(codes, bits)]
            pmf = np.array(
                [
                    (pmf[: d + 1] * segment_pmf[d::-1]).sum(axis=0)
                    for d in range(threshold + 1)
                ]
            )
        return pmf.cumsum(axis=0)


@dataclass(frozen=True)
class PigeonholeIndex:
    """Statistics that tasks use to index and probe codes. A few megabytes at any input size."""

    partitions: Sequence[BitPartition]
    code_count: int
    max_distance: int

    @classmethod
    def fit(
        cls, codes: DataFrame, max_distance: int, partitions: int | None
    ) -> PigeonholeIndex:
        """Partition the bits and compute segment histograms over all codes."""
        code_count, cooccurrences = _count_bit_cooccurrences(codes)
        partitions = partitions or choose_partition_count(code_count, max_distance)
        groups = group_correlated_bits(
            _correlations(code_count, cooccurrences), partitions
        )
        counts = iter(
            _value_counts(
                codes, [bits for group in groups for bits in _split_segments(group)]
            )
        )

        def build_next_table() -> np.ndarray:
            return _sum_shares_by_distance(
                next(counts) / max(code_count, 1), max_distance
            )

        fitted = [
            BitPartition(group, [build_next_table() for _ in _split_segments(group)])
            for group in groups
        ]
        return cls(fitted, code_count, max_distance)

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return the lowest-cost probe thresholds, indexed by partition and then by code."""
        costs = np.zeros((len(self.partitions), self.max_distance + 2, len(codes)))
        for cost, partition in zip(costs, self.partitions, strict=True):
            probe_counts = [
                _hamming_ball_size(len(partition.bits), t)
                for t in range(self.max_distance + 1)
            ]
            candidate_counts = self.code_count * partition.share_within(
                codes, self.max_distance
            )
            cost[1:] = (
                candidate_counts
                + PROBE_COST * np.array(probe_counts, dtype=float)[:, None]
            )
        return allocate_thresholds(costs) - 1

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one index entry per code and bit partition, keyed by masked value and salt."""
        for codes in map(_codes_to_numpy, batches):
            hashes = (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(
                np.int64
            )
            for partition_id, partition in enumerate(self.partitions):
                salts = hashes % self._pieces(partition, codes)
                yield _build_entry_batch(
                    partition_id, partition.values(codes), salts, codes
                )

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit a probe for every salt of every bucket within each code's thresholds."""
        for codes in map(_codes_to_numpy, batches):
            for partition_id, thresholds in enumerate(self.thresholds(codes)):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    yield from self._probe(
                        partition_id, codes[thresholds == threshold], threshold
                    )

    def _probe(
        self, partition_id: int, codes: np.ndarray, threshold: int
    ) -> Iterator[pa.RecordBatch]:
        partition = self.partitions[partition_id]
        masks = partition.flips(threshold)
        for chunk in np.array_split(
            codes, math.ceil(len(codes) * len(masks) / _PROBES_PER_BATCH)
        ):
            values = (partition.values(chunk)[:, None] ^ masks).ravel()
            salt_counts = self._pieces(partition, values)
            probe_ids = np.repeat(np.arange(len(values)), salt_counts)
            salts = np.arange(len(probe_ids)) - prefix_sums(salt_counts)[probe_ids]
            yield _build_entry_batch(
                partition_id, values[probe_ids], salts, chunk[probe_ids // len(masks)]
            )

    def _pieces(self, partition: BitPartition, values: np.ndarray) -> np.ndarray:
        expected_sizes = self.code_count * partition.share_within(values, 0)[0]
        return (expected_sizes // BUCKET_CODES).astype(np.int64) + 1


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Allocate each code's budget across the partitions to minimise total cost.

    `costs[i][k][c]` is the cost of allocating `k` units to partition `i` for code `c`. The budget
    is the largest `k`. Uses dynamic programming over the partitions, vectorised across codes.
    """
    budget = costs.shape[1] - 1
    code_indices = np.arange(costs.shape[2])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(len(code_indices), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, code_indices])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)])


def choose_partition_count(code_count: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated join cost.

    Wide partitions need more probes, while narrow ones produce larger buckets. At distance 3 this
    gives four partitions for millions of codes and two for billions.
    """

    def estimate_cost(partitions: int) -> float:
        width = BITS // partitions
        allocations = map(len, np.array_split(np.arange(max_distance + 1), partitions))
        probe_count = sum(_hamming_ball_size(width, units - 1) for units in allocations)
        return (
            PROBE_COST * (partitions + probe_count)
            + probe_count * code_count / 2**width
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(correlations: np.ndarray, partitions: int) -> list[list[int]]:
    """Greedily cluster the bits by correlation into groups of roughly equal size.

    This concentrates data skew in a few partitions, which threshold allocation can then avoid.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(np.arange(BITS), partitions)):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(group)
    return groups


def _count_bit_cooccurrences(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Return the code count and a matrix of how many codes have each pair of bits set."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_count = 0
        cooccurrences = np.zeros((BITS, BITS))
        for values in map(_codes_to_numpy, batches):
            bits = (values.view(np.int64)[:, None] >> np.arange(BITS) & 1).astype(float)
            row_count = row_count + len(values)
            cooccurrences = cooccurrences + bits.T @ bits
        yield pa.record_batch(
            {"sums": [np.append(cooccurrences, row_count).astype(np.int64)]}
        )

    cells = codes.mapInArrow(compute_partial_counts, "sums array<bigint>").select(
        F.posexplode("sums")
    )
    sums = _to_dense_array(cells.groupBy("pos").sum("col"), BITS * BITS + 1)
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def _correlations(code_count: int, cooccurrences: np.ndarray) -> np.ndarray:
    """Return the Pearson correlation matrix of the bits. Two constant bits count as correlated."""
    joint_prob = cooccurrences / max(code_count, 1)
    mean = joint_prob.diagonal()
    std = np.sqrt(mean * (1 - mean))
    scale = np.outer(std, std)
    both_constant = np.outer(std == 0, std == 0)
    return np.divide(
        joint_prob - np.outer(mean, mean),
        scale,
        out=both_constant * 1.0,
        where=scale > 0,
    )


def _value_counts(
    codes: DataFrame, segments: Sequence[Sequence[int]]
) -> list[np.ndarray]:
    """Return a histogram of values for each bit segment."""
    offsets = prefix_sums(np.array([2 ** len(bits) for bits in segments]))
    bins = (
        " + ".join(
            [
                str(offset),
                *(f"{2**i} * getbit(code, {bit})" for i, bit in enumerate(bits)),
            ]
        )
        for offset, bits in zip(offsets, segments, strict=False)
    )
    bins = codes.select(F.explode(F.array(*map(F.expr, bins))).alias("cell"))
    return np.split(
        _to_dense_array(bins.groupBy("cell").count(), offsets[-1]), offsets[1:-1]
    )


def _to_dense_array(sparse_df: DataFrame, length: int) -> np.ndarray:
    """Collect (position, value) rows into a zero-filled array of the given length."""
    positions, values = (column.to_numpy() for column in sparse_df.toArrow().columns)
    dense = np.zeros(length, dtype=np.int64)
    dense[positions] = values
    return dense


def _sum_shares_by_distance(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    """Build a table where `[d][v]` is the total frequency of values at distance `d` from `v`."""
    table = np.zeros((max_distance + 1, len(frequencies)), dtype=np.float32)
    table[0] = frequencies
    for bit in range(len(frequencies).bit_length() - 1):
        table[1:] += table[:-1, np.arange(len(frequencies)) ^ 1 << bit]
    return table


def _split_segments(bits: Sequence[int]) -> list[list[int]]:
    return [
        part.tolist()
        for part in np.array_split(bits, math.ceil(len(bits) / SEGMENT_BITS))
    ]


def _extract_bits(codes: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the given bits of each code into an integer, least significant bit first."""
    return sum(
        (codes.view(np.int64) >> bit & 1) << position
        for position, bit in enumerate(bits)
    )


def _bitmask(bits: Sequence[int]) -> int:
    return sum(1 << bit for bit in bits)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _codes_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["code"].to_numpy().view(np.uint64)


def _build_entry_batch(
    part: int, values: np.ndarray, salts: np.ndarray, codes: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "part": np.full(len(codes), part, dtype=np.int8),
            "value": values.view(np.int64),
            "piece": salts.astype(np.int32),
            "code": codes.view(np.int64),
        }
    )
