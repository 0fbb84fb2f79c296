"""Range-partition records by a sort key into shards of roughly equal size.

Splitters are quantiles of a size-weighted sample of the keys, and define many more ranges than
there are shards. Exact range sizes are then computed, oversized ranges are resampled and split,
and consecutive ranges are packed into shards. As a result, shard balance does not depend on
sampling error, and no task has to hold a whole shard.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesift.functions.common import ColumnOrName, as_column, uniform_hash
from namesift.llm.texts import encode_utf8
from namesift.sources.tables import create_small_df
from namesift.workspace import reliable_checkpoint

RANGES_PER_SHARD = 64
RANGES_PER_TASK = 4

# Sample size limits. Smaller samples need more splitting rounds but do not hurt shard balance.
SAMPLES_PER_RANGE = 32
MAX_SAMPLE = 2**20

# A range is oversized if it exceeds the target size by more than this factor.
MAX_RANGE_LOAD_FACTOR = 2

# Records with the same key stay in one shard unless they exceed this fraction of its size.
MAX_GROUP_SHARE = 0.1

# Records are ordered by (key, id).
SortKey = tuple[bytes, int]

_MAX_ID = 2**63 - 1


class _Range(NamedTuple):
    number: int
    rows: int
    size: int
    weight: float
    first: SortKey
    last: SortKey


def text_size(text: ColumnOrName = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 byte length plus one separator byte."""
    return F.octet_length(encode_utf8(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: ColumnOrName | None = None,
    size: ColumnOrName | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` id and a consecutive, zero-based `slot` within that shard.

    Shards and slots are ordered bytewise by `key`, a string or binary column, and then by `doc_id`.
    The default key is a hash of the text, which shuffles the corpus and co-locates identical texts.
    `size` defaults to `text_size`.

    A null text or key is treated as empty, null ids sort last, and sizes are clamped to at least 1.
    Rows with the same key and id get adjacent slots in one shard. With fewer rows than shards, the
    trailing shards are empty. Empty input returns no rows. A text larger than a shard is not split.
    Existing `shard` and `slot` columns are overwritten; all other columns pass through.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    spark = docs.sparkSession
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        encode_utf8(
            F.hex(F.xxhash64(encode_utf8("text"))) if key is None else key
        ).alias("key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.greatest(text_size() if size is None else as_column(size), F.lit(1)).alias(
            "size"
        ),
    )
    target_ranges = max(num_shards * RANGES_PER_SHARD, num_tasks * RANGES_PER_TASK)
    splitters, ranges = _choose_splitters(
        reliable_checkpoint(keyed_df.drop("row")), target_ranges, seed
    )

    # One row per range, so the table scales with the shard and task counts, not the data size.
    layout_df = create_small_df(
        spark,
        list(_pack_ranges(ranges, num_shards)),
        "range int, shard int, start bigint",
    )
    bucketed_df = keyed_df.withColumn("range", _range_index(splitters)).join(
        F.broadcast(layout_df), "range"
    )
    task_id = F.floor(F.col("range") / (len(splitters) + 1) * num_tasks).cast("int")
    bucketed_df = bucketed_df.withColumn("task", task_id).repartitionById(
        num_tasks, "task"
    )
    range_row_number = F.row_number().over(
        Window.partitionBy("task", "range").orderBy("key", "id")
    )
    row = F.col("row").withField("shard", F.col("shard"))
    row = row.withField("slot", F.col("start") + range_row_number - 1)
    return bucketed_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new Parquet directory, as `shard=<n>` in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _choose_splitters(
    keys_df: DataFrame, target_ranges: int, seed: int
) -> tuple[list[SortKey], list[_Range]]:
    """Start from a single range and subdivide until no splittable range is oversized."""
    mean_size = keys_df.agg(F.sum("size") / F.count("*")).first()[0] or 0
    # Set a minimum weight: many tiny records could fit one range by size yet overload its task.
    keys_df = keys_df.withColumn(
        "weight", F.greatest("size", F.lit(int(mean_size // 2)))
    )
    splitters: list[SortKey] = []
    for iteration in count():
        bucketed_df = keys_df.withColumn("range", _range_index(splitters))
        ranges = _collect_range_stats(bucketed_df)
        target_weight = sum(r.weight for r in ranges) / target_ranges
        oversized = [
            r
            for r in ranges
            if r.weight > MAX_RANGE_LOAD_FACTOR * target_weight and r.first != r.last
        ]
        if not oversized:
            break
        interval = max(
            target_weight / SAMPLES_PER_RANGE,
            sum(r.weight for r in oversized) / MAX_SAMPLE,
        )
        samples = _sample_ranges(bucketed_df, oversized, interval, seed + iteration)
        for stats in oversized:
            splitters += _quantile_splitters(
                stats, samples[stats.number], math.ceil(stats.weight / target_weight)
            )
        splitters.sort()
    return splitters, ranges


def _range_index(splitters: Sequence[SortKey]) -> Column:
    """Return each record's range index: the number of splitters at or before its sort key."""
    if not splitters:
        return F.lit(0)

    def search(keys: pa.Array, ids: pa.Array) -> pa.Array:
        sort_keys = zip(keys.to_pylist(), ids.to_pylist(), strict=True)
        return pa.array(
            [bisect_right(splitters, sort_key) for sort_key in sort_keys], pa.int32()
        )

    return F.arrow_udf(search, "int")("key", "id")


def _collect_range_stats(bucketed_df: DataFrame) -> list[_Range]:
    sort_key = F.struct("key", "id")
    aggregations = (
        F.count("*"),
        F.sum("size"),
        F.sum("weight"),
        F.min(sort_key),
        F.max(sort_key),
    )
    return sorted(
        _Range(*totals, (bytes(first.key), first.id), (bytes(last.key), last.id))
        for *totals, first, last in bucketed_df.groupBy("range")
        .agg(*aggregations)
        .collect()
    )


def _sample_ranges(
    bucketed_df: DataFrame, ranges: Sequence[_Range], interval: float, seed: int
) -> dict[int, list[tuple[SortKey, float]]]:
    """Sample about one sort key per `interval` of weight from each range.

    Keys are returned in sorted order, each with the total weight it represents.
    """
    filtered_df = bucketed_df.filter(
        F.expr(f"range IN ({', '.join(str(r.number) for r in ranges)})")
    )
    sampled_df = filtered_df.filter(
        uniform_hash(F.lit(seed), "key", "id") * interval < F.col("weight")
    )
    sampled_df = sampled_df.groupBy("range", "key", "id").agg(
        F.sum(F.greatest("weight", F.lit(interval)))
    )
    samples = defaultdict(list)
    for range_id, key, row_id, weight in sorted(sampled_df.collect()):
        samples[range_id].append(((bytes(key), row_id), weight))
    return samples


def _quantile_splitters(
    stats: _Range, sample: Sequence[tuple[SortKey, float]], num_buckets: int
) -> set[SortKey]:
    """Return splitters dividing a range into equal-weight buckets. The result is never empty."""
    weights = np.array([weight for _, weight in sample])
    bucket_ids = (
        (np.cumsum(weights) - weights / 2) * num_buckets // max(weights.sum(), 1)
    )
    return {sample[i + 1][0] for i in np.flatnonzero(np.diff(bucket_ids))} or {
        stats.last
    }


def _pack_ranges(
    ranges: Sequence[_Range], num_shards: int
) -> Iterator[tuple[int, int, int]]:
    """Pack consecutive ranges into shards, yielding (range number, shard, first slot).

    Each shard ends at the boundary closest to an even split of the remaining data.
    """
    remaining_size = sum(stats.size for stats in ranges)
    shard = shard_size = slot = 0
    for group in _group_ranges_by_key(
        ranges, MAX_GROUP_SHARE * remaining_size / num_shards
    ):
        group_size = sum(stats.size for stats in group)
        if shard_size and shard_size + group_size / 2 > remaining_size / (
            num_shards - shard
        ):
            shard = shard + 1
            remaining_size = remaining_size - shard_size
            shard_size = 0
            slot = 0
        shard_size += group_size
        for stats in group:
            yield stats.number, shard, slot
            slot += stats.rows


def _group_ranges_by_key(
    ranges: Sequence[_Range], max_size: float
) -> Iterator[Sequence[_Range]]:
    """Group adjacent ranges that share a key. Groups over `max_size` are split into single ranges."""
    start = 0
    for end in range(1, len(ranges) + 1):
        if end == len(ranges) or ranges[end].first[0] != ranges[end - 1].last[0]:
            group, start = ranges[start:end], end
            yield from (
                [group]
                if sum(r.size for r in group) <= max_size
                else ([r] for r in group)
            )
