"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from namesift.functions.common import sum_columns, as_column, comparable_columns
from namesift.operators.bloom import BloomFilter, compute_num_blocks
from namesift.workspace import reliable_checkpoint

BROADCAST_LIMIT_SETTING = "spark.namesift.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# A key is hot if a sample estimates that it fills at least the threshold fraction of a partition.
HOT_KEY_SAMPLE_FRACTION = 0.01
HOT_KEY_LOAD_THRESHOLD = 0.25

# Salt buckets are sized so that this many fill one partition, which spreads hot keys evenly.
SALT_BUCKETS_PER_PARTITION = 128


class Lookup:
    """A checkpointed lookup table with one row per key and a size-based join strategy.

    Spark cannot estimate the size of an aggregate, so by default it would shuffle the large side
    even for a tiny lookup. This class measures the lookup first and broadcasts it if it is within
    the broadcast limit. Otherwise both sides are shuffled, with the hot keys salted.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], null_is_key: bool = False):
        self.rows = reliable_checkpoint(rows)
        self.keys = list(keys)
        self.null_is_key = null_is_key
        size_aggs = F.count("*"), F.coalesce(F.sum(_estimate_row_bytes(rows)), F.lit(0))
        self.row_count, size_bytes = self.rows.agg(*size_aggs).first()
        limit = rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.max_broadcast_bytes = int(limit)
        self.fits_in_memory = size_bytes <= self.max_broadcast_bytes

    def attach(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Add the lookup's non-key columns to `facts` with a "left" or "inner" join on the keys."""
        if self.fits_in_memory:
            return _join(
                facts, F.broadcast(self.rows), self.keys, how, self.null_is_key
            )
        # The merge hint prevents a broadcast if Spark underestimates the lookup's size.
        return salted_join(
            facts, self.rows.hint("merge"), self.keys, how, self.null_is_key
        )

    def attach_sparse(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join like `attach`, optimized for a large fact table in which most rows have no match.

        Above the broadcast limit, a Bloom filter of the keys is broadcast instead of the lookup,
        and only the fact rows that pass it are shuffled. A "left" join rescans `facts` for the
        remaining rows. The same limit applies to the filter, which fits about 100 times as many
        keys; beyond that, all fact rows are shuffled. Every strategy returns the same result.
        """
        num_blocks = compute_num_blocks(self.row_count, self.max_broadcast_bytes)
        if self.fits_in_memory or not num_blocks:
            return self.attach(facts, how)
        bloom_filter = BloomFilter(
            self.rows, _key_hash(facts, self.rows, self.keys), num_blocks
        )
        candidates, unmatched = bloom_filter.split(facts)
        joined = self.attach(candidates, how)
        if how == "inner":
            return joined
        lookup_fields = joined.schema.fields[len(facts.columns) :]
        return joined.union(
            unmatched.select(
                "*", *(F.lit(None).cast(f.dataType) for f in lookup_fields)
            )
        )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_is_key: bool = False,
) -> DataFrame:
    """Run a "left" or "inner" join, salting hot keys to spread their rows across tasks.

    Only the lookup rows for hot keys are replicated. Hot keys are detected by sampling, which
    affects load balancing but never the result.
    """
    key_hash = _key_hash(facts, lookup, keys)
    salt_counts = _hot_key_salt_counts(facts, key_hash)
    if not salt_counts:
        return _join(facts, lookup, keys, how, null_is_key)

    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    num_buckets = F.when(
        key_hash.isin(*salt_counts), salt_count_map[key_hash]
    ).otherwise(1)
    # Unlike a random salt, a hash of the partition ID and row content is stable across retries.
    row_hash = F.hash(F.spark_partition_id(), *comparable_columns(facts))
    facts = facts.withColumn("_salt", F.pmod(row_hash, num_buckets))
    lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return _join(facts, lookup, [*keys, "_salt"], how, null_is_key).drop("_salt")


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return the values of `key` that have too many rows for one task, based on a sample."""
    return list(_hot_key_salt_counts(rows, as_column(key)))


def with_source(df: DataFrame, sources: DataFrame, *columns: str) -> DataFrame:
    """Left join `columns` from `sources` on `source_id`; null or unknown sources yield nulls.

    `sources` is a stored table, so Spark knows its size and broadcasts it only when it is small.
    Otherwise, adaptive query execution splits any skewed partitions.
    """
    return df.join(sources.select("source_id", *columns), "source_id", "left")


def _key_hash(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys as a common type, so equal `int` and `bigint` keys get the same hash."""
    common_schema = facts.select(*keys).union(lookup.select(*keys)).schema
    return F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )


def _hot_key_salt_counts(facts: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets.

    The per-key loads sum to the number of partitions, which bounds the number of hot keys.
    """
    sample = facts.select(key_hash.alias("key")).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    counts = reliable_checkpoint(sample.groupBy("key").agg(F.count("*").alias("rows")))
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    load = F.col("rows") * num_partitions / counts.agg(F.sum("rows")).scalar()
    hot_key_counts = counts.filter(
        (F.col("rows") > 1) & (load >= HOT_KEY_LOAD_THRESHOLD)
    )
    return dict(
        hot_key_counts.select(
            "key", F.ceil(load * SALT_BUCKETS_PER_PARTITION)
        ).collect()
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of a row in a hash table."""
    return 32 + sum_columns(
        _estimate_value_bytes(as_column(field.name), field.dataType)
        for field in df.schema
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size as an 8-byte slot plus any string, binary, array or struct data."""
    zero = F.lit(0).cast("long")
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case ArrayType(elementType=NumericType()):
            payload_bytes = F.array_size(value).cast("long") * 8
        case ArrayType(elementType=element_type):
            payload_bytes = F.aggregate(
                value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
            )
        case StructType():
            payload_bytes = sum_columns(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case _:
            payload_bytes = zero
    return 8 + F.coalesce(payload_bytes, zero)


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    null_is_key: bool,
) -> DataFrame:
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is joined by 'left' or 'inner', not {how!r}")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if null_is_key
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    return facts.join(
        lookup.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
