"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesift.functions.common import ColumnOrName
from namesift.llm.components import connected_components
from namesift.llm.pigeonhole import find_hamming_pairs
from namesift.llm.texts import id_sort_key, map_texts
from namesift.operators.joins import Lookup
from namesift.workspace import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
HASH_SEED = 42


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the full text's SimHash as a long: the bits set in over half of its shingle hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased, joined by spaces and hashed
    with XXH64. Repeated shingles count once per occurrence. Text with fewer words forms a single
    shingle. Null or blank text returns 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(text, lambda: compute_fingerprints, "bigint")


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `fingerprint` and `component_id` for each row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component.

    Texts without words share fingerprint 0 and are clustered normally. Duplicate rows are
    preserved. Rows with null ids are also clustered, but `component_id` is null only if the
    component has no other id. Texts are never truncated, other columns are ignored, and empty
    input returns no rows.
    """
    fingerprints = reliable_checkpoint(
        docs.select("doc_id", simhash("text", shingle_words).alias("code"))
    )
    clustered_df = _find_component_representatives(
        fingerprints, F.col("doc_id"), max_distance
    ).attach(fingerprints)
    component_id = F.coalesce("winner", "doc_id").alias("component_id")
    return clustered_df.select(
        "doc_id", F.col("code").alias("fingerprint"), component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_components` component, with its columns unchanged.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    and then arbitrarily.
    """
    sort_key = F.struct(id_sort_key("doc_id"), F.xxhash64("text")).alias("claim")
    fingerprints = reliable_checkpoint(
        docs.select(sort_key, simhash("text", shingle_words).alias("code"))
    )
    clustered_df = _find_component_representatives(
        fingerprints, F.col("claim"), max_distance
    ).attach(fingerprints, "inner")
    keep_flags = clustered_df.groupBy(
        "claim", (F.col("claim") == F.col("winner")).alias("wins")
    ).count()
    duplicate_lookup = Lookup(
        keep_flags.filter("NOT wins OR count > 1").drop("count"), ["claim"]
    )

    flagged_df = duplicate_lookup.attach_sparse(
        docs.select(F.struct("*").alias("row"), sort_key)
    )
    deduped_df = flagged_df.filter(F.col("wins").isNull())
    if not duplicate_lookup.rows.filter("wins").isEmpty():
        deduped_df = deduped_df.unionByName(
            flagged_df.filter("wins").dropDuplicates(["claim"])
        )
    return deduped_df.select("row.*")


def _find_component_representatives(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> Lookup:
    """Map each `code` in a multi-row component to `winner`, the component's minimum `sort_key`.

    Fingerprints are deduplicated first, so the pair search and graph only process distinct codes.
    """
    aggregations = F.min(sort_key).alias("winner"), F.count("*").alias("rows")
    codes = reliable_checkpoint(fingerprints.groupBy("code").agg(*aggregations))
    components = connected_components(
        find_hamming_pairs(codes.select("code"), max_distance)
    )
    codes = Lookup(components.withColumnRenamed("node", "code"), ["code"]).attach(codes)
    duplicates = codes.filter("rows > 1 OR leader IS NOT NULL")
    duplicates = reliable_checkpoint(
        duplicates.select(
            "code", "winner", F.coalesce("leader", "code").alias("leader")
        )
    )
    representatives = Lookup(
        duplicates.groupBy("leader").agg(F.min("winner").alias("winner")), ["leader"]
    )
    return Lookup(
        representatives.attach(duplicates.drop("winner"), "inner").drop("leader"),
        ["code"],
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
