"""Tests comparing SimHash, the Hamming join and connected components with brute-force results."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from namesift.llm import pigeonhole
from namesift.llm.components import connected_components
from namesift.llm.pigeonhole import PigeonholeIndex, find_hamming_pairs
from namesift.llm.simhash import drop_near_duplicates, near_duplicate_components
from namesift.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_unchanged,
    create_documents_df,
    null_last,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows

# A long text and a sequence of variants, each differing from the previous one by a single word.
NEAR_DUPLICATE_CHAIN = [
    (100 - n, " ".join(["edited"] * n + random_text(1, 600).split()[n:]))
    for n in range(12)
]


def signed(code: int) -> int:
    return code - (code >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    tokens = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [
        tokens[start : start + 3] for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return signed(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def expected_components(rows) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    indices = range(len(rows))
    edges = [
        (a, b)
        for a, b in combinations(indices, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    return [
        (
            rows[i][0],
            fingerprints[i],
            min((rows[j][0] for j in component), key=null_last),
        )
        for i, component in reference_connected_components(indices, edges).items()
    ]


def skewed_fingerprints() -> list[int]:
    """Generate clusters of similar fingerprints. Half the centres have the same 16 bits cleared."""
    rng, codes = random.Random(0), set()
    for cluster in range(150):
        centre = rng.getrandbits(64) & (
            0xEEEE_EEEE_EEEE_EEEE if cluster % 2 else 2**64 - 1
        )
        for n_flips in range(6):
            codes.add(centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips)))
    return sorted(map(signed, codes))


@pytest.mark.parametrize(
    ("max_distance", "partitions"), [(3, None), (3, 2), (5, 3), (0, None)]
)
def test_hamming_join_finds_exactly_the_pairs_within_max_distance(
    spark, monkeypatch, max_distance, partitions
):
    # Lower the probe cost and bucket size to trigger unequal thresholds and bucket splits on a small table.
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 1)
    monkeypatch.setattr(pigeonhole, "BUCKET_CODES", 4)
    codes = skewed_fingerprints()
    codes_df = create_small_df(
        spark, [(code,) for code in codes], "code bigint"
    ).coalesce(2)
    actual = set(
        map(tuple, find_hamming_pairs(codes_df, max_distance, partitions).collect())
    )
    assert actual == {
        pair
        for pair in combinations(codes, 2)
        if hamming_distance(*pair) <= max_distance
    }


def test_correlated_bits_share_a_partition_skipped_by_skewed_codes(spark):
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 2**64, 6000, dtype=np.uint64)
    codes[:3000] &= np.uint64(0xEEEE_EEEE_EEEE_EEEE)
    codes_df = create_small_df(
        spark, [(code,) for code in codes.view(np.int64).tolist()], "code bigint"
    )
    index = PigeonholeIndex.fit(codes_df, max_distance=3, partitions=4)
    thresholds = index.thresholds(codes)
    assert sorted(index.partitions[0].bits) == list(range(0, 64, 4))
    assert (thresholds.sum(axis=0) == 0).all() and (thresholds[0, :3000] == -1).all()
    assert (thresholds[:, 3000:] == 0).mean() > 0.99


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 5, 50))
    candidates = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for code, actual in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(actual) == min(
            candidates, key=lambda allocation: costs[range(3), allocation, code].sum()
        )


def test_bit_partition_count_decreases_with_table_size():
    counts = [pigeonhole.choose_partition_count(n, 3) for n in (10**6, 10**8, 10**11)]
    assert counts == [4, 3, 2]


@pytest.mark.parametrize("batch_edges", [25, 1000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, setting, batch_edges
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(-60, 0)] + [(n, 100) for n in range(101, 200)]
    edges += [(rng.randrange(200, 260), rng.randrange(260, 320)) for _ in range(50)]
    edges_df = create_small_df(spark, [*edges, *edges, (7, 7)], "a bigint, b bigint")
    roots = dict(connected_components(edges_df, batch_edges).collect())
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {n: {m for m in roots if roots[m] == roots[n]} for n in roots} == expected


def test_components_are_labelled_with_minimum_doc_id(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *NEAR_DUPLICATE_CHAIN]
    expected = expected_components(rows)
    assert len({code for _, code, _ in expected}) > len(
        {component_id for _, _, component_id in expected}
    )
    components_df = near_duplicate_components(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(components_df, expected)


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *NEAR_DUPLICATE_CHAIN]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert_columns_unchanged(deduplicated_df, docs)
    expected = {
        (doc_id, code)
        for doc_id, code, component_id in expected_components(rows)
        if doc_id == component_id
    }
    assert_same_rows(
        [
            (row.doc_id, reference_simhash(row.text))
            for row in deduplicated_df.collect()
        ],
        list(expected),
    )
