"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration gives the nodes new pseudo-random ranks. Every task finds the components of a bounded
batch of edges, and every node merges into the lowest-ranked node it is connected to in any batch.
This shrinks any graph by a constant factor on average, so the number of iterations is logarithmic
even for a long chain. Fully contracted components drop out of later iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesift.operators.joins import Lookup
from namesift.workspace import reliable_checkpoint

# Approximate number of edges that a task holds in memory at a time.
BATCH_EDGES = 2**20


def connected_components(
    raw_edges: DataFrame, batch_edges: int = BATCH_EDGES
) -> DataFrame:
    """Map each `node` that is linked to another to its component's representative node, `leader`.

    `raw_edges` has the non-null long columns `a` and `b`. Edges are undirected and may be
    duplicated.
    """
    edges = _deduplicate_edges(raw_edges)
    mappings: list[Lookup] = []
    while edge_count := edges.count():
        ranks = (
            F.xxhash64(F.lit(len(mappings)), column).alias(f"{column}_rank")
            for column in "ab"
        )
        ranked_edges = edges.select("*", *ranks).coalesce(
            math.ceil(edge_count / batch_edges)
        )
        propose_fn = partial(_propose_leaders, batch_edges=batch_edges)
        proposals = ranked_edges.mapInArrow(
            propose_fn, "node bigint, leader bigint, rank bigint"
        )
        min_rank_leader = F.min_by("leader", "rank").alias("leader")
        leaders = Lookup(proposals.groupBy("node").agg(min_rank_leader), ["node"])
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
        )
        mappings.append(leaders)
    if not mappings:
        return edges.toDF("node", "leader")

    # Compose the mappings in reverse order, so each large early table is joined only once.
    final_mapping = mappings.pop()
    while mappings:
        resolved_df = _relabel_nodes(
            mappings.pop().rows.toDF("member", "via"), "via", final_mapping
        )
        final_mapping = Lookup(resolved_df.toDF("node", "leader"), ["node"])
    return final_mapping.rows


def _deduplicate_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return reliable_checkpoint(edges.filter("a != b").distinct())


def _relabel_nodes(df: DataFrame, column: str, leaders: Lookup) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined_df = leaders.attach(df.withColumnRenamed(column, "node"))
    return joined_df.withColumn(column, F.coalesce("leader", "node")).select(df.columns)


def _propose_leaders(
    batches: Iterator[pa.RecordBatch], batch_edges: int
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffer = [first_batch]
        edge_count = len(first_batch)
        while edge_count < batch_edges and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            edge_count += len(batch)
        yield _find_local_components(pa.Table.from_batches(buffer))


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its component within this batch of edges."""
    nodes, ranks = (
        np.concatenate([edges[column + suffix].to_numpy() for column in "ab"])
        for suffix in ("", "_rank")
    )
    ranks, first_indices, endpoints = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes, (a, b) = nodes[first_indices], np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "leader": nodes[root], "rank": ranks[root]})
