"""Exact substring deduplication across a corpus, using De Bruijn graph compaction.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a
walk along these edges.

1. Filter out windows whose minimizer occurs only once, since they cannot be duplicates.
2. Count the remaining edges and keep those that occur more than once.
3. Self-join to merge each edge with its successor wherever no walk branches, starts or ends between
   them. This yields the endpoints of the nonbranching paths, which every walk traverses either in
   full or not at all.
4. Join with the walks to locate each occurrence of each path in the source text. Compare these
   spans by SHA-256 and remove all but the first occurrence of each.

Edges are only hashes, but the result is exact: if a hash collision maps different spans to one
path, their windows are compared individually. Every count is partially aggregated before the
shuffle, so the job tolerates skew from passages that occur in any fraction of the documents.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesift.functions.common import null_as_false
from namesift.llm.kmers import KmerHasher
from namesift.llm.texts import (
    iter_chunks,
    spans_to_mask,
    id_sort_key,
    map_texts,
    mask_to_spans,
    encode_utf8,
)
from namesift.operators.joins import Lookup
from namesift.workspace import reliable_checkpoint

WINDOW_WORDS = 20

# Documents are keyed by id and text hash. The hash distinguishes rows that share an id.
_DOCUMENT_KEYS = ["doc_id", "version"]
_WALK_KEYS = [*_DOCUMENT_KEYS, "walk"]

_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.binary()), ("spans", pa.list_(_SPAN_TYPE))]
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, hash_bits: int = 63
) -> DataFrame:
    """Remove every word covered by a window of `window_words` that duplicates an earlier window.

    Windows are ordered by document id, then by position, and are always compared on the original
    input. Adds `kept_text`, the text without the removed words and their trailing whitespace;
    `removed_spans`, their half-open word ranges; and `n_removed`.

    Null text is treated as empty, and text shorter than a window is unchanged. Null ids sort last.
    Duplicate rows count as one document and all get the same result; rows with the same id but
    different text are ordered by text hash. Texts are never truncated, empty input returns no rows,
    and existing columns with the output names are overwritten. Lowering `hash_bits` increases run
    time but does not affect the result.
    """
    if window_words < 2:
        raise ValueError(f"a window must have at least two words, not {window_words}")
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(encode_utf8("text")).alias("version"),
    )
    text = encode_utf8(F.col("row.text"))
    texts = keyed_docs.select(*_DOCUMENT_KEYS, text.alias("text"))
    duplicate_spans = _find_duplicate_spans(
        _find_verified_spans(texts, KmerHasher(window_words, hash_bits))
    )

    result_type = "text binary, spans array<struct<start: int, end: int>>"
    affected_text = F.when(F.col("starts").isNotNull(), text)
    removal_result = F.arrow_udf(_remove_spans, result_type)(
        affected_text, "starts", "ends"
    )
    n_removed = F.aggregate(
        "cut.spans", F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )
    row = (
        F.col("row")
        .withField("kept_text", F.coalesce("cut.text", text).cast("string"))
        .withField("removed_spans", F.col("cut.spans"))
        .withField("n_removed", n_removed)
    )
    joined = duplicate_spans.attach_sparse(keyed_docs)
    return (
        joined.withColumn("cut", removal_result)
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_verified_spans(texts: DataFrame, hasher: KmerHasher) -> DataFrame:
    """Find spans covering every repeated window, with equal windows at the same offset in equal
    spans. Returns the span `length` and sorted `starts` per walk and content `digest`.
    """
    walks = reliable_checkpoint(_find_candidate_walks(texts, hasher))
    steps = _explode_walk_edges(walks, hasher)
    endpoints = Lookup(find_path_endpoints(steps), ["edge"]).attach_sparse(
        steps.drop("next"), "inner"
    )
    spans = reliable_checkpoint(_extract_path_spans(walks, endpoints, hasher.k))

    digest_counts = spans.select("path", "digest").distinct().groupBy("path").count()
    collisions = Lookup(digest_counts.filter("count > 1"), ["path"])
    if not collisions.row_count:
        return spans
    last_window = F.col("start") + F.col("length") - hasher.k
    windows = collisions.attach(spans, "inner").withColumn("start", F.explode("starts"))
    windows = windows.withColumn(
        "position", F.explode(F.sequence("start", last_window))
    )
    single_edge_cols = {
        "edge": F.col("path"),
        "opens": F.lit(True),
        "closes": F.lit(True),
    }
    valid_spans = collisions.attach(spans).filter(F.col("count").isNull()).drop("count")
    return reliable_checkpoint(
        valid_spans.unionByName(
            _extract_path_spans(walks, windows.withColumns(single_edge_cols), hasher.k)
        )
    )


def _find_candidate_walks(texts: DataFrame, hasher: KmerHasher) -> DataFrame:
    """Find runs of possibly repeated windows. Only their words are reread until span removal."""
    schema = "anchor bigint, start int, end int"
    segments = _flat_map_texts(
        texts, _DOCUMENT_KEYS, hasher.anchored_stretches, [], schema
    )
    # The minimum of a single-row group is the row itself, which avoids a join back.
    aggs = (F.min(name).alias(name) for name in (*_DOCUMENT_KEYS, "start", "end"))
    unique_segments = (
        segments.groupBy("anchor").agg(F.count("*").alias("n"), *aggs).filter("n = 1")
    )
    # A document's segments are spread across all tasks, so partial aggregation would not help.
    by_document = unique_segments.repartition(*_DOCUMENT_KEYS).groupBy(*_DOCUMENT_KEYS)
    # Merge adjacent segments by dropping their shared boundaries.
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    skipped_spans = by_document.agg(
        F.array_except(starts, ends).alias("starts"),
        F.array_except(ends, starts).alias("ends"),
    )
    joined = _build_document_lookup(skipped_spans).attach(texts)
    return _flat_map_texts(
        joined,
        _DOCUMENT_KEYS,
        hasher.walks,
        ["starts", "ends"],
        "walk int, text binary",
    )


def _explode_walk_edges(walks: DataFrame, hasher: KmerHasher) -> DataFrame:
    """Explode walks into one row per window, with the `next` edge or 0 at the end of a walk."""
    edges = map_texts("text", lambda: hasher.edges, "array<bigint>").alias("edges")
    steps = walks.select(*_WALK_KEYS, edges).select("*", F.posexplode_outer("edges"))
    return steps.select(
        *_WALK_KEYS,
        (F.col("walk") + F.col("pos")).alias("position"),
        F.col("col").alias("edge"),
        F.coalesce(F.get("edges", F.col("pos") + 1), F.lit(0)).alias("next"),
    )


def find_path_endpoints(steps: DataFrame) -> DataFrame:
    """Return each repeated `edge` that `opens` or `closes` a maximal nonbranching path, or both.

    `steps` has one row per traversal of an `edge` (an odd number), with the `next` edge or 0. Two
    edges are merged if the first is always followed by the second and both have the same count,
    which implies that the second is also always preceded by the first.
    """
    # The sentinel is even, so it matches no edge. Unlike null, it is a distinct join key for each
    # edge, which avoids skew.
    sentinel = F.col("edge").bitwiseXOR(1)
    has_one_successor = (F.min("next") == F.max("next")) & (F.min("next") != 0)
    successor = F.when(has_one_successor, F.min("next")).otherwise(sentinel)
    edges = steps.groupBy("edge").agg(
        F.count("*").alias("walks"), successor.alias("successor")
    )
    edges = reliable_checkpoint(edges.filter("walks > 1"))

    incoming = edges.withColumnsRenamed({"edge": "before", "successor": "joint"})
    outgoing = edges.select(
        F.col("edge").alias("joint"), "walks", F.lit(True).alias("continues")
    )
    edge_pairs = incoming.join(outgoing, ["joint", "walks"], "full")
    is_start = F.col("before").isNull()
    is_end = F.col("continues").isNull()
    unmatched = edge_pairs.filter(is_start | is_end).groupBy(
        F.coalesce("before", "joint").alias("edge")
    )
    return unmatched.agg(
        F.bool_or(is_start).alias("opens"), F.bool_or(is_end).alias("closes")
    )


def _extract_path_spans(
    walks: DataFrame, endpoints: DataFrame, window_words: int
) -> DataFrame:
    """Extract and hash the span from each window that starts a path to the next that ends it."""
    path_starts = F.sort_array(
        F.collect_set(F.when(F.col("opens"), F.struct("position", "edge")))
    )
    path_ends = F.sort_array(F.collect_set(F.when(F.col("closes"), F.col("position"))))
    # Use a struct as the join key so that walks with a null document id still match.
    join_key = F.struct(*_WALK_KEYS).alias("key")
    traversals = endpoints.groupBy(join_key).agg(
        path_starts["edge"].alias("paths"),
        path_starts["position"].alias("firsts"),
        path_ends.alias("lasts"),
    )
    return _flat_map_texts(
        walks.select("*", join_key).join(traversals.hint("merge"), "key"),
        _WALK_KEYS,
        partial(_hash_spans, window_words=window_words),
        ["walk", "paths", "firsts", "lasts"],
        "path bigint, digest binary, length int, starts array<int>",
    )


def _find_duplicate_spans(spans: DataFrame) -> Lookup:
    """Return a per-document lookup of span `starts` and `ends`, excluding first occurrences."""
    starts, length = F.col("starts"), F.col("length")
    sort_key = F.struct(
        id_sort_key("doc_id").alias("id"), "version", starts[0].alias("start")
    )
    earliest = Lookup(
        spans.groupBy("digest").agg(F.min(sort_key).alias("earliest")), ["digest"]
    )
    remaining_starts = F.when(
        sort_key == F.col("earliest"), F.slice(starts, 2, F.size(starts))
    )
    duplicates = earliest.attach(spans, "inner").withColumn(
        "starts", remaining_starts.otherwise(starts)
    )

    def filter_boundary_starts(offset: int) -> Column:
        """Keep the starts of spans that neither overlap nor touch their neighbour at `offset`.

        This merges overlapping spans, which matters when a word repeats thousands of times.
        """
        return F.filter(
            starts,
            lambda start, i: ~null_as_false(
                F.abs(start - F.get(starts, i + offset)) <= length
            ),
        )

    ends = F.transform(filter_boundary_starts(1), lambda start: start + length)
    merged = F.struct(
        filter_boundary_starts(-1).alias("starts"), ends.alias("ends")
    ).alias("merged")
    duplicates = duplicates.filter(F.size(starts) > 0).select(*_DOCUMENT_KEYS, merged)
    bounds = (
        F.flatten(F.collect_set("merged")[name]).alias(name)
        for name in ("starts", "ends")
    )
    return _build_document_lookup(duplicates.groupBy(*_DOCUMENT_KEYS).agg(*bounds))


def _build_document_lookup(df: DataFrame) -> Lookup:
    return Lookup(df, _DOCUMENT_KEYS, null_is_key=True)


def _flat_map_texts(
    texts: DataFrame,
    keys: Sequence[str],
    func: Callable,
    input_cols: Sequence[str],
    schema: str,
) -> DataFrame:
    """Map each text to zero or more rows, preserving its `keys` columns.

    `func` takes a chunk of the texts and of each of the `input_cols`. It returns the source text
    index of each output row, along with the output columns.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[row_slice] for row_slice in iter_chunks(batch["text"])):
                text_indices, columns = func(
                    chunk["text"], *(chunk[name] for name in input_cols)
                )
                yield pa.record_batch(
                    {key: chunk[key].take(text_indices) for key in keys} | columns
                )

    key_schema = ", ".join(map(" ".join, texts.select(*keys).dtypes))
    input_df = texts.select(*dict.fromkeys([*keys, "text", *input_cols]))
    return input_df.mapInArrow(map_batches, f"{key_schema}, {schema}")


def _hash_spans(
    texts: pa.Array, walks: pa.Array, *passes: pa.ListArray, window_words: int
) -> tuple[np.ndarray, dict]:
    starts = defaultdict(list)
    rows = zip(texts.to_pylist(), walks.to_pylist(), *passes, strict=True)
    for text_index, (text, walk_start, *arrays) in enumerate(rows):
        words, arrays = text.split(), (
            array.values.to_numpy().tolist() for array in arrays
        )
        for path, first, last in zip(*arrays, strict=True):
            span = words[first - walk_start : last - walk_start + window_words]
            starts[
                text_index, path, hashlib.sha256(b" ".join(span)).digest(), len(span)
            ].append(first)
    text_indices, paths, digests, lengths = zip(*starts, strict=True)
    return np.array(text_indices), {
        "path": pa.array(paths, pa.int64()),
        "digest": pa.array(digests, pa.binary()),
        "length": pa.array(lengths, pa.int32()),
        "starts": pa.array(starts.values(), pa.list_(pa.int32())),
    }


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Return each text with the given word spans removed, along with the union of those spans."""

    def remove_from_text(
        text: pa.Scalar, *bounds: pa.ListScalar
    ) -> tuple[bytes | None, list]:
        if not text.is_valid:
            return None, []
        text = text.as_py()
        words = re.findall(rb"\S+\s*", text)
        is_removed = spans_to_mask(
            *(bound.values.to_numpy() for bound in bounds), len(words)
        )
        kept_parts = (
            b"".join(words[start:end])
            for start, end in zip(*mask_to_spans(~is_removed), strict=True)
        )
        indent = text[: len(text) - len(text.lstrip())]
        return indent + b"".join(kept_parts), list(
            zip(*mask_to_spans(is_removed), strict=True)
        )

    return pa.array(map(remove_from_text, texts, starts, ends), _REMOVAL_RESULT_TYPE)
