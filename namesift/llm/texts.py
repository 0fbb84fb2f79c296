"""Word tokenization helpers for Spark columns and for arrays within tasks.

Words are delimited by the six ASCII whitespace characters. `bytes.split` and Arrow's ASCII kernels
split on the same six, so texts are passed to tasks as UTF-8 bytes and tokenized without decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from namesift.functions.common import ColumnOrName, as_column

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate amount of text a task processes at a time, chosen to keep its arrays in CPU cache.
CHUNK_BYTES = 2**20


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text).cast("binary"), F.lit(b""))


def split_words(text: ColumnOrName) -> Column:
    """Split text into an ordered array of words, which is empty for null text."""
    return F.regexp_extract_all(
        F.coalesce(as_column(text), F.lit("")), F.lit(WORD_PATTERN), 0
    )


def id_sort_key(row_id: ColumnOrName) -> Column:
    """Build a struct that sorts ids ascending, nulls last. Its `id` field holds the original id."""
    row_id = as_column(row_id)
    return F.struct(row_id.isNull().alias("missing"), row_id.alias("id"))


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `CHUNK_BYTES`."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    text: ColumnOrName,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Map each text to one value with an Arrow UDF.

    `func_factory` is called once per task to create the function applied to chunks of UTF-8 texts.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            for chunk in iter_chunks(texts):
                yield func(texts[chunk])
        # The Python worker is reused and would otherwise retain the memory that Arrow has freed.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, result_type)(encode_utf8(text))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `values` with a leading zero."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size `length` marking positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values in `mask`."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, flattened and dictionary-encoded as indices into `vocabulary`.

    The words of text `i` are `ids[offsets[i]:offsets[i + 1]]`.
    """

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Tokenize an array of UTF-8 texts, which must not contain nulls."""
        tokens = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).view(pa.large_string())
        )
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.filter(is_word).dictionary_encode()
        offsets = prefix_sums(is_word)[tokens.offsets.to_numpy()]
        return cls(
            words.indices.to_numpy(), offsets, words.dictionary.view(pa.large_binary())
        )

    def owners(self) -> np.ndarray:
        """Return the source text index of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return np.diff(prefix_sums(values)[self.offsets])
