"""Hashes of the word k-mers of texts, computed inside tasks a chunk of texts at a time.

A k-mer is a window of k consecutive words of one text, and its position is that of its first word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from namesift.llm.texts import WordBatch, spans_to_mask, prefix_sums, mask_to_spans

# Any odd number with well mixed bits serves as the base of the polynomial hash.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class KmerHasher:
    """Hashes windows of `k` words to odd numbers with `bits` significant bits."""

    k: int
    bits: int = 63

    def anchored_stretches(self, texts: pa.Array) -> tuple[np.ndarray, dict]:
        """Cut the windows into stretches that share their minimizer, the `anchor`.

        A window's minimizer is the shorter word sequence in it with the least hash, so equal
        windows have equal anchors, and they never share a stretch. Returns each stretch's text
        index, and its columns `anchor`, `start` and `end`.
        """
        words = WordBatch.of(texts)
        anchor_words = (self.k + 1) // 2
        anchors = _ngram_hashes(words, anchor_words)
        windows = np.flatnonzero(self._starts_window(words))
        places = _sliding_argmin(anchors, self.k - anchor_words + 1)[windows]
        firsts = np.flatnonzero(np.diff(places, prepend=-1))
        owners = words.owners()[windows[firsts]]
        starts = windows[firsts] - words.offsets[owners]
        return owners, {
            "anchor": anchors[places[firsts]].view(np.int64),
            "start": starts.astype(np.int32),
            "end": (starts + np.diff(firsts, append=len(windows))).astype(np.int32),
        }

    def walks(
        self, texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> tuple[np.ndarray, dict]:
        """The runs of windows that remain of each text without the given stretches, if any.

        Returns each run's text index, and its columns `walk`, where it starts, and `text`.
        """
        words = WordBatch.of(texts)

        def in_chunk(positions: pa.ListArray) -> np.ndarray:
            counts = pc.list_value_length(positions).fill_null(0).to_numpy()
            return (
                np.repeat(words.offsets[:-1], counts) + positions.flatten().to_numpy()
            )

        skipped = spans_to_mask(in_chunk(starts), in_chunk(ends), len(words.ids))
        firsts, lasts = mask_to_spans(self._starts_window(words) & ~skipped)
        spelling = words.vocabulary.to_numpy(zero_copy_only=False)
        runs = (
            words.ids[a : b + self.k - 1] for a, b in zip(firsts, lasts, strict=True)
        )
        owners = words.owners()[firsts]
        return owners, {
            "walk": (firsts - words.offsets[owners]).astype(np.int32),
            "text": pa.array(
                [b" ".join(spelling[run].tolist()) for run in runs], pa.binary()
            ),
        }

    def edges(self, texts: pa.Array) -> pa.ListArray:
        """The hashes of each text's windows, in order."""
        words = WordBatch.of(texts)
        is_window = self._starts_window(words)
        hashes = _ngram_hashes(words, self.k)[np.flatnonzero(is_window)]
        odd = (hashes >> np.uint64(63 - self.bits) | np.uint64(1)).view(np.int64)
        return pa.ListArray.from_arrays(
            prefix_sums(is_window)[words.offsets].astype(np.int32), odd
        )

    def _starts_window(self, words: WordBatch) -> np.ndarray:
        text_ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
        return np.arange(len(words.ids)) + self.k <= text_ends


def _ngram_hashes(words: WordBatch, length: int) -> np.ndarray:
    """A hash of the `length` words from each position that has as many after it in the chunk."""
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    single = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[words.ids]
    hashes = np.zeros(max(len(single) - length + 1, 0), dtype=np.uint64)
    for offset in range(length):
        hashes *= _HASH_BASE
        hashes += single[offset : offset + len(hashes)]
    return hashes


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Where each run of `width` consecutive values first has its minimum."""
    if len(values) < width:
        return np.empty(0, dtype=np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(values, width)
    return runs.argmin(axis=1) + np.arange(len(runs))
