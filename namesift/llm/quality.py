"""Quality filters that reject short or repetitive documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesift.llm.suffix_array import maximal_repeats
from namesift.llm.texts import WORD_PATTERN, WordBatch, spans_to_mask, map_texts

# Characters that indicate leftover markup or keyword spam.
SYMBOLS = "[#*$%&|<>]"

_REPETITION_METRICS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "repeated_chars",
    "longest_repeat",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` percent of
    them in duplicate n-grams of length `window_words`. The repetition rules apply to maximal
    repeats of at least `min_repeat_words` words: together they may cover at most
    `max_covered_fraction` of the characters in words, and none may exceed `max_repeat_words`.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    min_repeat_words: int = 15
    max_covered_fraction: float = 0.15
    max_repeat_words: int = 100


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and pass/fail flags computed over each document's full text.

    | Column | Meaning |
    | --- | --- |
    | `n_words`, `word_chars` | number of words, and of code points in those words |
    | `n_symbols` | number of characters matching `SYMBOLS` |
    | `n_dup_lines` | number of non-blank lines that duplicate an earlier line |
    | `n_repeat_words` | number of words in duplicate n-grams, including the first occurrence |
    | `covered_fraction` | fraction of `word_chars` in maximal repeats of `min_repeat_words` or more |
    | `longest_repeat` | length of the longest repeat in words; its occurrences may overlap |
    | `base_failed`, `kept` | whether any base rule fails; whether all rules pass |

    Rows are evaluated independently, including duplicates and rows with null ids. Null or blank
    text scores 0 on every metric and is rejected. Memory use is proportional to the longest text.
    Empty input returns no rows, and existing columns with these names are overwritten.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    text_metrics = {
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }
    return docs.withColumns(text_metrics | _repetition_columns(rules))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `measure_quality` flags as `kept`, with their columns unchanged."""
    return docs.filter(_repetition_columns(rules)["kept"])


def _repetition_columns(rules: QualityRules) -> dict[str, Column]:
    schema = ", ".join(f"{name} bigint" for name in _REPETITION_METRICS)
    metrics = map_texts("text", lambda: partial(_measure_repeats, rules=rules), schema)
    covered_fraction = metrics.repeated_chars / F.greatest(metrics.word_chars, F.lit(1))
    base_failed = (metrics.n_words < rules.min_words) | (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    repetition_passed = (covered_fraction <= rules.max_covered_fraction) & (
        metrics.longest_repeat <= rules.max_repeat_words
    )
    return {
        "n_words": metrics.n_words,
        "word_chars": metrics.word_chars,
        "n_repeat_words": metrics.n_repeat_words,
        "covered_fraction": covered_fraction,
        "longest_repeat": metrics.longest_repeat,
        "base_failed": base_failed,
        "kept": ~base_failed & repetition_passed,
    }


def _measure_repeats(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    """Compute `_REPETITION_METRICS` for each text using one suffix array for the whole chunk."""
    words = WordBatch.of(texts)
    text_indices = words.owners()
    # Give each text a disjoint range of word ids so repeats never match across texts.
    starts, lengths = maximal_repeats(text_indices * len(words.vocabulary) + words.ids)

    def build_repeat_mask(min_length: int) -> np.ndarray:
        long_enough = lengths >= min_length
        return spans_to_mask(
            starts[long_enough], (starts + lengths)[long_enough], len(text_indices)
        )

    word_lengths = pc.utf8_length(words.vocabulary.view(pa.large_string())).to_numpy()[
        words.ids
    ]
    longest_repeat = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], lengths)
    metrics = (
        np.diff(words.offsets),
        words.sum_by_text(word_lengths),
        words.sum_by_text(build_repeat_mask(rules.window_words)),
        words.sum_by_text(word_lengths * build_repeat_mask(rules.min_repeat_words)),
        longest_repeat,
    )
    return pa.StructArray.from_arrays(metrics, _REPETITION_METRICS)
