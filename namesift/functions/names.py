"""Data quality features for free-form names.

Regex matching dominates the cost of every scan, so each pattern is guarded by a cheaper or shared
check that short-circuits for most names: ASCII names skip the script patterns, and one search rules
out both digits and symbols. Spark evaluates the shared checks once per row.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import lru_cache
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F

from namesift.functions import characters as chars
from namesift.functions.common import ColumnOrName, as_column, null_as_false

FEATURE_TYPES = {
    "name_trimmed": "string",
    "is_null": "boolean",
    "is_empty": "boolean",
    "name_length": "int",
    "has_chinese": "boolean",
    "has_arabic": "boolean",
    "has_cyrillic": "boolean",
    "has_digits": "boolean",
    "has_special_chars": "boolean",
    "period_count": "int",
    "hyphen_count": "int",
    "apostrophe_count": "int",
    "has_title": "boolean",
    "has_accents": "boolean",
    "is_purely_alphabetic": "boolean",
}


def name_trimmed(name: ColumnOrName) -> Column:
    """Trim leading and trailing ASCII whitespace, preserving other Unicode spaces."""
    name = as_column(name)
    # btrim scans the whole value, so only call it when the first or last byte could be whitespace.
    may_be_padded = (name < "!") | (
        F.substring(name.cast("binary"), -1, 1) <= F.lit(b" ")
    )
    return F.when(may_be_padded, F.btrim(name, F.lit(chars.WHITESPACE))).otherwise(name)


def name_key(name: ColumnOrName) -> Column:
    """Trim and lowercase a name for comparisons that ignore padding and case."""
    return F.lower(name_trimmed(name))


def is_null(name: ColumnOrName) -> Column:
    """Check whether the name is null."""
    return as_column(name).isNull()


def is_empty(trimmed: ColumnOrName) -> Column:
    """Check whether a trimmed name is null or empty."""
    return F.coalesce(as_column(trimmed) == "", F.lit(True))


def name_length(trimmed: ColumnOrName) -> Column:
    """Return the length in code points; null for null input."""
    return F.length(as_column(trimmed))


def has_non_ascii(text: ColumnOrName) -> Column:
    """Check for multi-byte characters; null for null input."""
    text = as_column(text)
    return F.octet_length(text) > F.length(text)


def has_non_latin(text: ColumnOrName) -> Column:
    """Check for Han, Arabic or Cyrillic characters."""
    text = as_column(text)
    return null_as_false(
        has_non_ascii(text) & text.rlike(chars.char_class(chars.NON_LATIN))
    )


def _has_script(text: ColumnOrName, unicode_block: str) -> Column:
    return has_non_latin(text) & as_column(text).rlike(chars.char_class(unicode_block))


def has_chinese(text: ColumnOrName) -> Column:
    """Check for characters in the main Han block, which excludes kana, Hangul and extensions."""
    return _has_script(text, chars.HAN)


def has_arabic(text: ColumnOrName) -> Column:
    """Check for characters in the Arabic block, including its digits and punctuation."""
    return _has_script(text, chars.ARABIC)


def has_cyrillic(text: ColumnOrName) -> Column:
    """Check for characters in the Cyrillic block."""
    return _has_script(text, chars.CYRILLIC)


def _has_non_letter(text: ColumnOrName, class_body: str) -> Column:
    text = as_column(text)
    # Exclude ASCII letters first so they skip the slower Unicode digit check.
    digit_or_special = f"[[^{chars.ASCII_LETTERS} ]&&{chars.char_class(chars.SPECIAL_CHARS, chars.DIGITS)}]"
    return null_as_false(text.rlike(digit_or_special)) & text.rlike(
        chars.char_class(class_body)
    )


def has_digits(text: ColumnOrName) -> Column:
    """Check for decimal digits in any script."""
    return _has_non_letter(text, chars.DIGITS)


def has_special_chars(text: ColumnOrName) -> Column:
    """Check for ASCII symbols that do not occur in valid names."""
    return _has_non_letter(text, chars.SPECIAL_CHARS)


def char_count(text: ColumnOrName, character: str) -> Column:
    """Count occurrences of a single character; 0 for null input."""
    if len(character) != 1:
        raise ValueError(f"expected a single character, got {character!r}")
    text = as_column(text)
    occurrences = F.length(text) - F.length(F.replace(text, F.lit(character)))
    return F.when(text.contains(character), occurrences).otherwise(0)


def title_pattern(titles: Sequence[str] = chars.TITLES) -> str:
    """Build a regex matching one leading title and its period, ignoring ASCII case."""
    if not titles:
        raise ValueError("at least one title is needed")
    return r"\A(?i:" + "|".join(map(re.escape, titles)) + r")\."


def has_title(trimmed: ColumnOrName, titles: Sequence[str] = chars.TITLES) -> Column:
    """Check a trimmed name for a leading title and period. A trailing "Jr." does not count."""
    trimmed = as_column(trimmed)
    return null_as_false(trimmed.contains(".") & trimmed.rlike(title_pattern(titles)))


def has_accents(text: ColumnOrName) -> Column:
    """Check for common precomposed accented letters; null for null input."""
    return has_non_ascii(text) & as_column(text).rlike(chars.char_class(chars.ACCENTS))


def is_purely_alphabetic(trimmed: ColumnOrName) -> Column:
    """Check whether a trimmed name is non-empty and contains only ASCII letters and spaces."""
    trimmed = as_column(trimmed)
    return null_as_false(
        ~has_non_ascii(trimmed) & trimmed.rlike(rf"\A[{chars.ASCII_LETTERS} ]++\z")
    )


@lru_cache(maxsize=64)
def feature_columns(column: str = "name") -> Mapping[str, Column]:
    """Build all feature expressions for `column`, keyed and ordered as in `FEATURE_TYPES`."""
    trimmed = name_trimmed(column)
    return MappingProxyType(
        {
            "name_trimmed": trimmed,
            "is_null": is_null(column),
            "is_empty": is_empty(trimmed),
            "name_length": name_length(trimmed),
            # Padding does not affect these character checks, so they use the raw value.
            "has_chinese": has_chinese(column),
            "has_arabic": has_arabic(column),
            "has_cyrillic": has_cyrillic(column),
            "has_digits": has_digits(column),
            "has_special_chars": has_special_chars(column),
            "period_count": char_count(column, "."),
            "hyphen_count": char_count(column, "-"),
            "apostrophe_count": char_count(column, "'"),
            "has_title": has_title(trimmed),
            "has_accents": has_accents(column),
            "is_purely_alphabetic": is_purely_alphabetic(trimmed),
        }
    )


def stored_features() -> Mapping[str, Column]:
    """Return column references for a DataFrame with precomputed features."""
    return {feature: F.col(feature) for feature in FEATURE_TYPES}
