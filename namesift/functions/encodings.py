"""Detect and repair the most common form of mojibake: UTF-8 bytes decoded as Windows-1252."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from namesift.functions.common import ColumnOrName, as_column, null_as_false
from namesift.functions.names import has_non_ascii

# The byte range where Windows-1252 differs from Latin-1, decoded with each encoding.
LATIN_1_CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
CP1252_CHARS = "".join(
    control.encode("latin-1").decode("cp1252", "ignore") or control
    for control in LATIN_1_CONTROLS
)

# Decoders substitute this for the five bytes that are undefined in Windows-1252.
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Matches a string made up entirely of ASCII and UTF-8 sequences (a lead byte plus one to three
# continuation bytes). The last sequence may have been truncated by a field length limit.
_CONTINUATION_BYTE = rf"[\x80-\xBF{CP1252_CHARS}{REPLACEMENT_CHAR}]"
MOJIBAKE_PATTERN = (
    rf"\A(?:[\x00-\x7F]++|[\xC2-\xDF]{_CONTINUATION_BYTE}"
    rf"|[\xE0-\xEF]{_CONTINUATION_BYTE}{{2}}|[\xF0-\xF4]{_CONTINUATION_BYTE}{{3}})++"
    rf"(?:[\xC2-\xF4]{_CONTINUATION_BYTE}{{0,2}})?\z"
)

# "Úš" in "Úštek" is valid UTF-8 by chance. To avoid false positives, also require a pair no real
# word has: a Latin-letter lead byte before any continuation, or any lead byte before a non-letter.
UNLIKELY_SEQUENCE_PATTERN = rf"[\xC2-\xC3]{_CONTINUATION_BYTE}|[\xC4-\xF4]{_CONTINUATION_BYTE}*?[{_CONTINUATION_BYTE}&&[^ŠšŽžŒœŸ’\xA0]]"


def is_mojibake(text: ColumnOrName) -> Column:
    """Check whether text looks like UTF-8 decoded as Windows-1252, such as "ZoÃ«"."""
    text = as_column(text)
    return null_as_false(
        has_non_ascii(text)
        & text.rlike(MOJIBAKE_PATTERN)
        & text.rlike(UNLIKELY_SEQUENCE_PATTERN)
    )


def fix_mojibake(text: ColumnOrName) -> Column:
    """Recover the original text; null if the input is not mojibake or bytes were lost."""
    text = as_column(text)
    original_bytes = F.encode(
        F.translate(text, CP1252_CHARS, LATIN_1_CONTROLS), "ISO-8859-1"
    )
    is_repairable = is_mojibake(text) & ~text.contains(REPLACEMENT_CHAR)
    return F.when(is_repairable, F.try_validate_utf8(original_bytes.cast("string")))
