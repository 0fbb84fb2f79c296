"""Expressions for normalizing names and profiling their characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from namesift.functions import characters as chars
from namesift.functions.common import ColumnOrName, as_column

WORD_SEPARATOR_PATTERN = chars.char_class(chars.WHITESPACE) + "+"

# Character class bodies for characters that interfere with the checks, and their replacements.
CHAR_REPLACEMENTS = (
    (r"\x{09}-\x{0D}\x{A0}\x{3000}", " "),
    (r"\x{00}-\x{1F}\x{7F}\x{AD}\x{200B}\x{200E}\x{200F}\x{FEFF}", ""),
    (r"\x{2018}\x{2019}", "'"),
    (r"\x{2010}-\x{2015}", "-"),
)

# Character class bodies for Unicode general categories, and their symbols in a name shape.
SHAPE_SYMBOLS = (
    (r"\p{Lu}", "A"),
    (r"\p{Ll}", "a"),
    (r"\p{Lt}\p{Lm}\p{Lo}" + chars.RECENT_UNICODE_HAN, "L"),
    (chars.DIGITS, "9"),
)

# Character class bodies for the detected scripts, in alphabetical order.
SCRIPTS = {
    "arabic": chars.ARABIC,
    "chinese": chars.HAN,
    "cyrillic": chars.CYRILLIC,
    "latin": chars.ASCII_LETTERS + chars.ACCENTS,
}

# Latin letters and their homoglyphs in the main Cyrillic block, aligned by position.
LATIN_HOMOGLYPHS = "ABCEHIJKMOPSTXYacehijopsxyËÏëï"
CYRILLIC_HOMOGLYPHS = "АВСЕНІЈКМОРЅТХҮасеһіјорѕхуЁЇёї"

# Character class body for each check, in priority order: the first match wins.
CHECKED_CLASSES = {
    "digits": chars.DIGITS,
    "chinese": chars.HAN,
    "arabic": chars.ARABIC,
    "cyrillic": chars.CYRILLIC,
    "special": chars.SPECIAL_CHARS,
    "accents": chars.ACCENTS,
    "punctuation": r".\-'",
    "alphabetic": chars.ASCII_LETTERS + " ",
}


def normalize_nfc(text: Column) -> Column:
    """Normalize non-null text to Unicode NFC using the ICU library bundled with Spark."""
    return F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )


def clean_name(name: ColumnOrName) -> Column:
    """Normalize whitespace, punctuation and accents (NFC), and remove invisible characters.

    Nulls are preserved, and a name with no remaining characters becomes the empty string.
    """
    name = as_column(name)
    text = name
    for class_body, replacement in CHAR_REPLACEMENTS:
        text = F.regexp_replace(text, chars.char_class(class_body), replacement)
    cleaned = F.trim(F.regexp_replace(normalize_nfc(text), " {2,}", " "))
    # Fast path: most names are single-spaced printable Latin words and need no cleaning.
    word_pattern = r"[\x{21}-\x{7E}\x{AE}-\x{2FF}]++"
    return F.when(
        ~name.rlike(rf"\A{word_pattern}(?: {word_pattern})*+\z"), cleaned
    ).otherwise(name)


def name_shape(trimmed: ColumnOrName) -> Column:
    """The pattern of letter cases, digits and punctuation: "Dr. Vel--TARN77" is "Aa. Aa-A9"."""
    shape = trimmed = as_column(trimmed)
    for category, symbol in SHAPE_SYMBOLS:
        shape = F.regexp_replace(shape, chars.char_class(category) + "++", symbol)
    shape = F.regexp_replace(shape, r"(?s)(.)\1++", "$1")
    # Fast path: most names are two capitalized words, so one match avoids five replacements.
    return F.when(
        trimmed.rlike(r"\A\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++\z"), "Aa Aa"
    ).otherwise(shape)


def detect_scripts(text: ColumnOrName) -> Column:
    """Return the scripts found in the text, joined by "+"; empty if there are none."""
    text = as_column(text)
    matches = (
        F.when(text.rlike(chars.char_class(body)), script)
        for script, body in SCRIPTS.items()
    )
    return F.concat_ws("+", *matches)


def classify_character(character: ColumnOrName) -> Column:
    """Return the name of the first check that matches a character, or "unchecked"."""
    character = as_column(character)
    matches = (
        F.when(character.rlike(chars.char_class(body)), check)
        for check, body in CHECKED_CLASSES.items()
    )
    return F.coalesce(*matches, F.lit("unchecked"))


def code_points(text: ColumnOrName) -> Column:
    """Split non-empty text into an array of characters, keeping surrogate pairs intact."""
    return F.split(as_column(text), "")
