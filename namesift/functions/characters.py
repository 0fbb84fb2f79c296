"""Character sets and titles used by the name checks.

A character class body is the text between the brackets of a regex class; `char_class` wraps it.
"""

from __future__ import annotations

import string

# The six ASCII whitespace characters. No-break and ideographic spaces count as part of a name.
WHITESPACE = "\t\n\x0b\x0c\r "

# Character class bodies: the Unicode blocks of the three detected non-Latin scripts.
HAN = r"\x{4E00}-\x{9FFF}"
ARABIC = r"\x{0600}-\x{06FF}"
CYRILLIC = r"\x{0400}-\x{04FF}"
NON_LATIN = HAN + ARABIC + CYRILLIC

# Character class body: decimal digits in any script. Kawi, Tangsa and Nag Mundari digits are
# listed explicitly because they are newer than Java 17's Unicode tables.
DIGITS = r"\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}"

# Character class body: Han characters too recent for Java 17 to classify as letters.
RECENT_UNICODE_HAN = r"\x{9FFD}-\x{9FFF}\x{2A6DE}-\x{2A6DF}\x{2B735}-\x{2B739}\x{2EBF0}-\x{2EE5D}\x{31350}-\x{323AF}"

# ASCII punctuation allowed in a valid name; all other ASCII punctuation is "special".
NAME_PUNCTUATION = "',-.`~"
SPECIAL_CHARS = "".join(
    "\\" + char for char in string.punctuation if char not in NAME_PUNCTUATION
)

# Character class bodies: ASCII letters and precomposed accented letters, in both cases.
# Java matches enumerated Latin-1 characters with one table lookup, but checks ranges sequentially.
ASCII_LETTERS = string.ascii_letters
LOWER_CASE_ACCENTS = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
ACCENTS = LOWER_CASE_ACCENTS + LOWER_CASE_ACCENTS.upper()

# Honorifics that count as a title when they start a name and are followed by a period.
TITLES = ("mr", "mrs", "ms", "dr", "prof", "sr", "jr")


def char_class(*class_bodies: str) -> str:
    """Build a regex character class from the given class bodies."""
    return "[" + "".join(class_bodies) + "]"
