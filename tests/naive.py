"""Pure-Python, row-by-row reference implementation of the name checks, used to verify the Spark expressions."""

from __future__ import annotations

import string
import unicodedata

from tests.support import WHITESPACE_CHARS

WEIGHTS = {
    "missing": 10,
    "non_latin": 3,
    "digits": 2,
    "special": 4,
    "periods": 2,
    "too_short": 3,
    "too_long": 2,
}


def trim(name: str | None) -> str | None:
    return None if name is None else name.strip(WHITESPACE_CHARS)


def is_accent(character: str) -> bool:
    """Return whether the character is a precomposed Latin-1 letter or the uppercase form of one."""
    is_composed = bool(unicodedata.decomposition(character))
    return character == "Ÿ" or ("À" <= character <= "ÿ" and is_composed)


def features(name: str | None) -> dict:
    text = trim(name) or ""
    prefix, period, _ = text.partition(".")
    is_title = prefix.isascii() and prefix.upper() in "DR JR MR MRS MS PROF SR".split()
    unicode_blocks = {ord(character) >> 8 for character in text}
    return {
        "name_trimmed": trim(name),
        "is_null": name is None,
        "is_empty": not text,
        "name_length": None if name is None else len(text),
        "has_chinese": not unicode_blocks.isdisjoint(range(0x4E, 0xA0)),
        "has_arabic": 0x06 in unicode_blocks,
        "has_cyrillic": 0x04 in unicode_blocks,
        "has_digits": any(map(str.isdecimal, text)),
        "has_special_chars": bool(set(text) & set(string.punctuation) - set("',-.`~")),
        "period_count": len(text.split(".")) - 1,
        "hyphen_count": len(text.split("-")) - 1,
        "apostrophe_count": len(text.split("'")) - 1,
        "has_title": bool(period) and is_title,
        "has_accents": None if name is None else any(map(is_accent, text)),
        "is_purely_alphabetic": text.isascii() and text.replace(" ", "").isalpha(),
    }


def evaluate_rules(name: str | None) -> dict[str, bool]:
    name_features = features(name)
    return {
        "missing": name_features["is_empty"],
        "non_latin": name_features["has_chinese"]
        or name_features["has_arabic"]
        or name_features["has_cyrillic"],
        "digits": name_features["has_digits"],
        "special": name_features["has_special_chars"],
        "periods": name_features["period_count"] > 1,
        "too_short": name is not None and name_features["name_length"] < 2,
        "too_long": name is not None and name_features["name_length"] > 50,
    }


def score(name: str | None) -> int:
    return sum(
        WEIGHTS[rule] for rule, triggered in evaluate_rules(name).items() if triggered
    )


def category(points: int) -> str:
    return ("NORMAL", "LOW", "MEDIUM", "HIGH")[
        (points >= 1) + (points >= 4) + (points >= 7)
    ]


def labels(reviews: list[dict]) -> dict[int, str]:
    """Return the latest "valid" or "invalid" verdict for each record."""
    sorted_reviews = sorted(
        reviews, key=lambda review: (review["reviewed_at"], review["review_id"])
    )
    return {
        r["record_id"]: r["verdict"]
        for r in sorted_reviews
        if r["verdict"] in ("valid", "invalid")
    }
