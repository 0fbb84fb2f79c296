"""Tests for name cleaning, splitting and parsing. All input is synthetic, and much is deliberately malformed."""

import json
import unicodedata

from hypothesis import settings
from hypothesis import strategies as st

from namesift.functions.text import name_shape
from namesift.operators.cleaning import cleaned_names, split_full_names
from namesift.operators.source_defects import garbled_names
from namesift.operators.writing import lookalike_letter_repairs
from namesift.sources.tables import create_small_df
from tests.awkward import EDGE_CASE_NAMES
from tests.support import create_names_df, collect_rows


def create_string_column_df(spark, column_name, values):
    return create_small_df(
        spark, [(value,) for value in values], f"{column_name} string"
    )


def test_cleans_names(spark):
    expected = {
        " Ida\xa0\u3000Velt\t": "Ida Velt",
        "I\xadda\u200b\x00": "Ida",
        "D’Osk–Li": "D'Osk-Li",
        "Zoe\u200b\u0308": "Zoë",
        "Ida \ufeff Velt": "Ida Velt",
        "ﬁn²": "ﬁn²",
        "\u200b ": None,
        None: None,
    }
    cleaned_rows = cleaned_names(create_names_df(spark, list(expected))).collect()
    assert {row.name: row.name_clean for row in cleaned_rows} == expected
    assert all(row.changed == (row.name != row.name_clean) for row in cleaned_rows)


def test_cleaning_is_idempotent(spark):
    cleaned_df = (
        cleaned_names(create_names_df(spark, EDGE_CASE_NAMES))
        .select("name_clean")
        .toDF("name")
    )
    assert not any(row.changed for row in cleaned_names(cleaned_df).collect())


def test_splits_full_names(spark):
    expected = {
        "Ida": (None, "Ida", None, None),
        " Ida\tQ.  van Velt": (None, "Ida", "Q. van", "Velt"),
        "MRS.Ida Velt": ("MRS.", "Ida", None, "Velt"),
        "Dr. Dr. Velt": ("Dr.", "Dr.", None, "Velt"),
        "van Velt , Ida Mae, Jr.": (None, "Ida", "Mae, Jr.", "van Velt"),
        "Velt,": (None, None, None, "Velt"),
        "prof.": ("prof.", None, None, None),
        "": (None, None, None, None),
    }
    split_df = split_full_names(create_names_df(spark, list(expected)))
    name_parts_df = split_df.select(
        "name", "title", "first_name", "middle_name", "last_name"
    )
    assert {
        name: tuple(parts) for name, *parts in collect_rows(name_parts_df)
    } == expected


def test_computes_name_shapes(spark):
    expected = {
        "Dr. Vel--TARN77": "Aa. Aa-A9",
        "Ольга Zoë": "Aa Aa",
        "王\U00020000\n\n٣": "L\n9",
    }
    shapes_df = create_string_column_df(spark, "name", expected).select(
        "name", name_shape("name").alias("shape")
    )
    assert dict(collect_rows(shapes_df)) == expected


def to_mojibake(name):
    """Decode UTF-8 bytes as Windows-1252, mapping undefined bytes to control characters as Windows does."""
    return "".join(
        bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in name.encode()
    )


def test_repairs_mojibake_and_ignores_correctly_encoded_names(spark):
    originals = [
        "Zoë Velt",
        "Łira Osk",
        "Ольга",
        "王芳",
        "ليلى",
        "D’Osk",
        "Ida \U00020bb7",
        "Tomaš",
    ]
    correctly_encoded = [*originals, "Úštel", "RENÉ’S", "JOSÉ\xa0OSK", *EDGE_CASE_NAMES]
    restorable = {to_mojibake(name): name for name in originals}
    lossy_name = "Ámir".encode().decode("cp1252", "replace")
    garbled_df = garbled_names(
        create_names_df(spark, [*correctly_encoded, *restorable, lossy_name])
    )
    assert dict(collect_rows(garbled_df.select("name", "restored_name"))) == {
        **restorable,
        lossy_name: None,
    }


FIELD = st.text('ab ,";\r\\王', max_size=6)


def parse_with_python(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        message = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        message = None
    if not isinstance(message, dict):
        return "malformed", None
    name = message.get("name")
    return ("scored", name) if isinstance(name, str | None) else ("bad_name", None)


def test_homoglyph_repair_prefers_spelling_present_in_data(spark):
    cyrillic_o = "\N{CYRILLIC SMALL LETTER O}"
    cyrillic_word = "Сора"
    ambiguous_word = f"C{cyrillic_o}pa"
    unambiguous_word = f"Vel{cyrillic_o}"
    records_df = create_names_df(
        spark, [ambiguous_word, cyrillic_word, unambiguous_word, "Velя"]
    )
    assert sorted(collect_rows(lookalike_letter_repairs(records_df))) == [
        (ambiguous_word, cyrillic_word, 1, 1),
        (unambiguous_word, "Velo", 1, 0),
    ]


def test_repairs_all_latin_cyrillic_homoglyphs_in_both_directions(spark):
    # Map each Latin letter to the Unicode name of its Cyrillic homoglyph.
    both_cases = {
        "a": "A",
        "c": "ES",
        "e": "IE",
        "ë": "IO",
        "i": "BYELORUSSIAN-UKRAINIAN I",
    }
    both_cases |= {"ï": "YI", "j": "JE", "o": "O", "p": "ER", "s": "DZE", "x": "HA"}
    homoglyphs = both_cases | {
        letter.upper(): name for letter, name in both_cases.items()
    }
    homoglyphs |= {
        "B": "VE",
        "H": "EN",
        "K": "KA",
        "M": "EM",
        "T": "TE",
        "Y": "STRAIGHT U",
    }
    homoglyphs |= {"h": "SHHA", "y": "U"}

    def to_cyrillic(letter):
        case = "SMALL" if letter.islower() else "CAPITAL"
        return unicodedata.lookup(f"CYRILLIC {case} LETTER {homoglyphs[letter]}")

    expected = {f"Vl{to_cyrillic(letter)}": f"Vl{letter}" for letter in homoglyphs}
    expected |= {f"Жл{letter}": f"Жл{to_cyrillic(letter)}" for letter in homoglyphs}
    repairs_df = lookalike_letter_repairs(create_names_df(spark, list(expected)))
    assert dict(repairs_df.select("word", "repaired_word").collect()) == expected
