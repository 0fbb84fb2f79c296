"""Tests for language identification: held-out accuracy and edge cases."""

import pytest
from pyspark.sql import functions as F

from namesift.llm.language import LanguageIdentifier
from namesift.llm.queries import language_predictions
from namesift.llm.tables import read_documents
from namesift.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def identifier(spark):
    # Two synthetic languages that differ by one letter, plus rows with no training signal.
    rows = [("w", random_text(seed, 200, 50)) for seed in range(60)]
    rows += [("ж", random_text(seed, 200, 50).replace("w", "ж")) for seed in range(30)]
    rows += [
        (None, "unlabelled"),
        ("blank", None),
        ("digits", "12 34"),
        rows[0],
        rows[0],
    ]
    labelled_df = create_small_df(spark, rows, "lang string, text string")
    return LanguageIdentifier.fit(
        with_conflicting_columns(labelled_df), samples=8, sample_chars=100
    )


def test_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = language_predictions(spark, sample_dir).join(
        read_documents(spark, sample_dir), "doc_id"
    )
    held_out = predictions_df.filter("held_out").drop("text").collect()
    accepted = [row for row in held_out if row.detected_lang != "und"]
    assert len(held_out) > 250 and len(accepted) > 0.9 * len(held_out)
    assert sum(row.lang_pred == row.lang for row in held_out) > 0.97 * len(held_out)
    assert sum(row.detected_lang == row.lang for row in accepted) > 0.98 * len(accepted)


def test_dictionaries_are_bounded_and_ordered_by_language_frequency(identifier):
    assert list(identifier.dictionaries) == ["w", "ж"]
    assert all(
        0 < len(content.decode()) <= 8 * 101
        for content in identifier.dictionaries.values()
    )


def test_edge_case_rows_get_a_language_only_if_they_contain_letters(spark, identifier):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (0, "12 + 3 …")])
    )
    rows = identifier.predict(docs.withColumn("margin", F.lit("replaced"))).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 1
    for row in rows:
        assert (row.closest_lang != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.margin <= 1


def test_predict_uses_full_text_and_rejects_low_margins(spark):
    # Each synthetic sentence represents one language.
    north = "the quick brown fox jumps over the lazy dog and runs far away from home "
    south = "el veloz murciélago hindú comía feliz cardillo y kiwi en la casa de campo "
    identifier = LanguageIdentifier({"north": north.encode(), "south": south.encode()})
    texts = [south.upper(), north * 20 + south * 200, "καλημέρα κόσμε"]
    rows = (
        identifier.predict(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.closest_lang for row in rows] == ["south", "south", "north"]
    assert [row.detected_lang for row in rows] == ["south", "south", "und"]


def test_empty_training_set_predicts_undetermined(spark):
    identifier = LanguageIdentifier.fit(
        create_small_df(spark, [], "lang string, text string")
    )
    assert (
        identifier.predict(create_documents_df(spark, [(1, "words")]))
        .first()
        .closest_lang
        == "und"
    )


def test_save_and_load_preserve_dictionaries(spark, identifier, tmp_path):
    identifier.save(spark, str(tmp_path / "model[1]"))
    loaded = LanguageIdentifier.load(spark, str(tmp_path / "model[1]"))
    assert list(loaded.dictionaries.items()) == list(identifier.dictionaries.items())
