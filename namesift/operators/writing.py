"""Character frequencies, shape patterns and mixed-script detection for names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesift.functions.common import as_column
from namesift.functions.names import has_non_latin, name_trimmed
from namesift.functions.text import (
    CYRILLIC_HOMOGLYPHS,
    LATIN_HOMOGLYPHS,
    WORD_SEPARATOR_PATTERN,
    classify_character,
    code_points,
    name_shape,
    detect_scripts,
)
from namesift.operators.features import non_empty_names
from namesift.operators.joins import Lookup
from namesift.operators.scoring import score_names
from namesift.validation import require_string_columns
from namesift.workspace import reliable_checkpoint


def character_census(df: DataFrame, column: str = "name") -> DataFrame:
    """Return each character's occurrence count, row count and the check that matches it."""
    names = non_empty_names(_name_counts(df, column)).withColumn(
        "all", code_points("name_trimmed")
    )
    # Append each name's distinct characters to its full list to get both counts in one pass.
    exploded_chars = F.posexplode(F.concat("all", F.array_distinct("all"))).alias(
        "index", "character"
    )
    in_full_list = F.col("index") < F.col("name_length")
    counts = (
        names.select("n", "name_length", exploded_chars)
        .groupBy("character")
        .agg(
            F.sum(F.when(in_full_list, F.col("n"))).alias("occurrences"),
            F.sum(F.when(~in_full_list, F.col("n"))).alias("rows_n"),
        )
    )
    return counts.select(
        F.ascii("character").alias("code_point"),
        "occurrences",
        "rows_n",
        classify_character("character").alias("checked_as"),
    )


def name_shapes(df: DataFrame, column: str = "name") -> DataFrame:
    """Return the row count, mean score and first example in sort order for each name shape.

    A shape is a name's pattern of letters, digits and punctuation.
    """
    row_count = F.sum("n")
    return (
        score_names(_name_counts(df, column))
        .groupBy(name_shape(name_trimmed("name")).alias("shape"))
        .agg(
            row_count.alias("n"),
            (F.sum(F.col("n") * F.col("anomaly_score")) / row_count).alias("avg_score"),
            F.min("name").alias("example"),
        )
    )


def mixed_script_words(records: DataFrame) -> DataFrame:
    """Return mixed-script words, such as those containing homoglyphs, with their record counts."""
    # Few names mix scripts, so filter before splitting into words.
    mixed_names = records.filter(
        has_non_latin("name") & detect_scripts("name").contains("+")
    )
    return (
        _explode_words(mixed_names)
        .withColumn("scripts", detect_scripts("word"))
        .filter(F.col("scripts").contains("+"))
        .groupBy("word", "scripts")
        .agg(F.count_distinct("record_id").alias("records_n"))
    )


def lookalike_letter_repairs(records: DataFrame) -> DataFrame:
    """Return mixed Latin/Cyrillic words that homoglyph replacement converts to a single script.

    `known_n` counts the records that already contain `repaired_word`. If a word can be converted
    to either script, the candidate with the higher `known_n` is chosen, with ties going to Latin.
    """
    script_variants = F.array(
        F.translate("word", CYRILLIC_HOMOGLYPHS, LATIN_HOMOGLYPHS),
        F.translate("word", LATIN_HOMOGLYPHS, CYRILLIC_HOMOGLYPHS),
    )
    candidates = reliable_checkpoint(
        mixed_script_words(records)
        .filter(F.col("scripts") == "cyrillic+latin")
        .select("word", F.explode(script_variants).alias("repaired_word"), "records_n")
        .filter(~detect_scripts("repaired_word").contains("+"))
    )
    candidate_lookup = Lookup(
        candidates.select(F.col("repaired_word").alias("word")).distinct(), ["word"]
    )
    candidate_counts = (
        candidate_lookup.attach(_explode_words(records), "inner")
        .groupBy(F.col("word").alias("repaired_word"))
        .agg(F.count_distinct("record_id").alias("known_n"))
    )
    rank_window = Window.partitionBy("word").orderBy(F.desc("known_n"), "repaired_word")
    return (
        candidates.join(candidate_counts, "repaired_word", "left")
        .fillna(0, ["known_n"])
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select("word", "repaired_word", "records_n", "known_n")
    )


def _explode_words(records: DataFrame) -> DataFrame:
    return records.select(
        "record_id", F.explode(F.split("name", WORD_SEPARATOR_PATTERN)).alias("word")
    )


def _name_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct `name` with its row count `n`.

    Names repeat often enough that this shuffle is cheaper than parsing every row.
    """
    require_string_columns(df, column)
    return df.groupBy(as_column(column).alias("name")).agg(F.count("*").alias("n"))
