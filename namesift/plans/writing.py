"""Character, pattern and script profiling of names, plus name normalisation and parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesift.functions.text import CYRILLIC_HOMOGLYPHS, LATIN_HOMOGLYPHS
from namesift.operators import cleaning, writing
from namesift.operators.rows import deduplicate_records
from namesift.plans import sql
from namesift.sources.tables import read_table

_WORD = r"[^\t-\r ]+"


def character_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and classify every character used in names, including those no check covers."""
    return writing.character_census(read_table(spark, data_dir, "name_records"))


CHARACTER_CENSUS_SQL = rf"""
SELECT unicode(c) AS code_point, count(*) AS occurrences, count(DISTINCT row_no) AS rows_n,
    CASE WHEN regexp_matches(c, '\p{{Nd}}') THEN 'digits'
        WHEN regexp_matches(c, '{sql.HAN}') THEN 'chinese'
        WHEN regexp_matches(c, '{sql.ARABIC}') THEN 'arabic'
        WHEN regexp_matches(c, '{sql.CYRILLIC}') THEN 'cyrillic'
        WHEN regexp_matches(c, '{sql.SPECIAL}') THEN 'special'
        WHEN regexp_matches(c, '{sql.ACCENT}') THEN 'accents'
        WHEN c IN ('.', '-', '''') THEN 'punctuation'
        WHEN regexp_matches(c, '[A-Za-z ]') THEN 'alphabetic'
        ELSE 'unchecked' END AS checked_as
FROM (
    SELECT row_no, unnest(regexp_extract_all(name_trimmed, '(?s).')) AS c
    FROM (SELECT row_number() OVER () AS row_no, name_trimmed FROM {sql.ROWS_WITH_FEATURES}))
GROUP BY c"""


def name_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names by character-class pattern to show common formats and outliers."""
    return writing.name_shapes(read_table(spark, data_dir, "name_records"))


NAME_SHAPES_SQL = rf"""
WITH coded AS (
    SELECT name, anomaly_score,
        list_transform(regexp_extract_all(name_trimmed, '(?s).'), lambda c:
            CASE WHEN regexp_matches(c, '\p{{Lu}}') THEN 'A'
                WHEN regexp_matches(c, '\p{{Ll}}') THEN 'a'
                WHEN regexp_matches(c, '\p{{L}}') THEN 'L'
                WHEN regexp_matches(c, '\p{{Nd}}') THEN '9' ELSE c END) AS symbols
    FROM {sql.SCORED_ROWS}),
run_ends AS (
    SELECT *, list_filter(list_zip(symbols, symbols[2:]), lambda p: p[1] IS DISTINCT FROM p[2])
        AS ends
    FROM coded)
SELECT CASE WHEN name IS NOT NULL
        THEN coalesce(array_to_string(list_transform(ends, lambda p: p[1]), ''), '') END AS shape,
    count(*) AS n, avg(anomaly_score) AS avg_score, min(name) AS example
FROM run_ends GROUP BY 1"""


def mixed_script_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mixed-script words, which can indicate homoglyphs or pasted fragments."""
    return writing.mixed_script_words(read_table(spark, data_dir, "name_records"))


MIXED_SCRIPT_WORDS_SQL = f"""
SELECT word,
    concat_ws('+',
        CASE WHEN regexp_matches(word, '{sql.ARABIC}') THEN 'arabic' END,
        CASE WHEN regexp_matches(word, '{sql.HAN}') THEN 'chinese' END,
        CASE WHEN regexp_matches(word, '{sql.CYRILLIC}') THEN 'cyrillic' END,
        CASE WHEN regexp_matches(word, '[A-Za-z]|{sql.ACCENT}') THEN 'latin' END) AS scripts,
    count(DISTINCT record_id) AS records_n
FROM (SELECT record_id, unnest(regexp_extract_all(name, '{_WORD}')) AS word FROM name_records)
GROUP BY word HAVING contains(scripts, '+')"""


def lookalike_letter_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely spelling of each word with a homoglyph from another script."""
    return writing.lookalike_letter_repairs(read_table(spark, data_dir, "name_records"))


LOOKALIKE_LETTER_REPAIRS_SQL = f"""
WITH readings AS (
    SELECT word, records_n, unnest([translate(word, '{CYRILLIC_HOMOGLYPHS}', '{LATIN_HOMOGLYPHS}'),
        translate(word, '{LATIN_HOMOGLYPHS}', '{CYRILLIC_HOMOGLYPHS}')]) AS repaired_word
    FROM ({MIXED_SCRIPT_WORDS_SQL}) WHERE scripts = 'cyrillic+latin')
SELECT word, repaired_word, records_n, count(DISTINCT record_id) AS known_n
FROM readings LEFT JOIN (
    SELECT record_id, unnest(regexp_extract_all(name, '{_WORD}')) AS repaired_word
    FROM name_records) USING (repaired_word)
WHERE NOT (regexp_matches(repaired_word, '{sql.CYRILLIC}')
    AND regexp_matches(repaired_word, '[A-Za-z]|{sql.ACCENT}'))
GROUP BY word, repaired_word, records_n
QUALIFY row_number() OVER (PARTITION BY word ORDER BY known_n DESC, repaired_word) = 1"""


def cleaned_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each record's name (whitespace, invisible characters, etc.) and rescore it."""
    records = deduplicate_records(read_table(spark, data_dir, "name_records"), "name")
    return cleaning.cleaned_names(records).drop("name")


_CLEANED_SQL = rf"""(
    SELECT record_id, name AS raw, anomaly_score AS old_score,
        nullif(trim(regexp_replace(nfc_normalize(
            regexp_replace(regexp_replace(regexp_replace(regexp_replace(name,
                '[\t-\r\x{{A0}}\x{{3000}}]', ' ', 'g'),
                '[\x00-\x1F\x7F\x{{AD}}\x{{200B}}\x{{200E}}\x{{200F}}\x{{FEFF}}]', '', 'g'),
                '[\x{{2018}}\x{{2019}}]', '''', 'g'),
                '[\x{{2010}}-\x{{2015}}]', '-', 'g')), ' +', ' ', 'g'), ' '), '') AS name
    FROM {sql.SCORED_RECORDS})"""
CLEANED_NAMES_SQL = f"""
SELECT record_id, name AS name_clean, name IS DISTINCT FROM raw AS changed, old_score,
    anomaly_score AS new_score
FROM {sql.with_scores(_CLEANED_SQL)}"""


def split_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record's name into title, first, middle and last name for column-level checks."""
    records = deduplicate_records(read_table(spark, data_dir, "name_records"), "name")
    return cleaning.split_full_names(records).drop("name")


SPLIT_FULL_NAMES_SQL = f"""
WITH titled AS (
    SELECT record_id, CASE WHEN has_title THEN split_part(name_trimmed, '.', 1) || '.' END AS title,
        substr(name_trimmed, coalesce(length(title), 0) + 1) AS rest, instr(rest, ',') AS comma
    FROM {sql.SCORED_RECORDS}),
cut AS (
    SELECT *, regexp_extract_all(substr(rest, comma + 1), '{_WORD}') AS given,
        regexp_extract_all(split_part(rest, ',', 1), '{_WORD}') AS family
    FROM titled)
SELECT record_id, title, given[1] AS first_name,
    nullif(array_to_string(if(comma > 0, given[2:], given[2:-2]), ' '), '') AS middle_name,
    CASE WHEN comma > 0 THEN nullif(array_to_string(family, ' '), '')
        WHEN len(given) >= 2 THEN given[-1] END AS last_name,
    {sql.is_initial("middle_name")} AS is_middle_initial
FROM cut"""
