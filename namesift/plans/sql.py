"""DuckDB SQL fragments shared by the queries in this package.

The rules are deliberately reimplemented here instead of importing the library's patterns, so that
each implementation can catch bugs in the other.
"""

WHITESPACE = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '"
HAN = r"[\x{4E00}-\x{9FFF}]"
ARABIC = r"[\x{600}-\x{6FF}]"
CYRILLIC = r"[\x{400}-\x{4FF}]"
SPECIAL = r"[\x21-\x26\x28-\x2B\x2F\x3A-\x40\x5B-\x5F\x7B-\x7D]"
ACCENT = r"[À-ÅÇ-ÏÑ-ÖÙ-Ýà-åç-ïñ-öù-ýÿŸ]"

METRIC_CONDITIONS = {
    "null_count": "is_null",
    "empty_count": "is_empty",
    "chinese_count": "has_chinese",
    "arabic_count": "has_arabic",
    "cyrillic_count": "has_cyrillic",
    "with_periods": "period_count > 0",
    "with_hyphens": "hyphen_count > 0",
    "with_apostrophes": "apostrophe_count > 0",
    "with_titles": "has_title",
    "with_digits": "has_digits",
    "with_special": "has_special_chars",
    "with_accents": "has_accents",
    "purely_alpha": "is_purely_alphabetic",
}


def trimmed(column: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace from a column."""
    return f"trim({column}, {WHITESPACE})"


def lower_trimmed(column: str) -> str:
    """Return SQL that trims and lowercases a column, mapping empty strings to null.

    Also applies the two Unicode casing rules that DuckDB omits: final sigma and dotted capital I.
    """
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    ignorable = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:‘’"
    final_sigma = (
        f"([{cased}][{ignorable}]*)Σ([{ignorable}]*(?:$|[^{cased}{ignorable}]))"
    )
    dotted_i_replaced = f"replace({trimmed(column)}, 'İ', 'i' || chr(775))"
    return rf"nullif(lower(regexp_replace({dotted_i_replaced}, '{final_sigma}', '\1ς\2', 'g')), '')"


def is_initial(column: str) -> str:
    """Return a SQL predicate that checks whether a column holds a middle initial."""
    return f"(length({column}) = 2 AND substr({column}, 2, 1) = '.')"


def length_bound(column: str) -> str:
    """Return SQL for a column's upper length bound: the mean plus two standard deviations."""
    return f"avg(length({column})) + 2 * stddev_samp(length({column}))"


def utc_day(column: str) -> str:
    """Return SQL for the UTC date of a timestamp column."""
    return f"CAST(timezone('UTC', {column}) AS DATE)"


def category(score: str, thresholds: tuple = (7, 4, 1)) -> str:
    """Return a CASE expression that maps a score to its severity category."""
    high, medium, low = thresholds
    return f"""CASE WHEN {score} >= {high} THEN 'HIGH' WHEN {score} >= {medium} THEN 'MEDIUM'
        WHEN {score} >= {low} THEN 'LOW' ELSE 'NORMAL' END"""


def with_features(relation: str) -> str:
    """Return a subquery that appends the 15 features to a relation with a `name` column."""

    def matches(pattern: str, column: str = "name_trimmed") -> str:
        return f"coalesce(regexp_matches({column}, '{pattern}'), false)"

    def count_occurrences(character: str) -> str:
        return f"CAST(coalesce(len(string_split(name_trimmed, '{character}')) - 1, 0) AS INT)"

    digit_pattern = r"\p{Nd}"
    title_pattern = r"^([mM][rR][sS]?|[mM][sS]|[dDsSjJ][rR]|[pP][rR][oO][fF])\."
    return f"""(
    SELECT *,
        name IS NULL AS is_null,
        coalesce(length(name_trimmed), 0) = 0 AS is_empty,
        CAST(length(name_trimmed) AS INT) AS name_length,
        {matches(HAN)} AS has_chinese,
        {matches(ARABIC)} AS has_arabic,
        {matches(CYRILLIC)} AS has_cyrillic,
        {matches(digit_pattern)} AS has_digits,
        {matches(SPECIAL)} AS has_special_chars,
        {count_occurrences(".")} AS period_count,
        {count_occurrences("-")} AS hyphen_count,
        {count_occurrences("''")} AS apostrophe_count,
        {matches(title_pattern)} AS has_title,
        regexp_matches(name_trimmed, '{ACCENT}') AS has_accents,
        {matches("^[A-Za-z ]+$")} AS is_purely_alphabetic
    FROM (SELECT *, {trimmed("name")} AS name_trimmed FROM {relation}))"""


def with_scores(relation: str) -> str:
    """Return a subquery that adds features, score and category to a relation with a `name` column."""
    return f"""(
    SELECT *, {category("anomaly_score")} AS anomaly_category FROM (
        SELECT *, CAST(
            10 * is_empty::INT + 3 * (has_chinese OR has_arabic OR has_cyrillic)::INT
            + 2 * has_digits::INT + 4 * has_special_chars::INT + 2 * (period_count > 1)::INT
            + coalesce(3 * (name_length < 2)::INT + 2 * (name_length > 50)::INT, 0)
        AS INT) AS anomaly_score
        FROM {with_features(relation)}))"""


def quality_profile_sql(relation: str, group_by: str = "") -> str:
    """Return a subquery for the 13 metrics of a relation with features, overall or by one column."""
    select_key, group_by_clause = (
        (f"{group_by},", f"GROUP BY {group_by}") if group_by else ("", "")
    )
    counts = ", ".join(
        f"count(*) FILTER ({condition}) AS {metric}"
        for metric, condition in METRIC_CONDITIONS.items()
    )
    return f"""(
    SELECT {select_key} metric, n, total_records, n * 100.0::DOUBLE / nullif(total_records, 0) AS pct
    FROM (SELECT {select_key} count(*) AS total_records, {counts} FROM {relation} {group_by_clause})
    UNPIVOT (n FOR metric IN ({", ".join(METRIC_CONDITIONS)})))"""


CATEGORY_COUNTS = """
    count(*) FILTER (anomaly_category = 'HIGH') AS high_n,
    count(*) FILTER (anomaly_category = 'MEDIUM') AS medium_n,
    count(*) FILTER (anomaly_category = 'LOW') AS low_n,
    count(*) FILTER (anomaly_category = 'NORMAL') AS normal_n"""

MIDDLE_COUNTS = f"""
    count(*) FILTER ({is_initial("middle_name")}) AS initial_n,
    count(*) FILTER (NOT {is_initial("middle_name")}) AS full_n,
    count(*) FILTER (middle_name IS NULL) AS missing_n"""

HAS_SPACE = "(contains(first_name, ' ') OR contains(middle_name, ' ') OR contains(last_name, ' '))"

# The ROWS relations include redelivered duplicates; the RECORDS relations are deduplicated.
ROWS_WITH_FEATURES = with_features("name_records")
SCORED_ROWS = with_scores("name_records")
SCORED_RECORDS = with_scores("(SELECT DISTINCT * FROM name_records)")

LABELLED_RECORDS = f"""(
    SELECT * FROM {SCORED_RECORDS} JOIN (
        SELECT record_id, verdict = 'invalid' AS is_invalid
        FROM name_reviews WHERE verdict IN ('valid', 'invalid')
        QUALIFY row_number() OVER (
            PARTITION BY record_id ORDER BY reviewed_at DESC, review_id DESC) = 1
    ) USING (record_id))"""

LATEST_VALID_CORRECTIONS = """(
    SELECT record_id, correction_id, change_kind, new_name
    FROM name_corrections WHERE change_kind IN ('set', 'erase')
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY corrected_at DESC, correction_id DESC) = 1)"""

CORRECTED_RECORDS = with_scores(f"""(
    SELECT record_id, source_id, correction_id,
        CASE WHEN correction_id IS NULL THEN name ELSE new_name END AS name
    FROM (SELECT DISTINCT * FROM name_records) FULL JOIN {LATEST_VALID_CORRECTIONS} USING (record_id)
    WHERE change_kind IS DISTINCT FROM 'erase')""")
