"""Schemas of the tables in a data directory. All columns except each table's ID are nullable."""

from namesift.functions.names import FEATURE_TYPES

TABLE_SCHEMAS = {
    # Raw free-form names from source systems. Rows sharing a record_id are redelivered duplicates.
    "name_records": (
        "record_id bigint, name string, person_id bigint, source_id bigint, "
        "entered_at timestamp, received_at timestamp"
    ),
    # Account master data, one row per person_id.
    "people": (
        "person_id bigint, first_name string, middle_name string, last_name string, "
        "age bigint, source_id bigint"
    ),
    # Staff corrections to records. Rows sharing a correction_id are redelivered duplicates.
    "name_corrections": (
        "correction_id bigint, record_id bigint, change_kind string, new_name string, "
        "corrected_at timestamp, received_at timestamp"
    ),
    # Reviewer verdicts on records, one row per review_id.
    "name_reviews": (
        "review_id bigint, record_id bigint, reviewer_id bigint, verdict string, "
        "reviewed_at timestamp"
    ),
    # Raw lines from input CSV files, one row per line_id.
    "person_lines": "line_id bigint, file_name string, line_no int, line_text string",
    # Raw JSON form submissions. Rows sharing a message_id are redelivered duplicates.
    "name_messages": "message_id bigint, source_id bigint, payload string, received_at timestamp",
    # Source systems, one row per source_id.
    "name_sources": (
        "source_id bigint, source_code string, market string, channel string, "
        "max_name_length int, profile_id bigint"
    ),
    # Scoring settings, one row per profile_id; see `ScoreProfile`.
    "score_profiles": (
        "profile_id bigint, profile_name string, missing_weight int, non_latin_weight int, "
        "digits_weight int, special_weight int, periods_weight int, too_short_weight int, "
        "too_long_weight int, max_periods int, min_length int, max_length int, "
        "low_from int, medium_from int, high_from int"
    ),
}

# Name records with their feature columns. The scored schema adds the score and category.
ANALYSIS_SCHEMA = ", ".join(
    [TABLE_SCHEMAS["name_records"], *map(" ".join, FEATURE_TYPES.items())]
)
SCORED_ANALYSIS_SCHEMA = (
    f"{ANALYSIS_SCHEMA}, anomaly_score int, anomaly_category string"
)
