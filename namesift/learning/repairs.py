"""Propose repairs for suspect names based on past staff corrections.

Each suspect record gets a few candidates: cleaned variants of its own text, and the names
associated with its account. A model trained on past corrections estimates the probability that a
candidate exactly matches what staff would enter. The top candidate is proposed, with that
probability as its confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesift.functions.common import any_true, null_as_false, null_if_empty
from namesift.functions.names import name_trimmed
from namesift.functions.parts import NAME_PARTS, full_name
from namesift.functions.scores import SUSPECT_SCORE, name_score
from namesift.learning.logistic import LogisticModel, fit_logistic_model
from namesift.operators.corrections import latest_valid_corrections
from namesift.operators.joins import Lookup, salted_join
from namesift.operators.rows import latest_per_key, where_computed
from namesift.operators.scoring import filter_by_min_score
from namesift.workspace import reliable_checkpoint

# Anything that is not a letter, a mark, a space or name punctuation; also repeated periods.
NOISE_PATTERN = r"[^\p{L}\p{M}\p{Z}\p{Pd}\s'\x{2019}.]++|\.{2,}"

# Markup tags, character entities and percent escapes.
MARKUP_PATTERN = r"<[^<>]*+>|&#?\w++;|%\p{XDigit}{2}"

# Titles, parenthesised or quoted text, and anything after a comma or a dash between spaces.
ANNOTATION_PATTERN = (
    r'\A\s*+(?:\p{L}{2,4}\.\s*+)++|\([^()]*+\)|"[^"]*+"|(?s:(?:, | - ).*+)'
)

# Scripts in which the family name comes first, with no space before the given name.
UNSPACED_SCRIPTS = r"[\p{IsHan}\p{IsHangul}]"

# Two to five words, or a few characters of a script that is written without spaces.
FULL_NAME_PATTERN = rf"\A(?:\S{{2,}}+(?: \S++){{1,4}}|{UNSPACED_SCRIPTS}{{2,4}})\z"

# An account with more distinct names than this is treated as shared by many people.
SHARED_ACCOUNT_NAME_THRESHOLD = 25

# Candidate generation methods. If several produce the same candidate, the first is reported.
TEXT_METHODS = ("debris_removed", "debris_spaced", "remarks_removed", "mailbox")
ACCOUNT_METHODS = ("registered_name", "usual_name", "registered_full_name")
METHODS = TEXT_METHODS + ACCOUNT_METHODS

# Boolean features that the model uses to score a candidate.
REPAIR_FEATURES = (
    *(f"is_{method}" for method in METHODS),
    "is_whole_name",
    "is_whole_tidied_name",
    "has_registered_last_name",
    "account_fits_text",
    "account_contradicts_text",
    "account_is_shared",
    "lost_characters",
)


def learned_name_repairs(
    records: DataFrame, corrections: DataFrame, people: DataFrame
) -> DataFrame:
    """Return the best proposal for each uncorrected suspect record, or nulls if there is none."""
    cases = build_repair_cases(records, corrections, people)
    model = train_repair_model(cases.filter(F.col("staff_name").isNotNull()))
    proposals = propose_repairs(cases.filter(~F.col("is_corrected")), model)
    return proposals.select(
        "record_id",
        "name",
        "anomaly_score",
        "proposed_name",
        "proposed_score",
        "method",
        "confidence",
    )


def evaluate_repair_accuracy(
    records: DataFrame, corrections: DataFrame, people: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Count, per method, the proposals that match the staff correction on a holdout set.

    One in `num_folds` corrected records is held out. As a baseline, `registered_name_hits` counts
    how many of the same records would match if the registered name were always proposed.
    """
    labelled_df = build_repair_cases(records, corrections, people).filter(
        F.col("staff_name").isNotNull()
    )
    is_holdout = F.pmod(F.xxhash64("record_id"), F.lit(num_folds)) == 0
    proposals = propose_repairs(
        labelled_df.filter(is_holdout),
        train_repair_model(labelled_df.filter(~is_holdout)),
    )
    return proposals.groupBy("method").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("proposed_name") == F.col("staff_name")).alias("hits"),
        F.avg("confidence").alias("avg_confidence"),
        F.count_if(F.col("registered_name") == F.col("staff_name")).alias(
            "registered_name_hits"
        ),
    )


def build_repair_cases(
    records: DataFrame, corrections: DataFrame, people: DataFrame
) -> DataFrame:
    """Return each suspect record with one candidate column per method and any staff correction."""
    latest_corrections = latest_valid_corrections(corrections).select(
        "record_id",
        F.lit(True).alias("is_corrected"),
        F.when(~F.col("is_deleted"), null_if_empty(name_trimmed("new_name"))).alias(
            "staff_name"
        ),
    )
    suspect_df = reliable_checkpoint(
        filter_by_min_score(records, SUSPECT_SCORE)
        .select("record_id", "person_id", "name", "anomaly_score")
        .dropDuplicates(["record_id"])
        .join(latest_corrections, "record_id", "left")
        .fillna(False, ["is_corrected"])
    )
    cases = salted_join(
        suspect_df, _get_account_names(suspect_df, records, people), ["person_id"]
    )
    return reliable_checkpoint(cases.withColumns(_cleaned_name_variants(F.col("name"))))


def train_repair_model(cases: DataFrame) -> LogisticModel:
    """Fit a model on corrected cases to predict if a candidate matches the staff correction."""
    is_match = F.col("proposed_name") == F.col("staff_name")
    examples = _generate_candidates(cases).filter(F.col("proposed_name").isNotNull())
    return fit_logistic_model(
        examples.withColumn("chosen", is_match), REPAIR_FEATURES, "chosen"
    )


def propose_repairs(cases: DataFrame, model: LogisticModel) -> DataFrame:
    """Return each case's top candidate. Method order breaks ties, e.g. for an untrained model."""
    confidence = F.when(F.col("proposed_name").isNotNull(), model.probability())
    scored_df = (
        _generate_candidates(cases)
        .withColumn("confidence", confidence)
        .drop(*REPAIR_FEATURES)
    )
    return latest_per_key(scored_df, ["record_id"], ["confidence", "preference"])


def _get_account_names(
    suspect_df: DataFrame, records: DataFrame, people: DataFrame
) -> DataFrame:
    """Return the registered and most common non-suspect names of accounts with suspect records."""
    accounts = Lookup(suspect_df.select("person_id").dropna().distinct(), ["person_id"])
    name_counts = (
        accounts.attach(records.select("record_id", "person_id", "name"), "inner")
        .groupBy("person_id", name_trimmed("name").alias("name"))
        .agg(F.count_distinct("record_id").alias("n"))
    )
    most_common = F.max(F.when(name_score() < SUSPECT_SCORE, F.struct("n", "name")))
    name_stats = name_counts.groupBy("person_id").agg(
        most_common["name"].alias("usual_name"), F.count("*").alias("account_names_n")
    )
    first_name = name_trimmed("first_name")
    last_name = name_trimmed("last_name")
    registered_names = accounts.attach(people, "inner").select(
        "person_id",
        F.when(
            last_name.rlike(UNSPACED_SCRIPTS), F.concat_ws("", last_name, first_name)
        )
        .otherwise(full_name("first_name", "last_name"))
        .alias("registered_name"),
        full_name(*NAME_PARTS).alias("registered_full_name"),
    )
    return name_stats.join(registered_names, "person_id", "left")


def _cleaned_name_variants(name: Column) -> dict[str, Column]:
    def collapse_whitespace(text: Column) -> Column:
        return null_if_empty(F.trim(F.regexp_replace(text, r"[\s\p{Z}]++", " ")))

    local_part = F.regexp_replace(F.substring_index(name, "@", 1), r"[._\d]++", " ")
    text = F.regexp_replace(name, MARKUP_PATTERN, " ")
    return {
        "debris_removed": collapse_whitespace(
            F.regexp_replace(text, NOISE_PATTERN, "")
        ),
        "debris_spaced": collapse_whitespace(
            F.regexp_replace(text, NOISE_PATTERN, " ")
        ),
        "remarks_removed": collapse_whitespace(
            F.regexp_replace(name, ANNOTATION_PATTERN, " ")
        ),
        "mailbox": F.when(
            name.rlike(r"@\w++\."), F.initcap(collapse_whitespace(local_part))
        ),
    }


def _generate_candidates(cases: DataFrame) -> DataFrame:
    """Explode each case into its distinct non-suspect candidates with their `REPAIR_FEATURES`.

    Every case also gets one row with a null candidate.
    """
    candidate = F.col("proposed_name")
    temp_columns = {
        "_words": _extract_lowercase_words("name"),
        "_reads_as_name": F.col("debris_removed").rlike(FULL_NAME_PATTERN),
        "_has_gaps": F.col("name").rlike(r"\?\p{L}"),
    }
    candidates_df = (
        cases.withColumns(temp_columns)
        .withColumn(
            "proposed_name", F.explode(F.array_distinct(F.array(*METHODS, F.lit(None))))
        )
        .withColumn("proposed_score", name_score("proposed_name"))
        .transform(
            where_computed,
            candidate.isNull() | (F.col("proposed_score") < SUSPECT_SCORE),
        )
    )
    matches_method = {method: candidate == F.col(method) for method in METHODS}
    is_from_text = null_as_false(
        any_true(matches_method[method] for method in TEXT_METHODS)
    )
    overlaps_text = ~is_from_text & null_as_false(
        F.arrays_overlap(_extract_lowercase_words("proposed_name"), "_words")
    )
    has_last_name = candidate.contains(F.substring_index("registered_name", " ", -1))
    features = {
        **{f"is_{method}": condition for method, condition in matches_method.items()},
        "is_whole_name": candidate.rlike(FULL_NAME_PATTERN),
        "is_whole_tidied_name": is_from_text & candidate.rlike(FULL_NAME_PATTERN),
        "has_registered_last_name": is_from_text & has_last_name,
        "account_fits_text": overlaps_text,
        "account_contradicts_text": ~is_from_text
        & ~overlaps_text
        & F.col("_reads_as_name"),
        "account_is_shared": ~is_from_text
        & (F.col("account_names_n") > SHARED_ACCOUNT_NAME_THRESHOLD),
        "lost_characters": is_from_text & F.col("_has_gaps"),
    }
    metadata_columns = {
        "proposed_score": F.when(candidate.isNotNull(), F.col("proposed_score")),
        "method": F.coalesce(
            *(F.when(matches_method[method], method) for method in METHODS)
        ),
        "preference": -F.array_position(F.array(*METHODS), candidate),
    }
    feature_columns = {name: null_as_false(features[name]) for name in REPAIR_FEATURES}
    return candidates_df.withColumns(feature_columns | metadata_columns).drop(
        *temp_columns
    )


def _extract_lowercase_words(column: str) -> Column:
    return F.regexp_extract_all(F.lower(column), F.lit(r"\p{L}{2,}+"), 0)
