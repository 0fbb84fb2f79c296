"""Entity resolution to detect duplicate registrations of the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from namesift.functions.common import ColumnOrName, as_column
from namesift.functions.names import name_key, name_trimmed
from namesift.functions.text import code_points
from namesift.operators.joins import Lookup
from namesift.operators.parts import MAX_PLAUSIBLE_AGE
from namesift.workspace import reliable_checkpoint

# Lowercase placeholders entered when a name is unknown.
PLACEHOLDER_VALUES = (
    "fnu",
    "lnu",
    "n.a.",
    "n/a",
    "nmi",
    "nmn",
    "none",
    "null",
    "unknown",
)

# A match is flagged as doubtful if the expected number of chance matches exceeds this.
CHANCE_MATCH_THRESHOLD = 0.02

# Shorter names that differ by one letter, such as Jan and Jon, are usually different names.
MIN_LENGTH_FOR_TYPO = 5

IDENTITY_COLUMNS = ["first", "last", "age"]
MIDDLE_NAME_COLUMNS = ["letter", "middle"]


def normalize_name_part(value: ColumnOrName) -> Column:
    """Return the trimmed value, or null if it is a placeholder or contains no letters."""
    is_name = as_column(value).rlike(r"\p{L}") & ~name_key(value).isin(
        *PLACEHOLDER_VALUES
    )
    return F.when(is_name, name_trimmed(value))


def is_initials(name: ColumnOrName) -> Column:
    """Check whether a given name consists only of initials, such as "M", "M." or "M. J."."""
    return ~as_column(name).rlike(r"\p{L}\p{M}*\p{L}")


def repeated_registrations(
    people: DataFrame, max_chance: float | None = None
) -> DataFrame:
    """Return the rows of `registration_groups`, excluding each group's original registration."""
    return registration_groups(people, max_chance).filter("person_id != original_id")


def registration_groups(
    people: DataFrame, max_chance: float | None = None
) -> DataFrame:
    """Return each `person_id` in a duplicate group, with the group's lowest ID as `original_id`.

    Registrations match if first name, last name and a plausible age are equal, ignoring case and
    padding, and the middle names do not conflict. Placeholders count as missing. Full middle names
    must be equal, or one typo away from the earliest one with the same initial. An initial matches
    a full name starting with that letter, and a missing middle name matches registrations with the
    same identity key (first name, last name and age), unless the match is ambiguous.

    `chance_namesakes` is the expected number of other people matching all of a registration's
    fields by chance. `is_doubtful` is set if this exceeds `CHANCE_MATCH_THRESHOLD` for the
    registration or its original. All matches are returned unless `max_chance` is set, in which case
    registrations above it are left unmatched. The estimate grows with the table, so a fixed limit
    misses more true duplicates as the table grows.
    """
    identities = _build_identity_keys(people)
    variants = _with_expected_chance_matches(
        reliable_checkpoint(_middle_name_variants(identities)), identities
    )
    chance_matches = F.col("chance_namesakes")
    if max_chance is not None:
        variants = variants.filter(chance_matches <= max_chance)
    person_window = Window.partitionBy(*IDENTITY_COLUMNS, "person")
    # A rare middle name is not evidence of a match if the original registration lacks it.
    pair_chance_matches = F.greatest(
        chance_matches, F.min_by(chance_matches, "lowest_id").over(person_window)
    )
    groups = variants.select(
        *IDENTITY_COLUMNS,
        *MIDDLE_NAME_COLUMNS,
        F.min("lowest_id").over(person_window).alias("original_id"),
        F.sum("n").over(person_window).alias("registrations_n"),
        "chance_namesakes",
        (pair_chance_matches > CHANCE_MATCH_THRESHOLD).alias("is_doubtful"),
    )
    groups = Lookup(
        groups.filter("registrations_n > 1"),
        [*IDENTITY_COLUMNS, *MIDDLE_NAME_COLUMNS],
        null_is_key=True,
    )
    return groups.attach(identities, "inner").drop(
        *IDENTITY_COLUMNS, *MIDDLE_NAME_COLUMNS
    )


def _build_identity_keys(people: DataFrame) -> DataFrame:
    middle = F.lower(normalize_name_part("middle_name"))
    identities = people.filter(F.col("age").between(0, MAX_PLAUSIBLE_AGE)).select(
        "person_id",
        F.lower(normalize_name_part("first_name")).alias("first"),
        F.lower(normalize_name_part("last_name")).alias("last"),
        F.col("age").cast("string"),
        F.regexp_substr(middle, F.lit(r"\p{L}")).alias("letter"),
        F.when(~is_initials(middle), middle).alias("middle"),
    )
    return identities.dropna(subset=IDENTITY_COLUMNS)


def _middle_name_variants(identities: DataFrame) -> DataFrame:
    """Return one row per shared identity key and middle name, with its resolved `person`."""
    variants = identities.groupBy(*IDENTITY_COLUMNS, *MIDDLE_NAME_COLUMNS).agg(
        F.count("*").alias("n"), F.min("person_id").alias("lowest_id")
    )
    # These windows contain one row per spelling, regardless of how many people share a name.
    identity_window = Window.partitionBy(*IDENTITY_COLUMNS)
    initial_window = Window.partitionBy(*IDENTITY_COLUMNS, "letter")
    middle = F.col("middle")
    earliest = F.col("earliest")
    earliest_full_middle = F.min_by(
        middle, F.when(middle.isNotNull(), F.col("lowest_id"))
    )
    return (
        variants.withColumn("namesakes_n", F.sum("n").over(identity_window))
        .filter("namesakes_n > 1")
        .withColumn("earliest", earliest_full_middle.over(initial_window))
        .withColumn(
            "full", F.when(_is_typo(middle, earliest), earliest).otherwise(middle)
        )
        .withColumn(
            "named",
            F.coalesce("full", _single_value_or_null("full", initial_window), "letter"),
        )
        .withColumn(
            "person",
            F.coalesce("named", _single_value_or_null("named", identity_window)),
        )
        .drop("earliest", "full", "named")
    )


def _single_value_or_null(column: str, window: WindowSpec) -> Column:
    min_value = F.min(column).over(window)
    return F.when(min_value == F.max(column).over(window), min_value)


def _is_typo(a: Column, b: Column) -> Column:
    """Check whether two names differ by one inserted, deleted, substituted or moved letter."""
    is_anagram = F.sort_array(code_points(a)) == F.sort_array(code_points(b))
    edit_distance = F.levenshtein(a, b, 2)
    meets_min_length = F.greatest(F.length(a), F.length(b)) >= MIN_LENGTH_FOR_TYPO
    return meets_min_length & (
        (edit_distance == 1) | ((edit_distance == 2) & is_anagram)
    )


def _with_expected_chance_matches(
    variants: DataFrame, identities: DataFrame
) -> DataFrame:
    """Add `chance_namesakes`: population size times each value's frequency among other people."""
    values = identities.unpivot(
        [], [*IDENTITY_COLUMNS, *MIDDLE_NAME_COLUMNS], "field", "value"
    ).dropna()
    counts = values.groupBy("field", "value").count()
    # Unique values cannot match anyone else. Keep all ages: their counts sum to the population.
    is_age = F.col("field") == "age"
    counts = Lookup(
        counts.filter(is_age | (F.col("count") > 1)), ["field", "value"], True
    )
    population_size = counts.rows.filter(is_age).agg(F.sum("count")).first()[0]

    middle_field = F.when(F.col("middle").isNull(), "letter").otherwise("middle")
    match_fields = [(F.lit(field), F.col(field)) for field in IDENTITY_COLUMNS]
    match_fields.append((middle_field, F.coalesce("middle", "letter")))
    other_count = F.greatest(F.col("count") - F.col("namesakes_n"), F.lit(0))
    frequency = F.when(F.col("value").isNull(), 1.0).otherwise(
        other_count / population_size
    )
    estimates = variants.withColumn(
        "chance_namesakes", F.lit(population_size).cast("double")
    )
    for field, value in match_fields:
        joined = counts.attach(estimates.withColumns({"field": field, "value": value}))
        updated_estimate = F.col("chance_namesakes") * frequency
        estimates = joined.withColumn("chance_namesakes", updated_estimate).select(
            estimates.columns
        )
    return estimates
