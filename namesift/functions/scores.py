"""Anomaly scoring: weighted rules over the name features, and severity categories."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields
from functools import cached_property, lru_cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from namesift.functions.common import (
    ColumnOrName,
    sum_columns,
    as_column,
    null_as_false,
)
from namesift.functions.names import feature_columns, stored_features

ScoreParam = int | Column

# Severity categories, most severe first.
CATEGORIES = ("HIGH", "MEDIUM", "LOW", "NORMAL")

# Maximum possible score with the default weights.
MAX_DEFAULT_SCORE = 13

# Features used by the rules. Names with equal values for these score the same under any profile.
SCORED_FEATURES = (
    "is_empty",
    "has_chinese",
    "has_arabic",
    "has_cyrillic",
    "has_digits",
    "has_special_chars",
    "period_count",
    "name_length",
)


class Rule(NamedTuple):
    """A condition on a name and the weight it adds to the score when true."""

    name: str
    fired: Column
    weight: ScoreParam


@dataclass(frozen=True)
class ScoreProfile:
    """Weights, thresholds and category cutoffs. Each is a constant, or a column for per-row values.

    The defaults assume mostly Latin-script data: an ordinary Han, Arabic or Cyrillic name scores
    3. Set `non_latin_weight` to 0 where those scripts are expected.
    """

    missing_weight: ScoreParam = 10
    non_latin_weight: ScoreParam = 3
    digits_weight: ScoreParam = 2
    special_weight: ScoreParam = 4
    periods_weight: ScoreParam = 2
    too_short_weight: ScoreParam = 3
    too_long_weight: ScoreParam = 2
    max_periods: ScoreParam = 1
    min_length: ScoreParam = 2
    max_length: ScoreParam = 50
    low_from: ScoreParam = 1
    medium_from: ScoreParam = 4
    high_from: ScoreParam = 7

    @classmethod
    def from_columns(cls) -> ScoreProfile:
        """Read each setting from the column of the same name, using the default when null."""
        return cls(
            **{f.name: F.coalesce(F.col(f.name), F.lit(f.default)) for f in fields(cls)}
        )

    def rules(self, features: Mapping[str, Column] | None = None) -> list[Rule]:
        """Build the seven rules from `features`, defaulting to the precomputed feature columns."""
        cols = features or stored_features()
        non_latin = cols["has_chinese"] | cols["has_arabic"] | cols["has_cyrillic"]
        return [
            Rule("missing", cols["is_empty"], self.missing_weight),
            Rule("non_latin", non_latin, self.non_latin_weight),
            Rule("digits", cols["has_digits"], self.digits_weight),
            Rule("special", cols["has_special_chars"], self.special_weight),
            Rule(
                "periods", cols["period_count"] > self.max_periods, self.periods_weight
            ),
            # A null name has null length, so it is missing but not too short; a blank name is both.
            Rule(
                "too_short",
                null_as_false(cols["name_length"] < self.min_length),
                self.too_short_weight,
            ),
            Rule(
                "too_long",
                null_as_false(cols["name_length"] > self.max_length),
                self.too_long_weight,
            ),
        ]

    def category(self, score: ColumnOrName) -> Column:
        """Map a score to its severity category."""
        score = as_column(score)
        return (
            F.when(score >= self.high_from, "HIGH")
            .when(score >= self.medium_from, "MEDIUM")
            .when(score >= self.low_from, "LOW")
            .otherwise("NORMAL")
        )

    @cached_property
    def score_column(self) -> Column:
        """The score expression over the precomputed feature columns."""
        return total_score(self.rules())

    @cached_property
    def category_column(self) -> Column:
        """The category expression over an existing `anomaly_score` column."""
        return self.category("anomaly_score")


DEFAULT_PROFILE = ScoreProfile()

# Names at or above this score (the MEDIUM and HIGH categories) are considered suspect.
SUSPECT_SCORE = DEFAULT_PROFILE.medium_from
HIGH_SCORE = DEFAULT_PROFILE.high_from


def total_score(rules: Iterable[Rule]) -> Column:
    """Sum the weights of the rules that fire; never null."""
    return sum_columns(
        [F.lit(0), *(F.when(rule.fired, rule.weight).otherwise(0) for rule in rules)]
    )


@lru_cache(maxsize=64)
def name_rules(column: str = "name") -> tuple[Rule, ...]:
    """Build the default rules directly from a raw name column."""
    return tuple(DEFAULT_PROFILE.rules(feature_columns(column)))


@lru_cache(maxsize=64)
def name_score(column: str = "name") -> Column:
    """Compute the default anomaly score directly from a raw name column."""
    return total_score(name_rules(column))


def category_counts(weight: ScoreParam = 1) -> list[Column]:
    """Build the `high_n`, `medium_n`, `low_n` and `normal_n` counts, weighted by `weight`."""
    category = F.col("anomaly_category")
    return [
        F.coalesce(F.sum(F.when(category == label, weight)), F.lit(0)).alias(
            f"{label.lower()}_n"
        )
        for label in CATEGORIES
    ]
