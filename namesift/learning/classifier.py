"""Classifier that detects invalid names, trained on human-reviewed labels.

The rules miss junk that is spelt with ordinary letters, such as "Unknown", "Holdings Ltd" or
"sdfgsdfg", and they penalise ordinary names in other scripts. The model uses the rule results as
features, along with a name's words, its shape and additional junk patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.functions.dates import SECONDS_PER_DAY, time_bucket
from namesift.functions.names import name_trimmed
from namesift.functions.scores import name_rules, name_score
from namesift.functions.text import WORD_SEPARATOR_PATTERN, name_shape
from namesift.operators.rows import with_running_totals
from namesift.sources.exports import run_concurrently
from namesift.sources.tables import literal_path, create_small_df
from namesift.workspace import reliable_checkpoint

# Patterns in a lower-cased name that suggest junk. The model learns a weight for each one.
JUNK_PATTERNS = {
    "stuck key": r"(.)\1\1",
    "consonant run": r"[b-df-hj-np-tv-xz]{4}",
    "one keyboard row": r"\A(?:(?:[qwertyuiop]++|[asdfghjkl]++|[zxcvbnm]++)(?: |\z))++\z",
    "symbol": r"[^\p{L}\p{M}\p{Z}\p{Pd}\s'\x{2019}`.,]",
    "look-alike letter": r"[a-z][\x{370}-\x{6FF}]|[\x{370}-\x{6FF}][a-z]",
}

# Tokens are hashed, so the model has a fixed size and needs no vocabulary.
HASH_BUCKETS = 2**16

# Groups of feature tokens extracted from each name.
TOKEN_GROUPS = ("words", "rules", "signs", "measures")

# Training runs until the loss converges to this tolerance, with no iteration limit. Tuning only
# compares hyperparameters, so it uses a looser tolerance.
TOLERANCE = 1e-6
TUNING_TOLERANCE = 1e-3
UNLIMITED_ITERATIONS = 2**31 - 1

# The latest 1 / TEST_DIVISOR of the labelled records are held out for testing.
TEST_DIVISOR = 5


@dataclass(frozen=True)
class Hyperparameters:
    """L2 regularisation strength, relative to the summed loss, and the token groups to use."""

    penalty: float = 2.0
    groups: tuple[str, ...] = TOKEN_GROUPS


# Search grid for `tune_hyperparameters`: three penalties, plus one ablation per token group.
PARAM_GRID = (
    *(Hyperparameters(penalty) for penalty in (2.0, 0.5, 8.0)),
    *(
        Hyperparameters(groups=tuple(g for g in TOKEN_GROUPS if g != excluded))
        for excluded in TOKEN_GROUPS
    ),
)


@dataclass(frozen=True)
class NameClassifier:
    """Invalid-name classifier. Falls back to the smoothed base rate if a class had no examples."""

    base_rate: float
    settings: Hyperparameters = Hyperparameters()
    model: LogisticRegressionModel | None = None

    @classmethod
    def train(
        cls, examples: DataFrame, settings: Hyperparameters = Hyperparameters()
    ) -> NameClassifier:
        """Fit a logistic regression to rows of `name` and `is_invalid`, until it converges."""
        return _fit(_tokenize(examples), settings, TOLERANCE)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NameClassifier:
        """Load a classifier written by `save`."""
        path = literal_path(path)
        base_rate, penalty, groups, has_model = spark.read.parquet(
            f"{path}/summary"
        ).first()
        model = LogisticRegressionModel.load(f"{path}/model") if has_model else None
        return cls(base_rate, Hyperparameters(penalty, tuple(groups)), model)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a directory, which must not already contain one."""
        if self.model is not None:
            self.model.save(f"{path}/model")
        summary = (
            self.base_rate,
            self.settings.penalty,
            self.settings.groups,
            bool(self.model),
        )
        schema = (
            "base_rate double, penalty double, groups array<string>, has_model boolean"
        )
        create_small_df(spark, [summary], schema).write.parquet(f"{path}/summary")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an `invalid_probability` column, computed from `name` only."""
        predictions = self.predict_tokenised(df.withColumn("_tokens", name_tokens()))
        return predictions.select(*df.columns, "invalid_probability")

    def predict_tokenised(self, df: DataFrame) -> DataFrame:
        """Add `invalid_probability` to rows that already have their `name_tokens` in `_tokens`."""
        if self.model is None:
            return df.withColumn("invalid_probability", F.lit(self.base_rate))
        predictions = self.model.transform(_vectorize(df, self.settings.groups))
        return predictions.withColumn(
            "invalid_probability", vector_to_array("_probabilities")[1]
        )


def tune_hyperparameters(
    examples: DataFrame, param_grid: Sequence[Hyperparameters] = PARAM_GRID
) -> Hyperparameters:
    """Return the hyperparameters with the lowest log loss on a holdout of the latest examples."""
    examples = split_by_arrival(examples)
    is_holdout = F.col("split") == "test"
    train_df = _tokenize(examples.filter(~is_holdout))
    holdout_df = _tokenize(examples.filter(is_holdout))

    def compute_log_loss(settings: Hyperparameters) -> float:
        predictions = _fit(train_df, settings, TUNING_TOLERANCE).predict_tokenised(
            holdout_df
        )
        abs_error = F.abs(F.col("label") - F.col("invalid_probability"))
        likelihood = F.greatest(1 - abs_error, F.lit(1e-15))
        return (
            predictions.agg(F.sum(-F.log(likelihood) * F.col("weight"))).first()[0]
            or 0.0
        )

    losses = run_concurrently(
        examples.sparkSession,
        *(partial(compute_log_loss, params) for params in param_grid),
    )
    return param_grid[losses.index(min(losses))]


def split_by_arrival(labelled_df: DataFrame) -> DataFrame:
    """Set `split` to "test" for the latest fifth of the records and "train" for the rest.

    Daily counts locate the day that contains the cutoff, so only that day's keys need ranking.
    """
    day = time_bucket("received_at", SECONDS_PER_DAY)
    arrival = F.unix_micros("received_at")
    daily_counts = sorted(labelled_df.groupBy(day).count().collect())
    cutoff_rank = sum(n for _, n in daily_counts) // TEST_DIVISOR
    if not cutoff_rank:
        return labelled_df.withColumn("split", F.lit("train"))
    while cutoff_rank > daily_counts[-1]["count"]:
        cutoff_rank -= daily_counts.pop()["count"]
    keys = labelled_df.filter(day == daily_counts[-1][0]).select(
        arrival.alias("arrival"), "record_id"
    )
    ranked_df = with_running_totals(
        keys, [F.desc("arrival"), F.desc("record_id")], {"n": F.lit(1)}
    )
    cutoff = ranked_df.filter(F.col("n") == cutoff_rank).first()
    is_test_tie = (arrival == cutoff.arrival) & (F.col("record_id") >= cutoff.record_id)
    is_test = (arrival > cutoff.arrival) | is_test_tie
    return labelled_df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def compare_with_rules(classifier: NameClassifier, examples: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the "model" and "rule_score" scorers on labelled examples."""
    scores = classifier.predict(examples).select(
        "is_invalid",
        F.col("invalid_probability").alias("model"),
        name_score().alias("rule_score"),
    )
    return area_under_roc(scores.unpivot("is_invalid", None, "scorer", "value"))


def predict_records(
    records: DataFrame, classifier: NameClassifier, labelled_df: DataFrame
) -> DataFrame:
    """Return one row per record with its `split`, `label` (if any) and `invalid_probability`."""
    # Score names map-side, so the only shuffle moves just ids and numbers.
    predictions = classifier.predict(records.select("record_id", "name")).drop("name")
    labels = labelled_df.select(
        "record_id", (F.col("split") == "test").alias("is_test"), "is_invalid"
    )
    is_test = F.max("is_test")
    is_invalid = F.max("is_invalid")
    return (
        predictions.unionByName(labels, allowMissingColumns=True)
        .groupBy("record_id")
        .agg(
            F.when(is_test, "test")
            .when(~is_test, "train")
            .otherwise("unlabelled")
            .alias("split"),
            F.when(is_invalid, "invalid").when(~is_invalid, "valid").alias("label"),
            F.max("invalid_probability").alias("invalid_probability"),
        )
    )


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Compute the ROC AUC for each `scorer`.

    This is the probability that an invalid name has a higher `value` than a valid one, with ties
    counting as half. `auc` is null unless both classes are present.
    """
    label_counts = scores.groupBy("scorer", "value").agg(
        F.count_if("is_invalid").alias("invalid"),
        F.count_if(~F.col("is_invalid")).alias("valid"),
    )
    ranked_df = with_running_totals(
        label_counts, ["scorer", "value"], {"valid_so_far": F.col("valid")}
    )
    invalid = F.col("invalid")
    valid = F.col("valid")
    cum_valid = F.col("valid_so_far")
    # The running total does not reset between scorers, so subtract each scorer's starting offset.
    mean_valid_below = F.try_divide(
        F.sum(invalid * (cum_valid - valid / 2)), F.sum(invalid)
    )
    return ranked_df.groupBy("scorer").agg(
        F.sum(invalid).alias("invalid_n"),
        F.sum(valid).alias("valid_n"),
        F.try_divide(mean_valid_below - F.min(cum_valid - valid), F.sum(valid)).alias(
            "auc"
        ),
    )


@lru_cache(maxsize=64)
def name_tokens(column: str = "name") -> Column:
    """Return a name's features as a struct with one array of nullable strings per token group."""
    trimmed = F.coalesce(name_trimmed(column), F.lit(""))
    lower = F.lower(trimmed)
    words = F.split(lower, WORD_SEPARATOR_PATTERN)
    measures = {
        "shape": name_shape(trimmed),
        "length": F.floor(F.log2(F.length(trimmed) + 1)),
        "words": F.least(F.size(words), F.lit(5)),
    }
    # Each of these tokens contains a space, so none can collide with a word token.
    derived_tokens = {
        "rules": (
            F.when(rule.fired, f"rule {rule.name}") for rule in name_rules(column)
        ),
        "signs": (
            F.when(lower.rlike(pattern), f"sign {name}")
            for name, pattern in JUNK_PATTERNS.items()
        ),
        "measures": (
            F.concat_ws(" ", F.lit(name), value) for name, value in measures.items()
        ),
    }
    arrays = (F.array(*tokens).alias(group) for group, tokens in derived_tokens.items())
    return F.struct(words.alias("words"), *arrays)


def _tokenize(examples: DataFrame) -> DataFrame:
    """Return one row per distinct name and `label`, with its `_tokens` and count as `weight`."""
    label = F.col("is_invalid").cast("double").alias("label")
    weighted_df = examples.groupBy("name", label).agg(F.count("*").alias("weight"))
    return reliable_checkpoint(
        weighted_df.select(name_tokens().alias("_tokens"), "label", "weight")
    )


def _fit(
    tokens_df: DataFrame, settings: Hyperparameters, tolerance: float
) -> NameClassifier:
    class_counts = dict(tokens_df.groupBy("label").sum("weight").collect())
    total = sum(class_counts.values())
    base_rate = (class_counts.get(1, 0) + 1) / (total + 2)
    if len(class_counts) < 2:
        return NameClassifier(base_rate, settings)
    estimator = LogisticRegression(
        featuresCol="_features",
        rawPredictionCol="",
        predictionCol="",
        probabilityCol="_probabilities",
        weightCol="weight",
        regParam=settings.penalty / total,
        standardization=False,
        maxIter=UNLIMITED_ITERATIONS,
        tol=tolerance,
        family="binomial",
    )
    model = estimator.fit(_vectorize(tokens_df, settings.groups))
    return NameClassifier(base_rate, settings, model)


def _vectorize(tokens_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    selected_tokens = F.concat(*(F.col("_tokens")[group] for group in groups))
    hashing_tf = HashingTF(
        inputCol="_used", outputCol="_features", numFeatures=HASH_BUCKETS
    )
    selected_df = tokens_df.withColumn(
        "_used", F.array_except(selected_tokens, F.array(F.lit(None)))
    )
    return hashing_tf.setBinary(True).transform(selected_df)
