"""Training and evaluation of the invalid-name classifier."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesift.learning.classifier import (
    NameClassifier,
    compare_with_rules,
    split_by_arrival,
    tune_hyperparameters,
)
from namesift.operators.reviews import labelled_records
from namesift.sources.exports import save
from namesift.workspace import reliable_checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The classifier, the labelled records with their `split`, and the stored test metrics."""

    classifier: NameClassifier
    labelled: DataFrame
    quality: DataFrame


def train_name_classifier(
    records: DataFrame, reviews: DataFrame, output: str
) -> TrainingResult:
    """Train on the older labelled records and test on the newest, to mirror production use.

    Hyperparameters are tuned on a subset of the training rows, so test labels do not leak into
    tuning or training. Test metrics for the model and the rule-based score are written to
    `output/test_quality`.
    """
    names = records.select("record_id", "name", "received_at")
    labelled = split_by_arrival(
        reliable_checkpoint(labelled_records(names, reviews, "name", "received_at"))
    )
    is_test = F.col("split") == "test"
    training_set = labelled.filter(~is_test)
    classifier = NameClassifier.train(training_set, tune_hyperparameters(training_set))
    comparison = compare_with_rules(classifier, labelled.filter(is_test))
    metrics = save(comparison, f"{output}/test_quality")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "area under the ROC curve: %s",
            dict(metrics.select("scorer", "auc").collect()),
        )
    return TrainingResult(classifier, labelled, metrics)
