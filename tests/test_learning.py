"""Tests for the ML models: optimality where it can be verified, held-out accuracy otherwise."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from namesift.jobs.training import train_name_classifier
from namesift.learning import repairs
from namesift.learning.classifier import (
    NameClassifier,
    Hyperparameters,
    area_under_roc,
    predict_records,
    split_by_arrival,
    tune_hyperparameters,
)
from namesift.learning.clusters import flag_pattern_clusters, weighted_k_means
from namesift.learning.logistic import fit_logistic_model
from namesift.operators.features import name_features
from namesift.operators.profile import METRIC_FEATURES
from namesift.plans import learned
from namesift.sources.tables import read_tables, create_small_df
from tests import naive
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    create_names_df,
    collect_rows,
    read_rows,
)


def pairwise_auc(scores, is_invalid):
    scores = np.array(scores, float)
    is_invalid = np.array(is_invalid)
    return (np.sign(scores[is_invalid][:, None] - scores[~is_invalid]).mean() + 1) / 2


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_rule_weights_minimize_loss(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labels = naive.labels(read_rows(data_dir, "name_reviews"))
    names_by_id = {
        row["record_id"]: row["name"] for row in read_rows(data_dir, "name_records")
    }
    ids = sorted(labels.keys() & names_by_id.keys())
    features = np.array(
        [[*naive.evaluate_rules(names_by_id[i]).values(), True] for i in ids], float
    )
    is_invalid = np.array([labels[i] == "invalid" for i in ids])

    fitted_by_term = {
        row.term: row for row in learned.learned_rule_weights(spark, data_dir).collect()
    }
    terms = [fitted_by_term[term] for term in (*naive.WEIGHTS, "intercept")]
    weights = np.log([term.odds_ratio for term in terms])
    gradient = (
        features.T @ (1 / (1 + np.exp(-features @ weights)) - is_invalid) + weights
    )
    assert [term.fired_n for term in terms] == features.sum(axis=0).tolist()
    assert np.abs(gradient).max() < 1e-4


def test_weights_are_finite_with_separable_labels_and_unused_features(spark):
    rows = [(True, False, True), (False, False, False)] * 500
    train_df = create_small_df(
        spark, rows, "telling boolean, unused boolean, label boolean"
    )
    model = fit_logistic_model(train_df, ["telling", "unused"], "label")
    assert 5 < model.coefficients["telling"] < 15
    assert model.coefficients["unused"] == 0


def test_area_under_roc_gives_ties_half_credit(spark):
    rng = np.random.default_rng(1)
    is_invalid = rng.random(300) < 0.4
    scores = {"coarse": rng.integers(0, 4, 300) + is_invalid, "fine": rng.random(300)}
    rows = [
        (k, float(v), bool(y))
        for k in scores
        for v, y in zip(scores[k], is_invalid, strict=True)
    ]
    scores_df = create_small_df(
        spark,
        [*rows, ("blind", 1.0, False)],
        "scorer string, value double, is_invalid boolean",
    )
    expected = {
        scorer: pytest.approx(pairwise_auc(v, is_invalid))
        for scorer, v in scores.items()
    }
    auc_by_scorer = dict(
        collect_rows(area_under_roc(scores_df).select("scorer", "auc"))
    )
    assert auc_by_scorer == expected | {"blind": None}


@pytest.fixture(scope="module")
def training(spark, sample_dir, tmp_path_factory):
    tables = read_tables(spark, sample_dir, "name_records", "name_reviews")
    return train_name_classifier(*tables, str(tmp_path_factory.mktemp("training")))


def test_classifier_outperforms_rules_on_temporal_holdout(spark, sample_dir, training):
    records_by_id = {
        row["record_id"]: row for row in read_rows(sample_dir, "name_records")
    }
    labels = naive.labels(read_rows(sample_dir, "name_reviews"))
    labelled_ids = labels.keys() & records_by_id.keys()
    chronological_ids = sorted(
        labelled_ids, key=lambda i: (records_by_id[i]["received_at"], i)
    )
    test_ids = chronological_ids[-(len(chronological_ids) // 5) :]
    splits = dict.fromkeys(chronological_ids, "train") | dict.fromkeys(test_ids, "test")

    [records_df] = read_tables(spark, sample_dir, "name_records")
    predictions = predict_records(
        records_df, training.classifier, training.labelled
    ).collect()
    assert sorted(row.record_id for row in predictions) == sorted(records_by_id)
    probability_by_name = {}
    for record_id, split, label, probability in predictions:
        assert (split, label) == (
            splits.get(record_id, "unlabelled"),
            labels.get(record_id),
        )
        assert 0 <= probability <= 1
        assert (
            probability_by_name.setdefault(
                records_by_id[record_id]["name"], probability
            )
            == probability
        )

    names = [records_by_id[i]["name"] for i in test_ids]
    is_invalid = [labels[i] == "invalid" for i in test_ids]
    model_auc = pairwise_auc([probability_by_name[name] for name in names], is_invalid)
    rules_auc = pairwise_auc([naive.score(name) for name in names], is_invalid)
    assert model_auc - rules_auc >= (1 - rules_auc) / 3
    reported_auc = dict(collect_rows(training.quality.select("scorer", "auc")))
    assert reported_auc == pytest.approx({"model": model_auc, "rule_score": rules_auc})


def test_holdout_labels_do_not_leak_into_training(
    spark, sample_dir, training, tmp_path
):
    records_df, reviews_df = read_tables(
        spark, sample_dir, "name_records", "name_reviews"
    )
    test_ids = [
        row.record_id for row in training.labelled.filter("split = 'test'").collect()
    ]
    should_flip = F.col("record_id").isin(test_ids) & (F.col("verdict") == "invalid")
    flipped_df = reviews_df.withColumn(
        "verdict", F.when(should_flip, "valid").otherwise(F.col("verdict"))
    )
    retrained = train_name_classifier(records_df, flipped_df, str(tmp_path)).classifier
    names_df = records_df.select("name").distinct()
    before, after = (
        dict(collect_rows(model.predict(names_df)))
        for model in (training.classifier, retrained)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_training_runs_until_loss_converges(training):
    *_, previous_loss, final_loss = losses = (
        training.classifier.model.summary.objectiveHistory
    )
    assert len(losses) > 26 and previous_loss - final_loss < 1e-6 * final_loss


def test_tuning_selects_predictive_token_groups(spark):
    train_df = create_names_df(spark, ["Ida Velt", "Not Gven"] * 50)
    train_df = train_df.withColumn("is_invalid", F.col("name") != "Ida Velt")
    rule_params = Hyperparameters(groups=("rules",))
    word_params = Hyperparameters(groups=("words",))
    assert (
        tune_hyperparameters(
            train_df, [rule_params, word_params, Hyperparameters(1000, ("words",))]
        )
        == word_params
    )


def test_split_by_arrival_breaks_ties_by_record_id(spark):
    rows = [
        (i, "Ida", 1, 1, None, timestamp_at(days=9 if i == 0 else i > 2))
        for i in range(17)
    ]
    split_df = split_by_arrival(create_df(spark, "name_records", rows))
    assert sorted(
        row.record_id for row in split_df.filter("split = 'test'").collect()
    ) == [0, 15, 16]


def test_classifier_save_and_load_preserves_predictions(spark, training, tmp_path):
    training.classifier.save(spark, str(tmp_path))
    names_df = create_names_df(spark, ["Ida Velt", "Unknown", None]).select("name")
    loaded = NameClassifier.load(spark, str(tmp_path))
    assert_same_rows(loaded.predict(names_df), training.classifier.predict(names_df))


def test_classifier_trained_on_single_class_predicts_base_rate(spark):
    names_df = create_names_df(spark, ["Ida", None])
    classifier = NameClassifier.train(names_df.withColumn("is_invalid", F.lit(True)))
    assert {
        row.invalid_probability for row in classifier.predict(names_df).collect()
    } == {0.75}


def assert_locally_optimal(points, weights, assignments, distances):
    clusters = sorted(set(assignments))
    assert len(clusters) == min(8, len(points))
    centroids = [
        np.average(points[assignments == c], 0, weights[assignments == c])
        for c in clusters
    ]
    centroid_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    assigned_distances = centroid_distances[
        np.arange(len(points)), np.searchsorted(clusters, assignments)
    ]
    assert distances == pytest.approx(assigned_distances)
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-9)
    baseline_distances = ((points[:, None] - points[:8]) ** 2).sum(axis=2).min(axis=1)
    assert weights @ distances <= weights @ baseline_distances + 1e-9


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_flag_pattern_clusters_cover_all_flagged_rows(spark, request, data):
    data_dir = request.getfixturevalue(data)
    metrics = sorted(METRIC_FEATURES)
    expected = Counter()
    for record in read_rows(data_dir, "name_records"):
        if naive.score(record["name"]):
            features = naive.features(record["name"])
            expected[
                "+".join(
                    metric for metric in metrics if features[METRIC_FEATURES[metric]]
                )
            ] += 1

    rows = collect_rows(learned.flag_pattern_clusters(spark, data_dir))
    rows.sort(key=lambda row: (-row[1], row[0]))
    patterns, counts, assignments, distances = zip(*rows, strict=True)
    assert dict(zip(patterns, counts, strict=True)) == expected
    points = np.array(
        [[m in pattern.split("+") for m in metrics] for pattern in patterns], float
    )
    assert_locally_optimal(
        points, np.array(counts), np.array(assignments), np.array(distances)
    )


def test_each_pattern_gets_own_cluster_when_fewer_than_k(spark):
    features_df = name_features(create_names_df(spark, ["Ida", "\xa0", "a#", "b#"]))
    expected = [("with_special", 2, 0, 0.0), ("", 1, 1, 0.0)]
    assert collect_rows(flag_pattern_clusters(features_df)) == expected


def test_k_means_converges_with_no_empty_clusters():
    rng = np.random.default_rng(2)
    for _ in range(300):
        points = rng.permutation(np.unique(rng.integers(0, 2, (30, 6)), axis=0)).astype(
            float
        )
        weights = np.ceil(rng.pareto(0.5, len(points)))
        assert_locally_optimal(points, weights, *weighted_k_means(points, weights, 8))


@pytest.mark.parametrize(
    ("staff_name", "proposal"),
    [
        ("Idaa Velt{}", ("Orenn Osk", "debris_removed")),
        ("Ida Velt{}", ("Oren Osk", "registered_name")),
    ],
)
def test_repair_method_is_learned_from_staff_corrections(spark, staff_name, proposal):
    # Synthetic names with a stray symbol, spelt slightly differently in the people table.
    id_suffix_pairs = list(enumerate("abcdefghijklmnopqrst"))
    records = [
        (i, f"Idaa Ve#lt{suffix}", i, 1, None, timestamp_at())
        for i, suffix in id_suffix_pairs
    ]
    records += [
        (97, "Ida Velt", 97, 1, None, timestamp_at()),
        (98, None, None, 1, None, timestamp_at()),
    ]
    records += [(99, "Orenn O#sk", 99, 1, None, timestamp_at())] * 2
    people = [(i, "Ida", None, f"Velt{suffix}", 40, 1) for i, suffix in id_suffix_pairs]
    people += [(99, "Oren", None, "Osk", 40, 1)]
    corrections = [
        (i, i, "set", staff_name.format(suffix), timestamp_at(), timestamp_at())
        for i, suffix in id_suffix_pairs
    ]
    proposals_df = repairs.learned_name_repairs(
        create_df(spark, "name_records", records),
        create_df(spark, "name_corrections", corrections),
        create_df(spark, "people", people),
    )
    expected = [(98, None, None), (99, *proposal)]
    assert_same_rows(
        proposals_df.select("record_id", "proposed_name", "method"), expected
    )


def test_each_uncorrected_anomaly_gets_one_valid_or_null_proposal(spark, awkward_dir):
    records = read_rows(awkward_dir, "name_records")
    anomalous_ids = {
        row["record_id"] for row in records if naive.score(row["name"]) >= 4
    }
    corrections = read_rows(awkward_dir, "name_corrections")
    corrected_ids = {
        row["record_id"]
        for row in corrections
        if row["change_kind"] in ("set", "erase")
    }
    proposals = learned.learned_name_repairs(spark, awkward_dir).collect()
    assert sorted(row.record_id for row in proposals) == sorted(
        anomalous_ids - corrected_ids
    )
    for row in proposals:
        if row.proposed_name is None:
            assert (row.proposed_score, row.method, row.confidence) == (
                None,
                None,
                None,
            )
        else:
            assert row.proposed_score == naive.score(row.proposed_name) < 4
            assert 0 < row.confidence < 1


def test_repairs_outperform_registered_name_baseline_on_holdout(spark, sample_dir):
    accuracy_rows = learned.name_repair_accuracy(spark, sample_dir).collect()
    hits = sum(row.hits for row in accuracy_rows)
    assert hits > sum(row.registered_name_hits for row in accuracy_rows)
    assert hits / sum(row.n for row in accuracy_rows) > 0.6
