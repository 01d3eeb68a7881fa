import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tablelearn.functions.amounts import gate_prediction
from tablelearn.operators.metrics import (
    confusion_report,
    cross_validation_report,
    gini_index,
    regression_errors,
)
from tablelearn.operators.roc import approx_roc_auc, best_threshold, roc_auc, roc_curve
from tests import brute_force
from tests.support import assert_rows, collect_by_key


@pytest.fixture(scope="module")
def scored(table):
    valid_rows = [(1.0, 0.9), (1.0, 0.6), (1.0, 0.4), (0.0, 0.7), (0.0, 0.2)]
    invalid_rows = [
        (None, 0.3),
        (-1.0, 0.3),
        (1.0, None),
        (0.0, math.nan),
        (0.0, math.inf),
    ]
    return table("label double, p double", valid_rows + invalid_rows).selectExpr(
        "*", "round(p) AS prediction"
    )


def test_auc_of_hard_predictions_equals_mean_recall(scored):
    assert_rows(confusion_report(scored), [(5, 2, 1, 1, 1, 3 / 5, 7 / 12)])
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction")
    assert evaluator.evaluate(scored.limit(5)) == pytest.approx(7 / 12)


def test_auc_of_scores_equals_fraction_of_concordant_pairs(scored):
    assert_rows(roc_auc(scored, "label", "p"), [(3, 2, 2 / 3)])


def test_auc_is_null_when_a_class_is_missing(scored):
    assert_rows(roc_auc(scored.where("label = 1"), "label", "p"), [(3, 0, None)])
    assert_rows(approx_roc_auc(scored.where("label = 1"), "label", "p"), [(3, 0, None)])
    assert_rows(confusion_report(scored.where("false")), [(0, 0, 0, 0, 0, None, None)])


def test_signed_zeros_share_one_threshold(table):
    df = table("label int, p double", [(1, 0.0), (0, -0.0), (1, 0.5)])
    assert_rows(
        roc_curve(df, "label", "p"), [(0.5, 1, 0, 0.5, 0.0), (0.0, 2, 1, 1.0, 1.0)]
    )


def test_best_threshold_picks_highest_on_ties(table):
    df = table("label int, p double", [(1, 0.9), (0, 0.8), (1, 0.5), (0, 0.1)])
    assert_rows(best_threshold(df, "label", "p"), [(4, 0.9, 0.75, 0.5)])


@pytest.mark.usefixtures("many_tasks")
def test_auc_and_thresholds_match_brute_force_for_edge_case_distributions(table):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 2_500)
    signal = labels * 0.5 + rng.normal(size=len(labels))
    scores_by_model = {
        "smooth": signal,
        "tied": signal.round(),
        "huddled": 0.5 + signal * 1e-12,
        "one hot score": np.where(rng.random(len(labels)) < 1 / 3, 0.25, signal),
        None: -np.exp(signal * 50),
    }
    rows = [
        (name, *row)
        for name, scores in scores_by_model.items()
        for row in zip(labels.tolist(), scores.tolist(), strict=True)
    ]
    df = table("model string, label int, p double", rows)
    exact, approx, best = (
        collect_by_key(operator(df, "label", "p", ["model"]), "model")
        for operator in (roc_auc, approx_roc_auc, best_threshold)
    )
    for name, scores in scores_by_model.items():
        assert exact[name].auc_score == pytest.approx(
            brute_force.auc(labels, scores), abs=1e-12
        )
        assert approx[name].auc_score == pytest.approx(exact[name].auc_score, abs=0.002)
        accuracies = [
            (((scores >= threshold) == labels).mean(), threshold)
            for threshold in scores
        ]
        assert (best[name].best_accuracy, best[name].threshold) == max(accuracies)


def test_gated_errors_differ_from_severity_model_errors(table):
    df = table(
        "amount double, gate double, size double",
        [(0.0, 0.0, 50.0), (100.0, 1.0, 80.0), (40.0, 0.0, 60.0)],
    )
    errors_df = regression_errors(
        df, "amount", {"size": "size", "gated": gate_prediction("gate", "size")}
    )
    assert_rows(
        errors_df,
        [
            ("size", 3, 140.0, 190.0, 1100.0, 30.0),
            ("gated", 3, 140.0, 80.0, 2000 / 3, 20.0),
        ],
    )


def test_cross_validation_never_selects_incomplete_runs_and_weights_folds_equally(
    table,
):
    correct, incorrect = (1, 1), (1, 0)
    rows = [
        *[
            ("trees", "steady", fold, *outcome)
            for fold in (0, 1)
            for outcome in (correct, correct, incorrect)
        ],
        *[("trees", "lopsided", 0, *correct)] * 9,
        ("trees", "lopsided", 1, *incorrect),
        ("trees", "stopped", 0, *correct),
        ("nets", "stopped", 1, *correct),
        ("nets", "stopped", 2, *correct),
    ]
    df = table("family string, name string, fold int, label int, prediction int", rows)
    assert_rows(
        cross_validation_report(df, "family", "name", "fold", n_folds=2),
        [
            ("trees", "steady", 6, 2, 2 / 3, True),
            ("trees", "lopsided", 10, 2, 0.5, False),
            ("trees", "stopped", 1, 1, 1.0, False),
            ("nets", "stopped", 1, 1, 1.0, False),
        ],
    )


def test_gini_index_matches_hand_computed_values(table):
    df = table("y double, p double", [(0.0, -0.0), (0.0, 5.0), (1.0, 0.0), (3.0, 9.0)])
    # Amounts 1 and 3 get ranks 1.5 and 4; the ideal ranks are 3 and 4.
    expected = [
        ("model", 4, 7 / 16, 7 / 10),
        ("flat", 4, 0.0, 0.0),
        ("reversed", 4, -10 / 16, -1.0),
    ]
    assert_rows(
        gini_index(df, "y", {"model": "p", "flat": "1", "reversed": "-y"}), expected
    )
    assert_rows(
        gini_index(df.selectExpr("2 AS y", "p"), "y", {"model": "p"}),
        [("model", 4, 0.0, None)],
    )
    assert_rows(
        gini_index(df.selectExpr("-y AS y", "p"), "y", {"model": "p"}),
        [("model", 4, None, None)],
    )
