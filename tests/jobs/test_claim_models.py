"""Check linear claim models against brute-force fits and evaluate the gate classifier on held-out records."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tablelearn.plans.claims import costs, portfolio
from tablelearn.plans.claims.duckdb_sql import (
    CATEGORICAL_FEATURES,
    LATEST_VERSIONS,
    NUMERIC_FEATURES,
    MERGED_RECORDS,
    draw,
    preparation_ctes,
)
from tablelearn.streaming.claims import stream_score_claims
from tests import brute_force, datasets
from tests.support import run_concurrently, run_sql

JOBS = [
    portfolio.claims_backtest,
    portfolio.claims_expected_costs,
    costs.claims_score_feed,
    stream_score_claims,
    costs.claims_compare_cost_models,
    costs.claims_household_costs,
    costs.claims_two_part_scores,
    costs.claims_gate_scores,
    costs.claims_gate_accuracy,
    costs.claims_gate_importance,
    costs.claims_tune_ridge,
    costs.claims_ridge_coefficients,
    costs.claims_ridge_scores,
    costs.claims_gamma_relativities,
    costs.claims_gamma_scores,
]


def design(rows):
    return brute_force.design_matrix(rows, NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def approx_series(series):
    return pytest.approx(series.to_dict(), rel=1e-6, abs=1e-6)


@pytest.fixture(scope="module")
def result(spark, data_dir):
    return run_concurrently(spark, data_dir, JOBS)


@pytest.fixture(scope="module")
def clean(data_dir):
    sql = f"WITH {preparation_ctes('vehicle_claims')} SELECT *, floor(3 * {draw('fold')}) AS fold FROM clean"
    return run_sql(sql, data_dir).to_pandas().set_index("row_id")


@pytest.fixture(scope="module")
def ridge(clean):
    train = clean[clean.is_training]
    return brute_force.ridge(design(train), train.claim_amount, 0.01)


@pytest.fixture(scope="module")
def gamma(clean):
    train = clean[clean.is_training & (clean.claim_amount > 0)]
    return brute_force.gamma(design(train), train.claim_amount, 0.01)


@pytest.fixture(scope="module")
def predicted(clean, ridge, gamma):
    features = design(clean)
    linear, log_severity = (
        brute_force.linear_predictor(model, features) for model in (ridge, gamma)
    )
    return clean.assign(zero=0.0, linear=linear, gamma=np.exp(log_severity))


@pytest.fixture(scope="module")
def held_out(predicted):
    return predicted[predicted.is_kept & (predicted.split == "test")]


def test_ridge_coefficients_and_scores(result, ridge, held_out):
    assert result(costs.claims_ridge_coefficients).set_index(
        "term"
    ).coefficient.to_dict() == approx_series(ridge)
    assert result(costs.claims_ridge_scores).set_index(
        "row_id"
    ).linear_pred.to_dict() == approx_series(held_out.linear)


def test_gamma_relativities_and_scores(result, gamma, held_out):
    assert result(costs.claims_gamma_relativities).set_index(
        "term"
    ).relativity.to_dict() == approx_series(np.exp(gamma))
    assert result(costs.claims_gamma_scores).set_index(
        "row_id"
    ).size_pred.to_dict() == approx_series(held_out.gamma)


def test_ridge_tuning(result, clean):
    train = clean[clean.is_training]

    def compute_fold_mse(fold, penalty):
        fold_train = train[train.fold != fold]
        fold_val = train[train.fold == fold]
        model = brute_force.ridge(design(fold_train), fold_train.claim_amount, penalty)
        return (
            (
                brute_force.linear_predictor(model, design(fold_val))
                - fold_val.claim_amount
            )
            ** 2
        ).mean()

    report = result(costs.claims_tune_ridge)
    assert list(report.penalty) == [0.01, 1, 10, 100, 1000]
    expected = [
        np.mean([compute_fold_mse(fold, penalty) for fold in range(3)])
        for penalty in report.penalty
    ]
    assert list(report.mean_mse) == pytest.approx(expected)
    assert list(report.is_best) == [mse == min(expected) for mse in expected]


def test_gate_outperforms_always_negative_baseline(result, held_out):
    scores = result(costs.claims_gate_scores).set_index("row_id")
    assert scores.claim.to_dict() == held_out.claim.to_dict()
    assert (
        scores.probability.between(0, 1).all()
        and (scores.claim_pred == (scores.probability > 0.5)).all()
    )
    assert (scores.claim_pred == scores.claim).mean() > max(
        (scores.claim == 0).mean(), 0.58
    )


def test_natural_test_set_adds_only_negatives_to_gate_counts(result, clean):
    report = result(costs.claims_gate_accuracy).set_index("test_set")
    scores = result(costs.claims_gate_scores)
    assert report.n_rows.to_dict() == {
        "natural": (clean.split == "test").sum(),
        "rebalanced": len(scores),
    }
    assert report.accuracy["rebalanced"] == pytest.approx(
        (scores.claim_pred == scores.claim).mean()
    )
    assert set(report.true_pos) == {(scores.claim_pred * scores.claim).sum()}


def test_gate_importance_ranks_every_feature(result):
    ranked = result(costs.claims_gate_importance).sort_values("importance_rank")
    assert sorted(ranked.feature) == sorted(CATEGORICAL_FEATURES + NUMERIC_FEATURES)
    assert list(ranked.importance_rank) == list(range(1, 18))
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.importance.sum() == pytest.approx(1)
    )


def test_two_part_scores_multiply_gate_and_severity_predictions(result, held_out):
    scores = result(costs.claims_two_part_scores).set_index("row_id")
    assert (
        scores.claim_pred.to_dict()
        == result(costs.claims_gate_scores).set_index("row_id").claim_pred.to_dict()
    )
    assert scores.size_pred.to_dict() == approx_series(held_out.gamma)
    assert (scores.claim_amount_pred == scores.claim_pred * scores.size_pred).all()


def test_model_comparison_evaluates_two_part_predictions_on_both_test_sets(
    result, predicted, held_out
):
    report = result(costs.claims_compare_cost_models).set_index(["test_set", "model"])
    two_part = (
        result(costs.claims_two_part_scores).set_index("row_id").claim_amount_pred
    )
    test_sets = {
        "rebalanced": held_out.assign(two_part=two_part),
        "natural": predicted[predicted.split == "test"],
    }
    assert len(report) == 8 and (report.fit_seconds >= 0).all()
    for (test_set, model), row in report.drop(("natural", "two_part")).iterrows():
        errors = test_sets[test_set][model] - test_sets[test_set].claim_amount
        assert (row.n_test, row.mse, row.mae) == pytest.approx(
            (len(errors), (errors**2).mean(), errors.abs().mean())
        )
    assert report.mae["natural", "two_part"] < report.mae["natural", "gamma"]


def test_household_totals(result, predicted):
    totals = result(costs.claims_household_costs).set_index("household_id")
    expected = predicted.assign(one=1).groupby("household_id").sum(numeric_only=True)
    column_map = {
        "n_rows": "one",
        "n_claims": "claim",
        "actual_total": "claim_amount",
        "linear_total": "linear",
    }
    for output_col, source_col in column_map.items():
        assert totals[output_col].to_dict() == approx_series(expected[source_col])
    assert ((totals.two_part_total == 0) == (totals.n_flagged == 0)).all()
    assert (expected.gamma * 1.000001 - totals.two_part_total).min() >= 0
    by_flag = totals.groupby(totals.n_flagged > 0).sum()
    assert (by_flag.n_claims / by_flag.n_rows).is_monotonic_increasing


def test_batch_and_streaming_feed_scores_match(result, data_dir, gamma):
    projection = "* REPLACE (model_year::VARCHAR AS model_year, calendar_year::VARCHAR AS calendar_year)"
    feed = (
        run_sql(f"SELECT DISTINCT {projection} FROM claim_feed", data_dir)
        .to_pandas()
        .set_index("delivery_id")
    )
    scorable = feed[
        np.isfinite(feed[NUMERIC_FEATURES]).all(axis=1)
        & (feed[CATEGORICAL_FEATURES].fillna("?") != "?").all(axis=1)
    ]
    streamed = result(stream_score_claims).set_index(
        "delivery_id", verify_integrity=True
    )
    assert streamed.size_pred.to_dict() == approx_series(
        np.exp(brute_force.linear_predictor(gamma, design(scorable)))
    )
    assert 0.05 < streamed.claim_pred.mean() < 0.45

    latest = run_sql(
        f"WITH {LATEST_VERSIONS} SELECT delivery_id, row_id FROM current", data_dir
    ).to_pandas()
    batch_scores = result(costs.claims_score_feed).set_index(
        "delivery_id", verify_integrity=True
    )
    output_cols = ["claim_pred", "size_pred", "claim_amount_pred"]
    assert (
        batch_scores.row_id.to_dict()
        == latest.set_index("delivery_id").row_id.to_dict()
    )
    assert (batch_scores.is_scored == batch_scores.index.isin(scorable.index)).all()
    assert batch_scores[output_cols].equals(
        streamed[output_cols].reindex(batch_scores.index)
    )


def test_gate_tuning_evaluates_and_reports_best_candidate(spark, data_dir, folder):
    grid = {"max_depth": [0, 2], "n_trees": [2, 4], "feature_subset": ["sqrt", "log2"]}
    report = costs.claims_tune_gate(spark, data_dir, folder.path, grid).toPandas()
    assert list(report.candidate) == list(range(8))
    assert list(report.mean_accuracy) == pytest.approx(
        [np.mean(fold_scores) for fold_scores in report.fold_accuracy]
    )
    [best] = report[report.is_best].itertuples()
    assert best.candidate == report.mean_accuracy.idxmax() and best.max_depth == 2
    assert (report.test_accuracy.notna() == report.is_best).all()
    expected_params = {
        "n_trees": best.n_trees,
        "max_bins": 32,
        "loss": "logistic",
        "impurity": "variance",
    }
    assert (
        expected_params.items()
        <= folder.read_report("boosting_winner")["parameters"].items()
    )


def reference_errors(train, test, categorical_cols=CATEGORICAL_FEATURES):
    """Return the expected (n_train, n_test, MSE, MAE) of brute-force ridge and Gamma fits."""
    features = brute_force.design_matrix(train, NUMERIC_FEATURES, categorical_cols)
    positives = train[train.claim_amount > 0]
    ridge = brute_force.ridge(features, train.claim_amount, 0.01)
    gamma = brute_force.gamma(
        brute_force.design_matrix(positives, NUMERIC_FEATURES, categorical_cols),
        positives.claim_amount,
        0.01,
    )
    linear, log_severity = (
        brute_force.linear_predictor(model, design(test)) for model in (ridge, gamma)
    )
    errors = {
        "linear": linear - test.claim_amount,
        "gamma": np.exp(log_severity) - test.claim_amount,
    }
    return {
        name: pytest.approx((len(train), len(test), (err**2).mean(), err.abs().mean()))
        for name, err in errors.items()
    }


def test_expected_costs_aggregate_all_clean_records_by_year(result, predicted):
    report = result(portfolio.claims_expected_costs).set_index("calendar_year")
    expected = (
        predicted.assign(one=1)
        .groupby(predicted.calendar_year.astype(int))
        .sum(numeric_only=True)
    )
    column_map = {
        "n_rows": "one",
        "n_claims": "claim",
        "actual_total": "claim_amount",
        "size_total": "gamma",
    }
    for output_col, source_col in column_map.items():
        assert report[output_col].to_dict() == approx_series(expected[source_col])
    assert report.expected_total.between(
        0.011 * report.uncorrected_total, report.uncorrected_total
    ).all()
    assert report.actual_to_expected.to_dict() == approx_series(
        report.actual_total / report.expected_total
    )


def test_backtest_trains_on_prior_years(result, clean):
    report = result(portfolio.claims_backtest).set_index(["test_year", "model"])
    years = clean.calendar_year.astype(int)
    assert len(report) == 3 * (years.nunique() - 1)
    assert set(report.gate_auc.dropna().index.get_level_values("model")) == {"two_part"}
    for year in sorted(set(years))[1:]:
        categorical_cols = [
            name for name in CATEGORICAL_FEATURES if name != "calendar_year"
        ]
        train = clean[clean.is_kept & (years < year)]
        test = clean[years == year]
        for name, expected in reference_errors(train, test, categorical_cols).items():
            assert (
                tuple(report.loc[(year, name), ["n_train", "n_test", "mse", "mae"]])
                == expected
            )


def test_backtest_metrics_are_null_without_prior_claims(spark, tiny_dir, tmp_path):
    datasets.append_parquet_file(
        tmp_path,
        "vehicle_claims",
        run_sql("FROM vehicle_claims WHERE claim_amount = 0", tiny_dir),
    )
    report = portfolio.claims_backtest(spark, str(tmp_path)).toPandas()
    assert (
        len(report) == 6
        and report[["mse", "mae", "gate_auc"]].isna().all(axis=None)
        and report.n_test.all()
    )


def test_retraining_evaluates_both_versions_on_merged_test_set_and_selects_best(
    spark, data_dir, clean, folder
):
    report = (
        portfolio.claims_retrain(spark, data_dir, folder.path)
        .toPandas()
        .set_index(["model", "version"])
    )
    merged = run_sql(
        f"WITH {preparation_ctes(f'({MERGED_RECORDS})')} FROM kept", data_dir
    ).to_pandas()
    for version, rows in {"old": clean, "new": merged}.items():
        for name, expected in reference_errors(
            rows[rows.is_training], merged[~merged.is_training]
        ).items():
            assert (
                tuple(report.loc[(name, version), ["n_train", "n_test", "mse", "mae"]])
                == expected
            )

    assert sorted(report[report.is_current].index) == sorted(
        report.groupby("model").mse.idxmin()
    )
    test_df = (folder / "splits").read_table().where("split = 'test'")
    for name in portfolio.MODELS:
        scored = (
            portfolio.load_current_cost_model(folder, name)
            .transform(test_df)
            .toPandas()
        )
        assert ((scored.prediction - scored.claim_amount) ** 2).mean() == pytest.approx(
            report.mse[name].min()
        )


def test_models_meet_quality_thresholds_on_large_tables(spark, large_dir):
    jobs = [
        costs.claims_gate_scores,
        costs.claims_gate_importance,
        portfolio.claims_expected_costs,
    ]
    scores, importance, yearly_costs = map(
        run_concurrently(spark, large_dir, jobs), jobs
    )
    assert len(scores) >= 1_000 and (scores.claim_pred == scores.claim).mean() > 0.72
    assert importance.set_index("feature").importance_rank["var1"] <= 3
    assert (
        (yearly_costs.expected_claims / yearly_costs.n_claims).between(0.6, 1.5).all()
    )
    assert (1 / yearly_costs.actual_to_expected).between(0.6, 1.5).all()


def test_gate_handles_high_cardinality_feature(spark, data_dir, tmp_path, monkeypatch):
    claims = datasets.read(data_dir, "vehicle_claims").to_pandas()
    level = np.arange(len(claims)) % 5_400
    claims = claims.assign(
        cat3=level.astype(str), claim_amount=np.where(level < 200, 0.0, 100.0)
    )
    datasets.append_parquet_file(
        tmp_path, "vehicle_claims", pa.Table.from_pandas(claims)
    )
    monkeypatch.setattr(costs, "GATE", replace(costs.GATE, n_trees=2, max_depth=2))
    scores = costs.claims_gate_scores(spark, str(tmp_path)).toPandas()
    assert (
        scores.probability.between(0, 1).all()
        and (scores.claim_pred == scores.claim).mean() > 0.99
    )
