"""Check that approximation and sampling jobs stay within their stated error bounds."""

import numpy as np
import pytest

from tablelearn.plans.claims import prepare, profile
from tablelearn.plans.claims.duckdb_sql import CLEAN_RECORDS
from tablelearn.plans.scores.classifiers import approx_classifier_auc
from tablelearn.plans.scores.duckdb_sql import ROC_AREAS
from tests import datasets
from tests.support import assert_binomial, collect_by_key, run_sql, values


@pytest.fixture(params=["data_dir", "hostile_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_uniformly_sampled(keys, sampled_keys, fraction):
    """Assert that about ``fraction`` of the keys were sampled, both overall and within each quartile."""
    is_sampled = np.isin(np.sort(keys), sampled_keys)
    for mask in (is_sampled, *np.array_split(is_sampled, 4)):
        assert_binomial(mask.sum(), len(mask), fraction)


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    claims = datasets.read(tables, "vehicle_claims").to_pandas()
    estimates = collect_by_key(
        profile.approx_level_counts(spark, tables), "column_name"
    )
    assert list(estimates) == list(claims.columns)
    for name, row in estimates.items():
        non_missing = claims[name][claims[name] != "?"].dropna()
        assert (row.n_values, row.n_levels) == (
            len(non_missing),
            pytest.approx(non_missing.nunique(), rel=0.05),
        )


def test_approx_auc_is_within_error_bound(spark, tables):
    exact = [row.values() for row in run_sql(ROC_AREAS, tables).to_pylist()]
    estimates = collect_by_key(approx_classifier_auc(spark, tables), "model_name")
    assert estimates == {
        name: (name, n_pos, n_neg, pytest.approx(auc, abs=0.002))
        for name, n_pos, n_neg, auc in exact
    }


def test_stratified_sample_keeps_every_claim(spark, tables):
    claims = (
        datasets.read(tables, "vehicle_claims")
        .to_pandas()
        .dropna(subset="claim_amount")
    )
    sample = prepare.claims_stratified_sample(spark, tables).toPandas()
    assert (
        sample.row_id.is_unique and (sample.claim == (sample.claim_amount != 0)).all()
    )
    assert set(sample.row_id[sample.claim == 1]) == set(
        claims.row_id[claims.claim_amount != 0]
    )
    assert_uniformly_sampled(
        claims.row_id[claims.claim_amount == 0], sample.row_id, 0.011
    )


def test_rebalancing_targets_60_40_class_ratio(spark, tables):
    clean = run_sql(CLEAN_RECORDS, tables).to_pandas()
    rate = 1.5 * (clean.claim == 1).sum() / (clean.claim == 0).sum()
    rebalanced = prepare.claims_rebalance_to_mix(spark, tables).toPandas()
    assert list(rebalanced.keep_rate) == pytest.approx(
        [1 if claim else rate for claim in rebalanced.claim]
    )
    assert set(rebalanced.row_id[rebalanced.claim == 1]) == set(
        clean.row_id[clean.claim == 1]
    )
    assert_uniformly_sampled(clean.row_id[clean.claim == 0], rebalanced.row_id, rate)


def test_households_do_not_leak_across_splits(spark, tables):
    split = prepare.claims_split_by_household(spark, tables).toPandas()
    assert sorted(split.row_id) == sorted(
        datasets.read(tables, "vehicle_claims")["row_id"].to_pylist()
    )
    household_splits = split.groupby("household_id").split
    assert (household_splits.nunique() == 1).all()
    assert_uniformly_sampled(
        list(household_splits.groups), split.household_id[split.split == "train"], 0.7
    )
