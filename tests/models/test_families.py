"""Tests for tuning multiple classifier families concurrently."""

import time

import pytest

from tablelearn.functions.draws import SeededSampler
from tablelearn.models import Boosting, Forest, ModelSpec
from tablelearn.models.comparison import tune_families, tune_then_refit
from tablelearn.models.learner import Learner
from tablelearn.operators.sampling import Splits

SPEC = ModelSpec("claim", numeric=["noise", "strong"], key="id")
DRAWS = SeededSampler("id")
BASE_LEARNERS = {
    "forest": Forest(n_trees=2, subsample=0.8),
    "boosting": Boosting(n_trees=2, subsample=0.8),
}


def test_families_share_concurrency_limit_and_match_standalone_scores(
    train, held_out, folder, monkeypatch
):
    active_fits = []
    concurrency_samples = []
    original_fit_on = Learner.fit_on

    def fit_and_track_concurrency(learner, data):
        active_fits.append(learner)
        concurrency_samples.append(len(active_fits))
        time.sleep(0.1)
        model = original_fit_on(learner, data)
        active_fits.pop()
        return model

    splits = Splits(train, held_out)
    grids = dict.fromkeys(BASE_LEARNERS, {"max_depth": [2]})
    with monkeypatch.context() as patch:
        patch.setattr(Learner, "fit_on", fit_and_track_concurrency)
        concurrent_results = tune_families(
            folder, splits, SPEC, BASE_LEARNERS, grids, DRAWS, fits_at_once=2
        )
    assert (len(concurrency_samples), max(concurrency_samples)) == (8, 2)
    for family, base_learner in BASE_LEARNERS.items():
        standalone_result = tune_then_refit(
            folder / family, splits, SPEC, base_learner, grids[family], DRAWS
        )
        assert concurrent_results[family].rows() == standalone_result.rows()


def test_failed_search_cancels_pending_fits_of_other_families(train, held_out, folder):
    grids = {"forest": {"seed": range(20)}, "boosting": {"solver": ["gd"]}}
    with pytest.raises(ValueError, match="has no parameters"):
        tune_families(
            folder,
            Splits(train, held_out),
            SPEC,
            BASE_LEARNERS,
            grids,
            DRAWS,
            fits_at_once=1,
        )
    assert folder.read_json("forest_search.json") is None
