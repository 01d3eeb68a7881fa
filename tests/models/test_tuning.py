from dataclasses import replace

import pytest

from tablelearn.functions.draws import SeededSampler
from tablelearn.models import Boosting, Forest, Gamma, ModelSpec, Network, Ridge
from tablelearn.operators.sampling import assign_folds
from tablelearn.plans.claims.presets import GATE, GATE_GRID, LINEAR, SEVERITY
from tablelearn.plans.signal.presets import GRIDS, LEARNERS

SPEC = ModelSpec("claim", numeric=["noise", "strong"], categorical=["z.z"], key="id")
DRAWS = SeededSampler("id")


def test_preset_models_and_grids_have_expected_hyperparameters():
    assert (LINEAR, SEVERITY, GATE) == (
        Ridge(0.01),
        Gamma(0.01, 100),
        Boosting(5, None, 20, "all", 1.0, step_size=0.1),
    )
    assert LEARNERS == {
        "forest": Forest(10, 20, 100, "all", 0.9, group_rows=True),
        "boosting": Boosting(5, 32, 30, "all", 0.9, step_size=0.1),
        "network": Network((20, 10), "l-bfgs", max_iterations=100),
    }
    depths = (1, 5, 10)
    bins = (10, 20, 32)
    feature_subsets = ("all", "sqrt", "log2")
    subsample_rates = (0.1, 0.5, 0.9)
    layers = (20, 10), (50, 20, 10), (50, 20), (80, 40, 20)
    assert list(GRIDS["forest"].values()) == [
        depths,
        bins,
        (20, 50, 100),
        feature_subsets,
        subsample_rates,
    ]
    assert list(GRIDS["boosting"].values()) == [
        depths,
        bins,
        (10, 20, 30),
        subsample_rates,
    ]
    assert list(GRIDS["network"].values()) == [
        layers,
        ("l-bfgs", "gd"),
        (0.03, 0.05, 0.1),
    ]
    assert list(GATE_GRID.values()) == [
        depths,
        (10, 20, 30),
        feature_subsets,
        (0.4, 0.7, 1.0),
    ]
