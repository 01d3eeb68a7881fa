"""Tests that hyperparameter search reuses shared work across fits and yields the same models as standalone fits."""

import pytest

from tablelearn.execution import small_broadcasts
from tablelearn.functions.draws import SeededSampler
from tablelearn.models import Boosting, Forest, ModelSpec, TrainingSet
from tests.support import assert_rows

SPEC = ModelSpec(
    "claim", numeric=["noise", "strong"], categorical=["z.z"], key="id", n_tasks=4
)
DRAWS = SeededSampler("id")
BLOCK_SIZE_KEY = "spark.broadcast.blockSize"


def get_broadcast_block_size(spark):
    return spark.sparkContext.getConf().get(BLOCK_SIZE_KEY)


def assert_same_model_when_shared(learner, train, held_out):
    standalone_model, shared_model = (
        learner.fit_on(TrainingSet(train, SPEC, cores)) for cores in (None, 1)
    )
    assert_rows(
        shared_model.transform(held_out),
        standalone_model.transform(held_out).collect(),
        tolerance=0,
    )
    assert (
        shared_model.importances() == standalone_model.importances()
        and shared_model.settings == standalone_model.settings
    )


def test_shared_training_set_gives_same_boosted_trees(train, held_out):
    learner = Boosting(
        max_depth=4,
        max_bins=10,
        n_trees=3,
        feature_subset="sqrt",
        subsample=0.5,
        step_size=0.3,
        seed=7,
    )
    assert_same_model_when_shared(learner, train, held_out)


def test_small_broadcasts_stays_active_until_last_overlapping_context_exits(spark):
    first_context = small_broadcasts(spark)
    first_context.__enter__()
    with pytest.raises(InterruptedError), small_broadcasts(spark):
        first_context.__exit__(None, None, None)
        assert get_broadcast_block_size(spark) == "128k"
        raise InterruptedError
    assert get_broadcast_block_size(spark) is None


def test_preserves_explicit_broadcast_block_size(spark):
    conf = spark.sparkContext._jsc.sc().conf().set(BLOCK_SIZE_KEY, "2m")
    try:
        with small_broadcasts(spark):
            assert get_broadcast_block_size(spark) == "2m"
        assert get_broadcast_block_size(spark) == "2m"
    finally:
        conf.remove(BLOCK_SIZE_KEY)


@pytest.mark.parametrize(
    "learner",
    [
        Forest(8, 10, 5, "sqrt", 0.5, seed=7),
        Forest(4, 20, 3, "all", 0.9, group_rows=True),
        Forest(n_trees=1),
    ],
    ids=["sampled", "grouped", "single"],
)
def test_coalesced_tasks_give_same_forest(learner, train, held_out):
    assert_same_model_when_shared(learner, train, held_out)
