"""Check that wide codegen stages stay JIT-compilable on Spark sessions created outside the library."""

import pytest

from tablelearn.plans.signal.dataset import load_event_splits

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def plain_session(spark):
    original_limit = spark.conf.get(HUGE_METHOD_LIMIT_KEY)
    spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
    yield spark
    spark.conf.set(HUGE_METHOD_LIMIT_KEY, original_limit)


def test_loading_events_sets_huge_method_limit_to_jit_limit(plain_session, tiny_dir):
    load_event_splits(plain_session, tiny_dir)
    assert plain_session.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"


def test_loading_events_preserves_custom_huge_method_limit(plain_session, tiny_dir):
    plain_session.conf.set(HUGE_METHOD_LIMIT_KEY, "20000")
    load_event_splits(plain_session, tiny_dir)
    assert plain_session.conf.get(HUGE_METHOD_LIMIT_KEY) == "20000"
