import hashlib
import math

import pytest

from tablelearn.functions.amounts import (
    gate_prediction,
    nonzero_label,
    correct_for_undersampling,
)
from tablelearn.functions.cells import first_unusable_column, is_missing, is_usable
from tablelearn.functions.draws import PortableSampler, SeededSampler
from tablelearn.functions.sql import literal, quoted
from tests.support import assert_binomial, values

NAN, INF = math.nan, math.inf


def evaluate(df, expr):
    return values(df.selectExpr(f"{expr} AS result"), "result")


def test_literals_round_trip(spark):
    constants = [
        "",
        "it's",
        "\\n",
        "${spark.master}",
        "a\nb",
        "é",
        "\U0001f697",
        -0.1,
        5e-324,
        -INF,
        -3,
        True,
        None,
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )


def test_quoted_escapes_special_characters_in_column_names(spark):
    name = "a.b-`c`"
    assert evaluate(spark.range(1).toDF(name), quoted(name)) == [0]


def test_is_missing_matches_only_null_and_exact_sentinel(table):
    df = table("z string", ["?", None, "a?", " ?", "", "？"])
    assert evaluate(df, is_missing(df.schema["z"])) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_nan_and_infinity_are_unusable_but_not_missing(table):
    df = table("x double", [None, NAN, INF, -INF, 1.7e308])
    assert evaluate(df, is_missing(df.schema["x"])) == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate(df, is_usable(df.schema["x"])) == [False, False, False, False, True]


def test_first_unusable_column_returns_column_name(table):
    df = table("z string, x double", [("a", 1.0), ("a", NAN), ("?", None)])
    assert evaluate(df, first_unusable_column(df.schema, ["z", "x"])) == [
        None,
        "x",
        "z",
    ]


def test_nonzero_label_is_null_for_null_or_nan_amount(table):
    df = table("amount double", [0.0, -0.0, 5.0, -1.0, INF, None, NAN])
    assert evaluate(df, nonzero_label("amount")) == [0, 0, 1, 1, 1, None, None]


def test_gate_prediction_zeroes_value_only_when_gate_is_zero(table):
    df = table(
        "gate double, value double",
        [(0.0, NAN), (0.0, None), (1.0, 80.0), (None, 7.0), (NAN, 8.0)],
    )
    assert evaluate(df, gate_prediction("gate", "value")) == [0, 0, 80, 7, 8]


@pytest.mark.parametrize("share", [0, 0.011, 1 / 3, 0.7, 1])
def test_portable_sampler_matches_md5_reference(spark, share):
    keys = range(-500, 500)
    expected = [
        int(hashlib.md5(f"split:{key}".encode()).hexdigest()[:8], 16) / 2**32 < share
        for key in keys
    ]
    assert (
        evaluate(
            spark.range(keys.start, keys.stop),
            PortableSampler("id").below("split", share),
        )
        == expected
    )


def test_sampling_threshold_is_exclusive(spark):
    scaled_hash = int(hashlib.md5(b"split:7").hexdigest()[:8], 16) / 2**32
    exprs = [
        PortableSampler("id").below("split", cutoff)
        for cutoff in (scaled_hash, math.nextafter(scaled_hash, 1))
    ]
    assert list(spark.range(7, 8).selectExpr(*exprs).first()) == [False, True]


def test_different_salts_and_seeds_produce_independent_samples(spark):
    base_filter = SeededSampler("id").below("split", 0.5)
    for other_filter in (
        SeededSampler("id").below("sample", 0.2),
        SeededSampler("id", seed=1).below("split", 0.2),
    ):
        assert_binomial(
            spark.range(100_000).where(base_filter).where(other_filter).count(),
            100_000,
            0.1,
        )


def test_sampler_rejects_fraction_outside_unit_interval():
    with pytest.raises(ValueError, match="between 0 and 1"):
        SeededSampler("id").below("sample", 70)


def test_probability_is_corrected_for_undersampling(table):
    # Sampling 10% of the negative class inflates the claim probability from 1/11 to 1/2, and from 9/19 to 9/10.
    predictions_df = table("p double", [0.0, 0.5, 0.9, 1.0])
    corrected_df = predictions_df.selectExpr(
        f"{correct_for_undersampling('p', 0.1)} AS q"
    )
    assert values(corrected_df, "q") == pytest.approx([0, 1 / 11, 9 / 19, 1])
