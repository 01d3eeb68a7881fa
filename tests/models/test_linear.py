import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tablelearn.models import (
    Gamma,
    LinearModel,
    ModelSpec,
    Ridge,
    TrainingError,
    linear,
)
from tests import brute_force
from tests.support import values

SPEC = ModelSpec(
    "amount", numeric=["noise", "strong", "flat"], categorical=["z.z", "only"]
)


def expected_coefficients(solve, pdf, penalty):
    coefficients = solve(
        brute_force.design_matrix(pdf, SPEC.numeric, SPEC.categorical),
        pdf.amount,
        penalty,
    )
    return pytest.approx(coefficients.to_dict(), rel=1e-6, abs=1e-8)


@pytest.mark.parametrize("penalty, shift", [(0.01, 0), (100, 1e7)])
def test_ridge_matches_closed_form_solution(train, penalty, shift):
    df = train.withColumn("noise", col("noise") + shift)
    assert Ridge(penalty).fit(df, SPEC).terms() == expected_coefficients(
        brute_force.ridge, df.toPandas(), penalty
    )


def test_constant_label_gives_intercept_only_model(train):
    terms = Ridge().fit(train.withColumn("amount", lit(0.3)), SPEC).terms()
    assert terms.pop("intercept") == pytest.approx(0.3)
    assert set(terms.values()) == {0}


@pytest.mark.parametrize(
    "amount",
    [
        "if(id % 100 = 0, -5, amount)",
        "if(id = 1, 1e9, amount)",
        "if(id = 1, 1e15, amount)",
        "if(id % 50 = 0, 1e-9, amount)",
        "if(id < 3, id + 1, 0)",
    ],
    ids=[
        "negative amounts",
        "one huge amount",
        "one absurd amount",
        "tiny amounts",
        "fewer rows than inputs",
    ],
)
def test_gamma_matches_reference_fit_on_positive_amounts(train, amount):
    df = train.withColumn("amount", expr(amount).cast("double"))
    pdf = df.toPandas()
    model = Gamma(penalty=0.01).fit(df, SPEC)
    assert model.terms() == expected_coefficients(
        brute_force.gamma, pdf[pdf.amount > 0], 0.01
    )
    assert model.n_negative_left_out == (pdf.amount < 0).sum()


def test_gamma_requires_positive_amount_and_logs_negative_count(train, caplog):
    with pytest.raises(TrainingError, match="No training amount is positive"):
        Gamma().fit(train.withColumn("amount", expr("-double(id < 4)")), SPEC)
    assert "Negative amounts left out of the Gamma fit: 4" in caplog.text


def test_unseen_level_has_no_effect_and_log_link_prediction_stays_positive(
    table, folder
):
    model = LinearModel(1.0, {"x": 2.0}, {"z": {"a": 0.5}}, link="log")
    model.save(folder)
    scored_df = LinearModel.load(folder).transform(
        table("x double, z string", [(1.0, "a"), (1.0, "new"), (-1e6, "a")])
    )
    known, unseen, extreme = values(scored_df, "prediction")
    assert (known, unseen) == pytest.approx((math.exp(3.5), math.exp(3)))
    assert extreme > 0


@pytest.mark.parametrize(
    "learner, solve",
    [(Ridge(), brute_force.ridge), (Gamma(), brute_force.gamma)],
    ids=str,
)
def test_high_dimensional_solvers_match_reference_fit(
    train, monkeypatch, learner, solve
):
    monkeypatch.setattr(linear, "MAX_NORMAL_INPUTS", 0)
    monkeypatch.setattr(linear, "DENSE_INPUTS", 6)
    df = train.where("amount > 0").withColumn(
        "only", expr("if(id % 3 = 0, NULL, only)")
    )
    spec = ModelSpec(SPEC.label, SPEC.numeric, SPEC.categorical, optional=["only"])
    expected = solve(
        brute_force.design_matrix(df.toPandas(), SPEC.numeric, SPEC.categorical),
        df.toPandas().amount,
        0.01,
    )
    assert learner.fit(df, spec).terms() == pytest.approx(
        expected.to_dict(), rel=1e-5, abs=1e-6
    )


def test_high_cardinality_fit_has_zero_gradient_for_every_level(spark):
    df = spark.range(12_000).selectExpr(
        "string(id % 5000) AS z", "sin(id) AS x", "exp(sin(id) + cos(id * id)) AS y"
    )
    for learner in (Ridge(), Gamma()):
        model = learner.fit(df, ModelSpec("y", ["x"], ["z"]))
        scored_pdf = model.transform(df).toPandas()
        weights = scored_pdf.groupby("z").z.first().map(model.levels["z"])
        frequencies = scored_pdf.groupby("z").size() / len(scored_pdf)
        if isinstance(learner, Ridge):
            gradients = scored_pdf.prediction - scored_pdf.y
            penalties = (
                0.01 / scored_pdf.y.std(ddof=0) * frequencies * (1 - frequencies)
            )
        else:
            gradients = 1 - scored_pdf.y / scored_pdf.prediction
            penalties = 0.01
        assert len(weights) == 5_000 and abs(gradients.mean()) < 1e-7
        assert (
            np.abs(
                gradients.groupby(scored_pdf.z).sum() / len(scored_pdf)
                + penalties * weights
            ).max()
            < 1e-9
        )


def test_gamma_raises_on_non_convergence(train):
    with pytest.raises(TrainingError, match="did not converge"):
        Gamma(max_iterations=1).fit(train, SPEC)
