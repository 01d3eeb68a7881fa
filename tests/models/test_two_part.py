import pytest
from pyspark.sql.functions import expr

from tablelearn.models import Boosting, ModelSpec, TwoPart, TwoPartModel
from tests.support import assert_rows

SPEC = ModelSpec("amount", numeric=["strong"], categorical=["z.z"], key="id")


@pytest.fixture(scope="module")
def model(train):
    # The empty-string level only has zero amounts, so the severity model never sees it in training.
    df = train.withColumn("amount", expr("if(`z.z` = '', 0, amount)"))
    return TwoPart(gate=Boosting(n_trees=3, max_depth=3)).fit(df, SPEC)


def test_prediction_equals_binary_gate_times_severity(model, held_out):
    assert "" in model.gate.encoder.levels["z.z"] and "" not in model.size.levels["z.z"]
    scored_pdf = model.transform(held_out).toPandas()
    assert (
        len(scored_pdf) == 300
        and set(scored_pdf.gate) == {0, 1}
        and (scored_pdf["size"] > 0).all()
    )
    assert (scored_pdf.prediction == scored_pdf.gate * scored_pdf["size"]).all()
    assert (scored_pdf.prediction - scored_pdf.amount).abs().mean() < (
        scored_pdf["size"] - scored_pdf.amount
    ).abs().mean()


def test_loads_saved_model_without_refitting(model, held_out, folder):
    model.save(folder)
    loaded = TwoPartModel.load_or_fit(
        folder, lambda: pytest.fail("The model was fitted again")
    )
    assert_rows(
        loaded.transform(held_out), model.transform(held_out).collect(), tolerance=0
    )


def test_partially_saved_model_fails_to_load(model, folder):
    model.size.save(folder / "size")
    with pytest.raises(FileNotFoundError):
        TwoPartModel.load(folder)


@pytest.mark.parametrize("name", ["probability", "Prediction", "gate", "size"])
def test_rejects_feature_that_conflicts_with_output_column(train, name):
    with pytest.raises(ValueError, match=f"own columns named \\['{name}'\\]"):
        TwoPart().fit(
            train.withColumnRenamed("strong", name), ModelSpec("amount", numeric=[name])
        )
