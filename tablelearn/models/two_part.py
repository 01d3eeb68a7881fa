"""Two-part (hurdle) model for zero-inflated amounts: a zero/nonzero classifier and a regression on the amount."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tablelearn.execution import run_in_parallel
from tablelearn.functions.amounts import gate_prediction, nonzero_label
from tablelearn.functions.sql import quoted
from tablelearn.models.classifiers import Boosting, Classifier
from tablelearn.models.learner import Learner, Model
from tablelearn.models.linear import Gamma, LinearModel
from tablelearn.models.training_set import TrainingSet
from tablelearn.sources.folders import StorageFolder

_MANIFEST_FILE = "two_part.json"


@dataclass(frozen=True)
class TwoPartModel(Model):
    """Adds the classifier's ``probability`` and class (``gate``), the regression's ``size``, and ``prediction``.

    The prediction is exactly 0 where ``gate`` is 0, and ``size`` otherwise. Both submodels score the same
    row in one projection, so no join is needed.
    """

    outputs = ("probability", "gate", "size", "prediction")

    gate: Classifier
    size: LinearModel

    @property
    def inputs(self) -> list[str]:
        return list(dict.fromkeys([*self.gate.inputs, *self.size.inputs]))

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            self.gate.transform(df)
            .withColumn("gate", col("prediction"))
            .withColumn("size", expr(self.size.prediction()))
            .withColumn("prediction", expr(gate_prediction("gate", "size")))
        )

    def save(self, folder: StorageFolder) -> None:
        # Invalidate the manifest first, so a partial overwrite cannot load as a mix of old and new submodels.
        folder.write_json(_MANIFEST_FILE, None)
        self.gate.save(folder / "gate")
        self.size.save(folder / "size")
        folder.write_json(_MANIFEST_FILE, {"inputs": self.inputs})

    @classmethod
    def load(cls, folder: StorageFolder) -> TwoPartModel:
        if folder.read_json(_MANIFEST_FILE) is None:
            raise FileNotFoundError(
                f"No complete two-part model is stored in {folder.path}"
            )
        return cls(Classifier.load(folder / "gate"), LinearModel.load(folder / "size"))


@dataclass(frozen=True)
class TwoPart(Learner[TwoPartModel]):
    """Fits a zero/nonzero classifier (``gate``) and a regression on the amount (``size``) in parallel."""

    outputs = TwoPartModel.outputs

    gate: Learner[Classifier] = Boosting()
    size: Gamma = Gamma()

    def _fit(self, data: TrainingSet) -> TwoPartModel:
        label_col = data.spec.label
        binary_label_df = data.rows.withColumn(
            label_col, expr(nonzero_label(quoted(label_col)))
        )
        fit_fns = [
            lambda: self.gate.fit(binary_label_df, data.spec),
            lambda: self.size.fit_on(data),
        ]
        return TwoPartModel(
            *run_in_parallel(data.rows.sparkSession, lambda fit: fit(), fit_fns)
        )
