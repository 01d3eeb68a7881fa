"""Binary classifiers: random forests, gradient-boosted trees and feed-forward networks."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Literal, Self

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from tablelearn.execution import checkpoint_to_shared_dir
from tablelearn.functions.draws import SEED
from tablelearn.functions.sql import array, column, literal, quoted
from tablelearn.models.ensembles import (
    BoostingEstimator,
    Ensemble,
    ForestEstimator,
    SharedExamples,
    truncate_ensemble,
)
from tablelearn.models.histograms import Binning
from tablelearn.models.learner import Learner, Model
from tablelearn.models.training_set import (
    FEATURES_COL,
    LABEL_COL,
    ModelSpec,
    TrainingError,
    TrainingSet,
    num_tasks_for_concurrent_fit,
)
from tablelearn.operators.encoding import Encoder
from tablelearn.operators.roc import DEFAULT_THRESHOLD
from tablelearn.sources.folders import StorageFolder

log = logging.getLogger("tablelearn")

DEFAULT_BINS = 32

# Below these row counts, task startup overhead exceeds the time spent processing the partition.
_MIN_ROWS_PER_TASK_BY_FAMILY = {"forest": 1_000, "boosting": 10_000, "network": 10_000}

# A forest can cache a node ID per row and tree, which nearly triples the data a task reads in each pass.
MAX_NODE_IDS_PER_TASK = 35_000_000

_PROBABILITIES_COL = "_probabilities"

# Each output column costs a call per row, so disable unused ones by giving them an empty name.
_COLUMN_PARAMS = {
    "featuresCol": FEATURES_COL,
    "labelCol": LABEL_COL,
    "probabilityCol": _PROBABILITIES_COL,
    "rawPredictionCol": "",
    "predictionCol": "",
}

# Declaring the number of classes saves MLlib a pass over the data to infer it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Maps MLlib param names to this library's names. Unlisted params are just converted to snake case.
_PARAM_NAME_MAP = {
    "numTrees": "n_trees",
    "featureSubsetStrategy": "feature_subset",
    "subsamplingRate": "subsample",
    "minInstancesPerNode": "min_leaf_rows",
    "minInfoGain": "min_gain",
    "lossType": "loss",
    "tol": "stop_tolerance",
}

_MLLIB_MODELS = {
    "forest": RandomForestClassificationModel,
    "boosting": GBTClassificationModel,
    "network": MultilayerPerceptronClassificationModel,
}


@dataclass(frozen=True)
class Classifier(Model):
    """A fitted classifier that adds the ``probability`` of class 1 and a ``prediction`` (1 if it exceeds 0.5).

    ``settings`` holds all MLlib params used for the fit, including defaults.
    """

    outputs = ("probability", "prediction")

    family: str
    encoder: Encoder
    mllib_model: Ensemble | MultilayerPerceptronClassificationModel
    settings: Mapping[str, Any]

    @property
    def inputs(self) -> list[str]:
        return self.encoder.names

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            self.mllib_model.transform(_with_features(df, self.family, self.encoder))
            .withColumn("probability", vector_to_array(col(_PROBABILITIES_COL))[1])
            .withColumn(
                "prediction", (col("probability") > DEFAULT_THRESHOLD).cast("double")
            )
            .drop(FEATURES_COL, _PROBABILITIES_COL)
        )

    def importances(self) -> dict[str, float]:
        """Return normalized impurity-based feature importances in descending order, breaking ties by name.

        The result is empty for a network.
        """
        if self.family == "network":
            return {}
        importances = zip(
            self.inputs,
            self.mllib_model.featureImportances.toArray().tolist(),
            strict=True,
        )
        return dict(sorted(importances, key=lambda item: (-item[1], item[0])))

    def staged_predictions(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and boosting stage, with the ``prediction`` of the first ``n_trees`` trees.

        Each tree is evaluated only once per input row.
        """
        if self.family != "boosting":
            raise ValueError(
                f"Only boosted trees predict in stages, not a {self.family}"
            )
        scored_df = _with_features(df, self.family, self.encoder).withColumn(
            "_margin_0", lit(0.0)
        )
        weights = self.mllib_model.treeWeights
        for n, (tree, weight) in enumerate(
            zip(self.mllib_model.trees, weights, strict=True), start=1
        ):
            scored_df = (
                tree.setFeaturesCol(FEATURES_COL)
                .setPredictionCol(f"_step_{n}")
                .transform(scored_df)
            )
            scored_df = scored_df.withColumn(
                f"_margin_{n}", expr(f"_margin_{n - 1} + {literal(weight)} * _step_{n}")
            )
        margins = array((f"_margin_{n}" for n in range(1, len(weights) + 1)), "double")
        stages = f"transform({margins}, (margin, i) -> (i + 1 AS n_trees, double(margin > 0) AS prediction))"
        return scored_df.selectExpr(*map(quoted, df.columns), f"inline({stages})")

    def save(self, folder: StorageFolder) -> None:
        self.mllib_model.write().overwrite().save((folder / "mllib").path)
        metadata = {
            "family": self.family,
            "encoder": asdict(self.encoder),
            "settings": self.settings,
        }
        folder.write_json("classifier.json", metadata)

    @classmethod
    def load(cls, folder: StorageFolder) -> Classifier:
        metadata = folder.read_json("classifier.json")
        if metadata is None:
            raise FileNotFoundError(
                f"No complete classifier is stored in {folder.path}"
            )
        mllib_model = _MLLIB_MODELS[metadata["family"]].load((folder / "mllib").path)
        return cls(
            metadata["family"],
            Encoder(**metadata["encoder"]),
            mllib_model,
            metadata.get("settings", {}),
        )


@dataclass(frozen=True)
class _TreeEnsembleLearner(Learner[Classifier]):
    """Base learner for tree ensembles, which treat categorical features as unordered.

    At a categorical split, an unseen level goes to the child with more levels.
    ``max_bins`` is the maximum number of bins per feature. It defaults to 32, or more if a categorical
    feature requires it. ``feature_subset`` sets how many features each split considers (``all``, ``sqrt``
    or ``log2``), and ``subsample`` is the fraction of rows sampled per tree.
    """

    outputs = Classifier.outputs

    max_depth: int = 5
    max_bins: int | None = None
    n_trees: int = 20
    feature_subset: str = "all"
    subsample: float = 1.0
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.feature_subset not in ("all", "sqrt", "log2"):
            raise ValueError(
                f"feature_subset must be 'all', 'sqrt' or 'log2', not {self.feature_subset!r}"
            )
        if self.n_trees < 1 or self.max_depth < 0 or not 0 < self.subsample <= 1:
            raise ValueError(f"Parameters out of range: {self}")

    def check(self, spec: ModelSpec) -> None:
        super().check(spec)
        if spec.optional:
            raise ValueError(
                f"Trees need a level in every training row; fill the nulls of {list(spec.optional)}"
            )

    def fit_key(self, spec: ModelSpec) -> Hashable:
        """Return a key that lets feature subset strategies with the same subset size share a fit."""
        return replace(self, feature_subset="all"), self.n_per_split(spec)

    def n_per_split(self, spec: ModelSpec) -> int:
        """Return the number of candidate features per split."""
        n = len(spec.features)
        subset_sizes = {
            "all": n,
            "sqrt": math.ceil(math.sqrt(n)),
            "log2": max(1, math.ceil(math.log2(n))),
        }
        return subset_sizes[self.feature_subset]

    def _tree_settings(self, encoder: Encoder) -> dict[str, Any]:
        """Return the MLlib params common to random forests and gradient-boosted trees."""
        return {
            "maxDepth": self.max_depth,
            "maxBins": self._bins(encoder),
            "featureSubsetStrategy": self.feature_subset,
            "subsamplingRate": self.subsample,
            "seed": self.seed,
        }

    def _bins(self, encoder: Encoder) -> int:
        """Resolve and validate ``max_bins``. Each categorical level requires its own bin."""
        cardinalities = {name: len(levels) for name, levels in encoder.levels.items()}
        if self.max_bins is None:
            n_bins = max([DEFAULT_BINS, *cardinalities.values()])
            if n_bins > DEFAULT_BINS:
                log.warning(
                    "Every feature gets %d bins, as category %r needs",
                    n_bins,
                    max(cardinalities, key=cardinalities.get),
                )
            return n_bins
        for name, n_bins in cardinalities.items():
            if n_bins > self.max_bins:
                raise TrainingError(
                    f"Category {name!r} needs {n_bins} bins, but max_bins is {self.max_bins}"
                )
        return self.max_bins


@dataclass(frozen=True)
class Forest(_TreeEnsembleLearner):
    """A random forest using Gini impurity and bootstrap sampling.

    ``group_rows`` first sorts each partition by the leaf index of a single pilot tree to improve cache locality.
    Every row updates a histogram in every tree, and a large forest's histograms do not fit in the CPU cache.
    Rows in the same leaf mostly update the same histograms, so processing them together is much faster.
    Sampling depends on row order, so sorting changes the samples just as a different seed would.
    """

    feature_subset: str = "sqrt"
    group_rows: bool = False

    def _fit(self, data: TrainingSet) -> Classifier:
        params = self._tree_settings(data.encoder)
        # Caching node IDs avoids sending all trees to the executors and traversing them on every pass.
        n_node_ids = (
            self.n_trees
            * data.counts.n_rows
            / data.n_tasks(_MIN_ROWS_PER_TASK_BY_FAMILY["forest"])
        )
        estimator = ForestEstimator(
            numTrees=self.n_trees,
            cacheNodeIds=n_node_ids <= MAX_NODE_IDS_PER_TASK,
            **params,
        )
        examples = _examples("forest", data)
        if self.group_rows:
            pilot_params = {
                name: params[name] for name in ("maxDepth", "maxBins", "seed")
            }
            examples = data.once(
                ("grouped", *pilot_params.values()),
                lambda: _sort_by_leaf(examples, pilot_params),
            )
        if data.cores_per_fit:
            n_rows = data.counts.n_rows
            min_tasks = max(
                data.cores_per_fit,
                math.ceil(self.n_trees * n_rows / MAX_NODE_IDS_PER_TASK),
            )
            examples = replace(
                _shared(examples, data),
                n_tasks=num_tasks_for_concurrent_fit(n_rows, min_tasks),
            )
        return _fit_classifier("forest", estimator, examples, data.encoder)


@dataclass(frozen=True)
class Boosting(_TreeEnsembleLearner):
    """Gradient-boosted trees with logistic loss."""

    step_size: float = 0.1

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 0 < self.step_size <= 1:
            raise ValueError(f"Parameters out of range: {self}")

    def fit_key(self, spec: ModelSpec) -> Hashable:
        """Return a key that also lets ensembles differing only in ``n_trees`` share a fit."""
        return _TreeEnsembleLearner.fit_key(replace(self, n_trees=1), spec)

    @classmethod
    def fit_together(
        cls, learners: Sequence[Self], data: TrainingSet
    ) -> list[Classifier]:
        """Fit only the largest ensemble and truncate it, which gives the same trees as fitting each smaller one."""
        full_model = max(learners, key=lambda learner: learner.n_trees).fit_on(data)

        def truncate_model(n_trees: int) -> Classifier:
            ensemble = truncate_ensemble(
                data.rows.sparkSession, full_model.mllib_model, n_trees
            )
            return replace(
                full_model,
                mllib_model=ensemble,
                settings={**full_model.settings, "n_trees": n_trees},
            )

        models_by_size = {
            n_trees: truncate_model(n_trees)
            for n_trees in {learner.n_trees for learner in learners}
        }
        return [models_by_size[learner.n_trees] for learner in learners]

    def examples_and_bins(self, data: TrainingSet) -> tuple[DataFrame, Binning]:
        """Return the encoded, partitioned training examples and the feature binning that a fit would use."""
        examples = _examples("boosting", data)
        n_levels = list(map(len, data.encoder.levels.values()))
        bounds = BoostingEstimator(**self._tree_settings(data.encoder)).bin_bounds(
            _shared(examples, data)
        )
        return examples, Binning(n_levels, bounds[len(n_levels) :])

    def _fit(self, data: TrainingSet) -> Classifier:
        params = self._tree_settings(data.encoder)
        estimator = BoostingEstimator(
            maxIter=self.n_trees, stepSize=self.step_size, **params
        )
        # Trees built since the last checkpoint are serialized with every task. Deep ones can exceed a small dataset.
        if data.counts.n_rows < 100 * 2**self.max_depth:
            estimator.setCheckpointInterval(2)
        examples = _examples("boosting", data)
        if data.cores_per_fit:
            examples = _shared(examples, data)
        return _fit_classifier("boosting", estimator, examples, data.encoder)


@dataclass(frozen=True)
class Network(Learner[Classifier]):
    """A feed-forward network with sigmoid hidden layers, using unscaled numeric and one-hot categorical features.

    ``step_size`` applies only to gradient descent (``gd``). With L-BFGS it is reset to None, so learners that
    differ only in step size compare equal.
    """

    outputs = Classifier.outputs

    hidden_layers: Sequence[int] = (20, 10)
    solver: Literal["l-bfgs", "gd"] = "l-bfgs"
    step_size: float | None = None
    max_iterations: int = 100
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.solver not in ("l-bfgs", "gd"):
            raise ValueError(f"solver must be 'l-bfgs' or 'gd', not {self.solver!r}")
        object.__setattr__(self, "hidden_layers", tuple(self.hidden_layers))
        if self.solver == "l-bfgs":
            object.__setattr__(self, "step_size", None)

    def _fit(self, data: TrainingSet) -> Classifier:
        layers = [data.encoder.n_inputs, *self.hidden_layers, 2]
        estimator = MultilayerPerceptronClassifier(
            layers=layers,
            solver=self.solver,
            maxIter=self.max_iterations,
            seed=self.seed,
        )
        if self.step_size is not None:
            estimator.setStepSize(self.step_size)
        return _fit_classifier(
            "network", estimator, _examples("network", data), data.encoder
        )


def _examples(family: str, data: TrainingSet) -> DataFrame:
    counts = data.counts
    if counts.n_zero + counts.n_one < counts.n_rows:
        raise TrainingError(
            f"The label {data.spec.label!r} must be 0 or 1 in every training row"
        )
    if not counts.has_both_classes:
        raise TrainingError(
            f"All {counts.n_rows} training rows are of one class; a classifier needs both"
        )

    def encode(df: DataFrame) -> DataFrame:
        label = (
            column(data.spec.label)
            .cast("double")
            .alias(LABEL_COL, metadata=_BINARY_LABEL_METADATA)
        )
        return _with_features(df, family, data.encoder).select(label, FEATURES_COL)

    # Without categorical features, all model families use the same encoding and can share examples.
    encoding = (
        "indicators"
        if family == "network" and data.spec.categorical
        else "level numbers"
    )
    return data.examples(encoding, encode, _MIN_ROWS_PER_TASK_BY_FAMILY[family])


def _shared(examples: DataFrame, data: TrainingSet) -> SharedExamples:
    return data.once(("shared", examples), lambda: SharedExamples.of(examples))


def _sort_by_leaf(examples: DataFrame, params: Mapping[str, Any]) -> DataFrame:
    pilot_tree = DecisionTreeClassifier(
        leafCol="_leaf", **params, **_COLUMN_PARAMS
    ).fit(examples)
    indexed_df = pilot_tree.transform(examples).withColumn(
        "_position", monotonically_increasing_id()
    )
    return checkpoint_to_shared_dir(
        indexed_df.sortWithinPartitions("_leaf", "_position").select(
            LABEL_COL, FEATURES_COL
        )
    )


def _fit_classifier(
    family: str,
    estimator: Estimator,
    examples: DataFrame | SharedExamples,
    encoder: Encoder,
) -> Classifier:
    param_names = {
        **_PARAM_NAME_MAP,
        "maxIter": "n_trees" if family == "boosting" else "max_iterations",
    }
    settings = {
        param_names.get(param.name)
        or re.sub("(?=[A-Z][a-z])|(?<=[a-z])(?=[A-Z])", "_", param.name).lower(): value
        for param, value in estimator.extractParamMap().items()
        if not param.name.endswith("Col")
    }
    for name, value in _COLUMN_PARAMS.items():
        estimator.set(estimator.getParam(name), value)
    return Classifier(
        family, encoder, estimator.fit(examples), dict(sorted(settings.items()))
    )


def _with_features(df: DataFrame, family: str, encoder: Encoder) -> DataFrame:
    """Add the feature vector, with categories one-hot encoded for networks, or indexed and marked nominal for trees."""
    if family == "network" and encoder.levels:
        return encoder.with_linear_inputs(df, FEATURES_COL)
    nominal = [
        {"idx": idx, "num_vals": len(levels)}
        for idx, levels in enumerate(encoder.levels.values())
    ]
    numeric = [{"idx": idx} for idx in range(len(nominal), len(encoder.names))]
    attrs_by_type = {
        attr_type: attrs
        for attr_type, attrs in (("nominal", nominal), ("numeric", numeric))
        if attrs
    }
    metadata = {"ml_attr": {"num_attrs": len(encoder.names), "attrs": attrs_by_type}}
    return df.select(
        "*",
        array_to_vector(expr(encoder.tree_inputs())).alias(
            FEATURES_COL, metadata=metadata
        ),
    )
