"""Wrappers for MLlib tree ensemble internals that tuning needs but PySpark does not expose."""

from __future__ import annotations

import json
import threading
from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from tablelearn.models.training_set import FEATURES_COL, LABEL_COL

Ensemble = RandomForestClassificationModel | GBTClassificationModel

_N_CLASSES = 2


@dataclass(frozen=True)
class SharedExamples:
    """Training examples reused across fits. This module's estimators build the same trees as from a DataFrame.

    MLlib validates a DataFrame's rows three times per fit and serializes its query plan with every task.
    These rows are validated once and checkpointed to drop the plan. They are not cached, because data locality
    would schedule every fit on the executors holding the cache. A forest uses at most ``n_tasks`` tasks per pass.
    """

    spark: SparkSession
    rows: Any
    categories: Any
    n_features: int
    n_tasks: int
    bin_bounds: dict[tuple[int, int], Any] = field(default_factory=dict)

    @classmethod
    def of(cls, examples: DataFrame) -> SharedExamples:
        spark = examples.sparkSession
        column_params = (
            GBTClassifier()
            ._java_obj.setFeaturesCol(FEATURES_COL)
            .setLabelCol(LABEL_COL)
        )
        n_classes = spark._jvm.scala.Option.apply(_N_CLASSES)
        instances = _mllib(spark, "ml.util.DatasetUtils").extractInstances(
            column_params, examples._jdf, n_classes
        )
        instances.checkpoint()
        n_features = instances.first().features().size()
        features_field = examples._jdf.schema().apply(FEATURES_COL)
        categorical_features = _mllib(
            spark, "ml.util.MetadataUtils"
        ).getCategoricalFeatures(features_field)
        return cls(
            spark,
            instances,
            categorical_features,
            n_features,
            instances.getNumPartitions(),
        )


class FeatureSubsets:
    """A thread-safe cache of the random feature subsets that MLlib assigns to successive tree nodes."""

    def __init__(self, spark: SparkSession, n_features: int) -> None:
        self._n_features = n_features
        self._features = spark._jvm.PythonUtils.toSeq(list(range(n_features)))
        self._kind = spark._jvm.scala.reflect.ClassTag.Int()
        self._random = spark._jvm.java.util.Random
        self._as_text = spark._jvm.java.util.Arrays.toString
        self._sample = _mllib(
            spark, "util.random.SamplingUtils"
        ).reservoirSampleAndCount
        self._drawn: dict[tuple[int, int], tuple[Any, list[list[int]]]] = {}
        self._lock = threading.Lock()

    def deal(
        self, n_nodes: int, subset_size: int, seed: int, offset: int
    ) -> np.ndarray | None:
        """Return a ``(subset_size, n_nodes)`` array of feature indices, skipping the first ``offset`` nodes.

        Return None if the subsets would include every feature.
        """
        if subset_size == self._n_features:
            return None
        with self._lock:
            if (subset_size, seed) not in self._drawn:
                self._drawn[subset_size, seed] = self._random(seed), []
            rng, subsets = self._drawn[subset_size, seed]
            while len(subsets) < offset + n_nodes:
                subset = self._sample(
                    self._features.iterator(), subset_size, rng.nextLong(), self._kind
                )._1()
                subsets.append(json.loads(self._as_text(subset)))
            return np.array(subsets[offset : offset + n_nodes]).T.copy()


class _LazyForestModel(RandomForestClassificationModel):
    """A forest model that wraps its Java trees lazily. PySpark's eager wrapping takes about a second per 100 trees."""

    trees = property(RandomForestClassificationModel.trees.func)


class _LazyBoostedModel(GBTClassificationModel):
    """A GBT model that wraps its Java trees lazily."""

    trees = property(GBTClassificationModel.trees.func)


class ForestEstimator(RandomForestClassifier):
    def _create_model(self, java_model: object) -> RandomForestClassificationModel:
        # Drop the training summary. Its session would be serialized with every scoring task, which can fail.
        return _LazyForestModel(
            java_model.setSummary(SparkSession.active()._jvm.scala.Option.empty())
        )

    def _fit_java(self, examples: DataFrame | SharedExamples) -> object:
        """Fit the forest. For shared examples, coalesce the partitions after MLlib has sampled each one.

        Every task shuffles a histogram per node, which for small partitions costs more than computing it.
        The histograms hold integer counts, so coalescing does not change the trees.
        """
        if not isinstance(examples, SharedExamples):
            return super()._fit_java(examples)
        self._transfer_params_to_java()
        spark = examples.spark
        instances = examples.rows
        jvm = examples.spark._jvm
        n_trees = self.getNumTrees()
        subset_strategy = self.getFeatureSubsetStrategy()
        seed = self.getSeed()
        random_forest = _mllib(spark, "ml.tree.impl.RandomForest")
        bagged_point = _mllib(spark, "ml.tree.impl.BaggedPoint")
        algo = _mllib(spark, "mllib.tree.configuration.Algo").Classification()
        strategy = self._java_obj.getOldStrategy(
            examples.categories, _N_CLASSES, algo, self._java_obj.getOldImpurity()
        )
        strategy.setBootstrap(self.getBootstrap())

        def coalesce_rdd(rdd: Any) -> Any:
            return rdd.toJavaRDD().coalesce(examples.n_tasks).rdd()

        metadata = _mllib(spark, "ml.tree.impl.DecisionTreeMetadata").buildMetadata(
            coalesce_rdd(instances), strategy, n_trees, subset_strategy
        )
        cache_key = self.getMaxBins(), seed
        if cache_key not in examples.bin_bounds:
            examples.bin_bounds[cache_key] = spark._jsc.broadcast(
                random_forest.findSplits(instances, metadata, seed)
            )
        bc_splits = examples.bin_bounds[cache_key]
        binned_rdd = _mllib(spark, "ml.tree.impl.TreePoint").convertToTreeRDD(
            instances, bc_splits.value(), metadata
        )
        default_weight_fn = getattr(bagged_point, "convertToBaggedRDD$default$5")()
        subsampling_rate = self.getSubsamplingRate()
        scala_none = jvm.scala.Option.empty()
        bagged_rdd = coalesce_rdd(
            bagged_point.convertToBaggedRDD(
                binned_rdd,
                subsampling_rate,
                n_trees,
                self.getBootstrap(),
                default_weight_fn,
                seed,
            )
        )
        bagged_rdd.persist(_mllib(spark, "storage.StorageLevel").MEMORY_AND_DISK())
        try:
            fitted_trees = random_forest.runBagged(
                bagged_rdd,
                metadata,
                bc_splits,
                strategy,
                n_trees,
                subset_strategy,
                seed,
                scala_none,
                True,
                scala_none,
                0,
            )
        finally:
            bagged_rdd.unpersist(False)
        classification_pkg = jvm.org.apache.spark.ml.classification
        trees = spark.sparkContext._gateway.new_array(
            classification_pkg.DecisionTreeClassificationModel, n_trees
        )
        jvm.System.arraycopy(fitted_trees, 0, trees, 0, n_trees)
        return classification_pkg.RandomForestClassificationModel(
            self.uid, trees, examples.n_features, _N_CLASSES
        )


class BoostingEstimator(GBTClassifier):
    def _create_model(self, java_model: object) -> GBTClassificationModel:
        return _LazyBoostedModel(java_model)

    def bin_bounds(self, examples: SharedExamples) -> list[np.ndarray]:
        """Return the candidate split thresholds for each feature. Categorical features have none."""
        self._transfer_params_to_java()
        spark = examples.spark
        algo = _mllib(spark, "mllib.tree.configuration.Algo").Classification()
        strategy = self._java_obj.getOldBoostingStrategy(
            examples.categories, algo
        ).treeStrategy()
        metadata = _mllib(spark, "ml.tree.impl.DecisionTreeMetadata").buildMetadata(
            examples.rows, strategy, 1, "all"
        )
        splits = _mllib(spark, "ml.tree.impl.RandomForest").findSplits(
            examples.rows, metadata, self.getSeed()
        )
        return [
            np.array([split.threshold() for split in feature_splits])
            for feature_splits in splits
        ]

    def _fit_java(self, examples: DataFrame | SharedExamples) -> object:
        if not isinstance(examples, SharedExamples):
            return super()._fit_java(examples)
        self._transfer_params_to_java()
        spark = examples.spark
        scala_none = examples.spark._jvm.scala.Option.empty()
        algo = _mllib(spark, "mllib.tree.configuration.Algo").Classification()
        strategy = self._java_obj.getOldBoostingStrategy(examples.categories, algo)
        trees_and_weights = _mllib(spark, "ml.tree.impl.GradientBoostedTrees").run(
            examples.rows,
            strategy,
            self.getSeed(),
            self.getFeatureSubsetStrategy(),
            scala_none,
        )
        model_class = (
            spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel
        )
        return model_class(
            self.uid,
            trees_and_weights._1(),
            trees_and_weights._2(),
            examples.n_features,
        )


def truncate_ensemble(
    spark: SparkSession, ensemble: GBTClassificationModel, n_trees: int
) -> GBTClassificationModel:
    """Return a model with only the first ``n_trees`` boosted trees and the same column params."""
    model_class = spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    java_model = ensemble._java_obj
    truncated = _LazyBoostedModel(
        model_class(
            ensemble.uid,
            java_model.trees()[:n_trees],
            java_model.treeWeights()[:n_trees],
        )
    )
    for name in ("featuresCol", "probabilityCol", "rawPredictionCol", "predictionCol"):
        truncated.set(truncated.getParam(name), ensemble.getOrDefault(name))
    return truncated


def _mllib(spark: SparkSession, name: str) -> Any:
    """Return the Scala singleton object ``org.apache.spark.<name>``."""
    return getattr(getattr(spark._jvm, f"org.apache.spark.{name}$"), "MODULE$")
