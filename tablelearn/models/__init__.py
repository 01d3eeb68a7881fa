"""Learners, fitted models, tuning and model comparison. MLlib handles distributed training.

A learner is an immutable set of hyperparameters, such as ``Forest(n_trees=100)``. Its ``fit(train, spec)``
fits the feature encoding and the model on the training data only, and returns a model whose
``transform(df)`` adds predictions to any batch or streaming DataFrame without a shuffle.
"""

from tablelearn.models.classifiers import Boosting, Classifier, Forest, Network
from tablelearn.models.learner import score
from tablelearn.models.linear import Gamma, LinearModel, Ridge
from tablelearn.models.training_set import ModelSpec, TrainingError, TrainingSet
from tablelearn.models.two_part import TwoPart, TwoPartModel

__all__ = [
    "Boosting",
    "Classifier",
    "Forest",
    "Gamma",
    "LinearModel",
    "ModelSpec",
    "Network",
    "Ridge",
    "TrainingError",
    "TrainingSet",
    "TwoPart",
    "TwoPartModel",
    "score",
]
