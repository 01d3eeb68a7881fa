"""Default event classifiers and their hyperparameter grids."""

from tablelearn.models import Boosting, Forest, Network

FOREST = Forest(
    max_depth=10,
    max_bins=20,
    n_trees=100,
    feature_subset="all",
    subsample=0.9,
    group_rows=True,
)
BOOSTING = Boosting(max_depth=5, max_bins=32, n_trees=30, subsample=0.9, step_size=0.1)
NETWORK = Network(hidden_layers=(20, 10), max_iterations=100)

LEARNERS = {"forest": FOREST, "boosting": BOOSTING, "network": NETWORK}

GRIDS = {
    "forest": {
        "max_depth": (1, 5, 10),
        "max_bins": (10, 20, 32),
        "n_trees": (20, 50, 100),
        "feature_subset": ("all", "sqrt", "log2"),
        "subsample": (0.1, 0.5, 0.9),
    },
    "boosting": {
        "max_depth": (1, 5, 10),
        "max_bins": (10, 20, 32),
        "n_trees": (10, 20, 30),
        "subsample": (0.1, 0.5, 0.9),
    },
    "network": {
        "hidden_layers": ((20, 10), (50, 20, 10), (50, 20), (80, 40, 20)),
        "solver": ("l-bfgs", "gd"),
        "step_size": (0.03, 0.05, 0.1),
    },
}

# For a quick grid search before fitting on the full dataset, vary only the two most important hyperparameters.
QUICK_BOOSTING_GRID = {"max_depth": (1, 5, 10), "n_trees": (10, 20, 30)}
