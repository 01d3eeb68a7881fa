"""Default claim models and their hyperparameter grids."""

from tablelearn.models import Boosting, Gamma, Ridge, TwoPart

LINEAR = Ridge(penalty=0.01)
GATE = Boosting(n_trees=20, max_depth=5, step_size=0.1)
SEVERITY = Gamma(penalty=0.01, max_iterations=100)
TWO_PART = TwoPart(GATE, SEVERITY)

GATE_GRID = {
    "max_depth": (1, 5, 10),
    "n_trees": (10, 20, 30),
    "feature_subset": ("all", "sqrt", "log2"),
    "subsample": (0.4, 0.7, 1.0),
}
LINEAR_GRID = {"penalty": (0.01, 1.0, 10.0, 100.0, 1000.0)}

# Maps the two-part model's output columns to their names in the claims tables.
COST_COLUMNS = {
    "gate": "claim_pred",
    "size": "size_pred",
    "prediction": "claim_amount_pred",
}
