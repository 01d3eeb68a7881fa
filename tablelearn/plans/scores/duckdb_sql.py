"""Equivalent DuckDB SQL queries for the score reports, run against the same tables."""


def rank_sum_auc(relation: str, group_col: str) -> str:
    """Build a query for ROC AUC per group using the Mann-Whitney formula, with mean ranks for tied scores."""
    return f"""
    SELECT {group_col}, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
        (sum(mean_rank) FILTER (label = 1) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc_score
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_col} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_col}, score) - 1) / 2 AS mean_rank
        FROM {relation}
    )
    GROUP BY {group_col}
    """


def cost_predictions(relation: str) -> str:
    """Build a subquery that unpivots each valid input row into one row per ``model`` with its ``predicted`` amount."""
    return f"""(
        SELECT *, unnest(['linear', 'gamma', 'two_part']) AS model,
            unnest([linear_pred, size_pred, if(claim_pred = 0, 0, size_pred)]) AS predicted
        FROM {relation}
        WHERE isfinite(claim_amount) AND isfinite(linear_pred) AND isfinite(size_pred) AND claim_pred IN (0, 1)
    )"""


MEAN_ERRORS = "avg((predicted - claim_amount) ** 2) AS mse, avg(abs(predicted - claim_amount)) AS mae"
IS_EVALUABLE = "model_name IS NOT NULL AND label IN (0, 1) AND prediction IN (0, 1)"
HARD_LABEL_METRICS = """
    avg((label = prediction)::INT) AS accuracy,
    (avg(prediction) FILTER (label = 1) + avg(1 - prediction) FILTER (label = 0)) / 2 AS auc_hard
"""

_SCORES = """(
    SELECT model_name, label, probability + 0 AS score FROM signal_scores
    WHERE model_name IS NOT NULL AND label IN (0, 1) AND isfinite(probability)
)"""
_ROC_POINTS = f"""(
    SELECT DISTINCT model_name, score AS threshold,
        count(*) FILTER (label = 1) OVER at_or_above AS true_pos,
        count(*) FILTER (label = 0) OVER at_or_above AS false_pos,
        count(*) FILTER (label = 1) OVER model AS n_pos,
        count(*) FILTER (label = 0) OVER model AS n_neg,
        avg(((score > 0.5) = (label = 1))::INT) OVER model AS default_accuracy
    FROM {_SCORES}
    WINDOW model AS (PARTITION BY model_name), at_or_above AS (PARTITION BY model_name ORDER BY score DESC)
)"""

CONFUSION_COUNTS = f"""
SELECT model_name, count(*) AS n_rows,
    count(*) FILTER (label = 1 AND prediction = 1) AS true_pos,
    count(*) FILTER (label = 0 AND prediction = 1) AS false_pos,
    count(*) FILTER (label = 0 AND prediction = 0) AS true_neg,
    count(*) FILTER (label = 1 AND prediction = 0) AS false_neg,
    {HARD_LABEL_METRICS}
FROM signal_scores WHERE {IS_EVALUABLE} GROUP BY model_name
"""

ROC_AREAS = rank_sum_auc(_SCORES, "model_name")

ROC_CURVES = f"""
SELECT model_name, threshold, true_pos, false_pos,
    true_pos / nullif(n_pos, 0) AS tpr, false_pos / nullif(n_neg, 0) AS fpr
FROM {_ROC_POINTS}
"""

BEST_THRESHOLDS = f"""
SELECT model_name, n_pos + n_neg AS n_rows, threshold,
    (true_pos + n_neg - false_pos) / n_rows AS best_accuracy, default_accuracy
FROM {_ROC_POINTS}
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY true_pos - false_pos DESC, threshold DESC) = 1
"""

RANKED_CANDIDATES = f"""
WITH folds AS (
    SELECT model_family, model_name, count(*) AS n_rows, avg((label = prediction)::INT) AS accuracy
    FROM signal_scores WHERE {IS_EVALUABLE} AND model_family IS NOT NULL AND fold IN (0, 1, 2)
    GROUP BY model_family, model_name, fold
),
candidates AS (
    SELECT model_family, model_name, sum(n_rows)::BIGINT AS n_rows, count(*)::INT AS n_folds,
        avg(accuracy) AS mean_accuracy
    FROM folds GROUP BY model_family, model_name
),
winners AS (
    SELECT model_family, first(model_name ORDER BY round(mean_accuracy, 12) DESC, model_name) AS winner
    FROM candidates WHERE n_folds = 3 GROUP BY model_family
)
SELECT candidates.*, model_name IS NOT DISTINCT FROM winner AS is_best
FROM candidates LEFT JOIN winners USING (model_family)
"""

GATED_AMOUNTS = """
SELECT score_id, claim_amount, claim_pred, size_pred, if(claim_pred = 0, 0, size_pred) AS claim_amount_pred
FROM claim_scores
"""

COST_ERRORS = f"""
SELECT model, count(predicted) AS n_rows, {MEAN_ERRORS}
FROM (VALUES ('linear'), ('gamma'), ('two_part')) AS models(model)
LEFT JOIN {cost_predictions("claim_scores")} USING (model)
GROUP BY model
"""

COST_ERRORS_BY_MAKE = f"""
SELECT coalesce(blind_make, '?') AS blind_make, model, count(*) AS n_rows,
    sum(claim_amount) AS actual_total, sum(predicted) AS predicted_total, {MEAN_ERRORS}
FROM {cost_predictions("claim_scores")} GROUP BY ALL
"""

GINI_INDICES = f"""
WITH ranked AS (
    SELECT model, claim_amount, count(*) OVER (PARTITION BY model) AS n,
        rank() OVER (PARTITION BY model ORDER BY predicted)
            + (count(*) OVER (PARTITION BY model, predicted) - 1) / 2 AS own_rank,
        rank() OVER (PARTITION BY model ORDER BY claim_amount)
            + (count(*) OVER (PARTITION BY model, claim_amount) - 1) / 2 AS best_rank
    FROM {cost_predictions("claim_scores")}
)
SELECT model, count(n) AS n_rows,
    if(sum(claim_amount) > 0, sum(claim_amount * (2 * own_rank - n - 1)) / (n_rows * sum(claim_amount)), NULL) AS gini,
    gini / nullif(sum(claim_amount * (2 * best_rank - n - 1)) / (n_rows * sum(claim_amount)), 0) AS normalized_gini
FROM (VALUES ('linear'), ('gamma'), ('two_part')) AS models(model) LEFT JOIN ranked USING (model)
GROUP BY model
"""
