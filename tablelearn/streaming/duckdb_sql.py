"""DuckDB reference queries for the results of the streaming jobs after all input has been processed."""

from tablelearn.plans.claims.duckdb_sql import (
    COLUMNS,
    LATEST_VERSIONS,
    DOUBLE_COLUMNS,
    MODELLING_COLUMNS,
    correlation,
    finite_pairs,
    preparation_ctes,
    union,
)
from tablelearn.plans.scores.duckdb_sql import (
    HARD_LABEL_METRICS,
    IS_EVALUABLE,
    MEAN_ERRORS,
    cost_predictions,
)
from tablelearn.plans.signal.duckdb_sql import VALIDATED_LINES

PREPARED_VERSIONS = f"""
WITH {LATEST_VERSIONS}, {preparation_ctes("current")} SELECT row_id, delivery_id, split, {MODELLING_COLUMNS} FROM kept
"""

YEARLY_CLASS_BALANCE = f"""
WITH {LATEST_VERSIONS}
SELECT calendar_year, (claim_amount <> 0)::INT AS claim, count(*) AS n_records,
    count(*) / sum(count(*)) OVER (PARTITION BY calendar_year) AS class_share
FROM current WHERE calendar_year IS NOT NULL AND isfinite(claim_amount)
GROUP BY calendar_year, claim
"""

_DAILY_MISSING_TEMPLATE = """
    SELECT changed_at::DATE AS change_date, '$' AS column_name, count(DISTINCT delivery_id) AS n_rows,
        count(DISTINCT delivery_id) FILTER ($ IS NULL OR $::VARCHAR = '?') AS n_missing,
        n_missing / n_rows AS missing_share, missing_share > 0.35 AS is_sparse
    FROM claim_feed WHERE changed_at IS NOT NULL GROUP BY change_date
"""
DAILY_MISSING_PROFILE = union(_DAILY_MISSING_TEMPLATE, COLUMNS)

_YEARLY_CORRELATION_TEMPLATE = f"""
    SELECT calendar_year, '$' AS column_name, count(x) AS n_pairs, {correlation("x", "y")} AS correlation
    FROM {finite_pairs("$", keep="calendar_year")} WHERE calendar_year IS NOT NULL GROUP BY calendar_year
"""
YEARLY_CORRELATIONS = union(_YEARLY_CORRELATION_TEMPLATE, DOUBLE_COLUMNS[:-1])

LINES_PER_FILE = f"""
WITH {VALIDATED_LINES}
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (is_accepted) AS n_accepted, count(*) FILTER (NOT is_accepted) AS n_rejected,
    count(*) FILTER (is_accepted AND list_count(numbers) = 29 AND numbers[1] IN (0, 1)) AS n_usable
FROM checked GROUP BY file_name
"""

DAILY_ACCURACY = f"""
SELECT model_name, scored_at::DATE AS score_date, count(*) AS n_rows,
    count(*) FILTER (label = prediction) AS n_correct, {HARD_LABEL_METRICS}
FROM (SELECT DISTINCT ON (score_id) * FROM signal_scores)
WHERE scored_at IS NOT NULL AND {IS_EVALUABLE}
GROUP BY model_name, score_date
"""

WEEKLY_COST_ERRORS = f"""
SELECT scored_at::DATE - days::INT AS window_start, model, count(*) AS n_rows, {MEAN_ERRORS}
FROM {cost_predictions("(SELECT DISTINCT ON (score_id) * FROM claim_scores)")}, range(7) AS earlier(days)
WHERE scored_at IS NOT NULL
GROUP BY window_start, model
"""
