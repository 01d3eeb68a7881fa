"""Equivalent DuckDB SQL queries for the deterministic signal jobs, run against the same tables."""

from tablelearn.plans.claims.duckdb_sql import DECIMAL, INTEGER, draw, expand_template
from tablelearn.plans.scores.duckdb_sql import rank_sum_auc

FEATURES = """
    lepton_pt lepton_eta lepton_phi missing_energy_magnitude missing_energy_phi
    jet_1_pt jet_1_eta jet_1_phi jet_1_b_tag jet_2_pt jet_2_eta jet_2_phi jet_2_b_tag
    jet_3_pt jet_3_eta jet_3_phi jet_3_b_tag jet_4_pt jet_4_eta jet_4_phi jet_4_b_tag
    m_jj m_jjj m_lv m_jlv m_bb m_wbb m_wwbb
""".split()

_VALID_EVENTS_CTE = f"usable AS (SELECT * FROM signal_events WHERE label IN (0, 1) AND {expand_template('isfinite($)', FEATURES, ' AND ')})"

VALIDATED_LINES = f"""
    checked AS (
        SELECT file_name, list_transform(texts, lambda text: try_cast(text AS DOUBLE)) AS numbers,
            (len(texts) = 29 AND list_bool_and(list_transform(
                texts,
                lambda text: text = ''
                    OR regexp_full_match(text, '{DECIMAL}') AND isfinite(try_cast(text AS DOUBLE)) IS TRUE
            ))) IS TRUE AS is_accepted
        FROM (SELECT file_name, string_split(raw_line, ',') AS texts FROM signal_lines)
    )
"""

INFERRED_SCHEMA = f"""
WITH lines AS (SELECT string_split(raw_line, ',') AS texts FROM signal_lines WHERE raw_line <> ''),
usual AS (SELECT len(texts)::INT AS n_cols FROM lines GROUP BY n_cols ORDER BY count(*) DESC, n_cols DESC LIMIT 1),
cells AS (
    SELECT nullif(unnest(texts), '') AS text, (generate_subscripts(texts, 1) - 1)::INT AS column_index, n_cols
    FROM lines JOIN usual ON len(texts) = n_cols
)
SELECT column_index, '_c' || column_index AS column_name, CASE count(text)
    WHEN 0 THEN 'string'
    WHEN count(try_cast(text AS INT)) FILTER (regexp_full_match(text, '{INTEGER}')) THEN 'int'
    WHEN count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '{INTEGER}')) THEN 'bigint'
    WHEN count(*) FILTER (regexp_full_match(text, '{DECIMAL}') AND isfinite(try_cast(text AS DOUBLE))) THEN 'double'
    ELSE 'string'
END AS type_name, count(*) AS n_rows, n_cols
FROM cells GROUP BY column_index, n_cols
"""

FROZEN_SPLITS = f"""
WITH {_VALID_EVENTS_CTE},
sides AS (SELECT event_no, if({draw("split", "event_no")} < 0.7, 'train', 'test') AS split, label FROM usable)
SELECT 'full' AS dataset, * FROM sides
UNION ALL
SELECT 'sample', * FROM sides WHERE {draw("sample", "event_no")} < (SELECT greatest(0.01, 2000 / count(*)) FROM usable)
"""

FEATURE_VECTORS = f"WITH {_VALID_EVENTS_CTE} SELECT event_no, label, [{expand_template('$', FEATURES)}] AS features FROM usable"

FEATURE_AUC = rank_sum_auc(
    f"""(
        SELECT * FROM (UNPIVOT signal_events ON {expand_template("$", FEATURES)} INTO NAME feature VALUE score)
        WHERE label IN (0, 1) AND isfinite(score)
    )""",
    "feature",
)

CLASS_PROFILES = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, classes.label, count(event_no) AS n_rows, count(x) AS n_values, avg(x) AS mean_value,
        stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
    FROM (VALUES (0::DOUBLE), (1::DOUBLE)) AS classes(label)
    LEFT JOIN (SELECT event_no, label, if(isfinite({name}), {name}, NULL) AS x FROM signal_events) USING (label)
    GROUP BY classes.label
    """ for name in FEATURES)
