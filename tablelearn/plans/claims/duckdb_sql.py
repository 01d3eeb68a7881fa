"""The claim jobs whose result is fixed, stated a second time as DuckDB SQL over the same tables.

The statements share no code or constants with the jobs, so that comparing the two can catch a mistake
in either. They favour plainness over speed.
"""

from collections.abc import Iterable

CATEGORICAL_FEATURES = "model_year calendar_year cat3 cat8 cat9 cat10".split()
NUMERIC_FEATURES = (
    "var1 var2 var3 var4 var5 var6 var7 nvvar1 nvvar2 nvvar3 nvvar4".split()
)
COLUMNS = """
    row_id household_id vehicle calendar_year model_year blind_make blind_model blind_submodel
    cat1 cat2 cat3 cat4 cat5 cat6 cat7 cat8 cat9 cat10 cat11 cat12 ordcat
    var1 var2 var3 var4 var5 var6 var7 var8 nvcat nvvar1 nvvar2 nvvar3 nvvar4 claim_amount
""".split()
STRING_COLUMNS = [name for name in COLUMNS if "cat" in name or "blind" in name]
NUMERIC_COLUMNS = [name for name in COLUMNS if name not in STRING_COLUMNS]
DOUBLE_COLUMNS = [name for name in COLUMNS if "var" in name or name == "claim_amount"]


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """``template`` once for each name, which takes the place of ``$``."""
    return separator.join(template.replace("$", name) for name in names)


def union(template: str, names: Iterable[str]) -> str:
    return expand_template(template, names, " UNION ALL ")


def draw(purpose: str, key: str = "row_id") -> str:
    return f"(('0x' || left(md5('{purpose}:' || {key}), 8))::BIGINT / 2 ** 32)"


def correlation(a: str, b: str) -> str:
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


def finite_pairs(name: str, keep: str = "row_id") -> str:
    """A column and the amount as ``x`` and ``y``, both null unless both are finite."""
    both = f"isfinite({name}) AND isfinite(claim_amount)"
    return f"(SELECT {keep}, if({both}, {name}, NULL) AS x, if({both}, claim_amount, NULL) AS y FROM vehicle_claims)"


def preparation_ctes(records: str) -> str:
    """Definitions of the ``clean`` and the rebalanced, ``kept`` rows of ``records``."""
    return f"""
    clean AS (
        SELECT * REPLACE (model_year::VARCHAR AS model_year, calendar_year::VARCHAR AS calendar_year),
            (claim_amount <> 0)::DOUBLE AS claim,
            if({draw("split")} < 0.7, 'train', 'test') AS split,
            claim_amount <> 0 OR {draw("sample")} < 0.011 AS is_kept,
            is_kept AND split = 'train' AS is_training
        FROM {records}
        WHERE {expand_template("isfinite($)", DOUBLE_COLUMNS, " AND ")} AND {expand_template("$::VARCHAR <> '?'", CATEGORICAL_FEATURES, " AND ")}
    ),
    kept AS (SELECT * FROM clean WHERE is_kept)
    """


MODELLING_COLUMNS = ", ".join(
    [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "claim_amount", "claim"]
)

_PREPARATION_CTES = preparation_ctes("vehicle_claims")
_IS_MISSING = {
    name: (
        f"NOT coalesce(isfinite({name}), false)"
        if name in DOUBLE_COLUMNS
        else f"coalesce({name}::VARCHAR = '?', true)"
    )
    for name in COLUMNS
}


def _level_ctes(rows: str, names: Iterable[str] = CATEGORICAL_FEATURES) -> str:
    """Definitions of the numbered ``levels`` of ``rows``, and of one row that lists them per category."""
    counts = f"SELECT '$' AS column_name, $ AS level_name, count(*) AS n_rows FROM {rows} WHERE $ <> '?' GROUP BY $"
    in_order = "coalesce(list(level_name ORDER BY level_index) FILTER (column_name = '$'), []) AS $_levels"
    return f"""
    levels AS (
        SELECT *, (rank() OVER (PARTITION BY column_name ORDER BY n_rows DESC, level_name) - 1)::INT AS level_index
        FROM ({union(counts, names)})
    ),
    known AS (SELECT {expand_template(in_order, names)} FROM levels)
    """


_INDICATORS = "list_transform($_levels, lambda level: (level = $)::DOUBLE)"

CSV_FIELDS = r"""
    fields AS (
        SELECT line_id, lower(texts[1]) = 'row_id' AS is_header, texts
        FROM (
            SELECT line_id, list_transform(
                regexp_extract_all(raw_line || ',', '("[^"]*"|[^,]*),', 1),
                lambda text: nullif(regexp_replace(text, '^"(.*)"$', '\1'), '')
            ) AS texts
            FROM claim_lines
        )
    )
"""
INTEGER = " *[+-]?[0-9]+ *"
DECIMAL = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

INFERRED_SCHEMA = f"""
WITH {CSV_FIELDS},
header AS (SELECT texts AS names FROM fields WHERE is_header ORDER BY line_id LIMIT 1),
data AS (SELECT texts FROM fields, header WHERE is_header IS NOT TRUE AND len(texts) = len(names)),
types AS (
    SELECT position, CASE
        WHEN bool_and(regexp_full_match(text, '{INTEGER}') AND try_cast(text AS INT) IS NOT NULL) THEN 'int'
        WHEN bool_and(regexp_full_match(text, '{INTEGER}') AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(text, '{DECIMAL}') AND isfinite(try_cast(text AS DOUBLE)) IS TRUE) THEN 'double'
    END AS type_name
    FROM (SELECT unnest(texts) AS text, generate_subscripts(texts, 1) AS position FROM data)
    WHERE text IS NOT NULL
    GROUP BY position
)
SELECT (position - 1)::INT AS column_index, column_name, coalesce(type_name, 'string') AS type_name,
    (SELECT count(*) FROM data) AS n_rows, len(names)::INT AS n_cols
FROM (SELECT names, unnest(names) AS column_name, generate_subscripts(names, 1) AS position FROM header)
LEFT JOIN types USING (position)
"""

LATEST_VERSIONS = """
    current AS (
        SELECT * FROM claim_feed WHERE row_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC NULLS LAST, delivery_id DESC) = 1
    )
"""

MERGED_RECORDS = f"""
WITH {LATEST_VERSIONS}
SELECT *, 'kept' AS origin FROM vehicle_claims ANTI JOIN current USING (row_id)
UNION ALL
SELECT {expand_template("$", COLUMNS)}, if(row_id IN (SELECT row_id FROM vehicle_claims), 'updated', 'inserted') FROM current
"""

TABLE_SHAPE = f"""
SELECT (list_position({COLUMNS}, column_name) - 1)::INT AS column_index, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS type_name,
    (SELECT count(*) FROM vehicle_claims) AS n_rows, (count(*) OVER ())::INT AS n_cols
FROM (DESCRIBE vehicle_claims)
"""

_MISSING_PROFILE_TEMPLATE = """
    SELECT '$' AS column_name, count(*) AS n_rows, count(*) FILTER ($ IS NULL) AS n_null,
        count(*) FILTER ($::VARCHAR = '?') AS n_sentinel, n_null + n_sentinel AS n_missing,
        n_missing / nullif(n_rows, 0) AS missing_share
    FROM vehicle_claims
"""
MISSING_PROFILE = union(_MISSING_PROFILE_TEMPLATE, COLUMNS)

_SUMMARY_TEMPLATE = """
    SELECT '$' AS column_name, count(*) AS n_values, avg($::DOUBLE) AS mean_value,
        stddev_samp($::DOUBLE) AS stddev_value, min($::DOUBLE) AS min_value, max($::DOUBLE) AS max_value
    FROM vehicle_claims WHERE isfinite($::DOUBLE)
"""
COLUMN_SUMMARIES = union(_SUMMARY_TEMPLATE, NUMERIC_COLUMNS)

SCREENING_VERDICTS = f"""
SELECT column_name, missing_share, n_levels, correlation, CASE
    WHEN column_name IN ('row_id', 'household_id', 'vehicle') THEN 'identifier'
    WHEN missing_share > 0.35 THEN 'sparse'
    WHEN n_levels > 32 THEN 'wide'
    WHEN column_name IN {tuple(DOUBLE_COLUMNS)} AND coalesce(abs(correlation) < 0.01, true) THEN 'weak'
    ELSE 'keep'
END AS verdict
FROM ({MISSING_PROFILE})
LEFT JOIN (
    {union("SELECT '$' AS column_name, count(DISTINCT nullif($, '?')) AS n_levels FROM vehicle_claims", STRING_COLUMNS)}
) USING (column_name)
LEFT JOIN (
    {union(f"SELECT '$' AS column_name, {correlation('x', 'y')} AS correlation FROM {finite_pairs('$')}", DOUBLE_COLUMNS)}
) USING (column_name)
WHERE column_name <> 'claim_amount'
"""

_CANDIDATE_COLUMNS = COLUMNS[3:-1]
SCREENED_RECORDS = f"""
WITH survivors AS (SELECT coalesce(list(column_name), []) AS names FROM ({SCREENING_VERDICTS}) WHERE verdict = 'keep')
SELECT row_id,
    list_filter(
        [{expand_template("if('$' IN names, '$=' || $, NULL)", (name for name in _CANDIDATE_COLUMNS if name not in DOUBLE_COLUMNS))}],
        lambda cell: cell IS NOT NULL
    ) AS categories,
    list_filter([{expand_template("if('$' IN names, $, NULL)", DOUBLE_COLUMNS)}], lambda cell: cell IS NOT NULL) AS measures,
    claim_amount, (claim_amount <> 0)::DOUBLE AS claim
FROM vehicle_claims, survivors
WHERE isfinite(claim_amount) AND {" AND ".join(f"NOT ('{name}' IN names AND {_IS_MISSING[name]})" for name in _CANDIDATE_COLUMNS)}
"""

_ROW_LOSS_TEMPLATE = f"""
    SELECT '$' AS column_name, '$' IN {tuple(CATEGORICAL_FEATURES + DOUBLE_COLUMNS)} AS is_required,
        count(*) FILTER ($) AS n_missing,
        count(*) FILTER ($ AND n_gaps = ('$' IN {tuple(CATEGORICAL_FEATURES + DOUBLE_COLUMNS)})::INT) AS n_lost,
        count(*) FILTER (n_gaps = 0) AS n_clean
    FROM gaps
"""
ROW_LOSS = f"""
WITH gaps AS (
    SELECT *, {expand_template("$::INT", CATEGORICAL_FEATURES + DOUBLE_COLUMNS, " + ")} AS n_gaps
    FROM (SELECT {", ".join(f"{is_gap} AS {name}" for name, is_gap in _IS_MISSING.items())} FROM vehicle_claims)
)
{union(_ROW_LOSS_TEMPLATE, COLUMNS)}
"""

TARGET_CORRELATIONS = f"""
WITH {_PREPARATION_CTES}
SELECT *, (row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, column_name))::INT AS corr_rank
FROM ({union(f"SELECT '$' AS column_name, {correlation('$', 'claim_amount')} AS correlation FROM clean", DOUBLE_COLUMNS)})
"""

CORRELATION_MATRIX = f"WITH {_PREPARATION_CTES}" + " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows, {correlation(a, b)} AS correlation FROM clean"
    for a in DOUBLE_COLUMNS
    for b in DOUBLE_COLUMNS
)

CLASS_BALANCE = f"""
WITH {_PREPARATION_CTES}
SELECT stage, claim::INT AS claim, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY stage) AS class_share
FROM (
    SELECT 'clean' AS stage, claim FROM clean
    UNION ALL SELECT 'rebalanced', claim FROM kept
    UNION ALL SELECT split, claim FROM kept
)
GROUP BY stage, claim
"""

NULLIFIED_RECORDS = f"""SELECT * REPLACE ({expand_template("nullif($, '?') AS $", STRING_COLUMNS)}) FROM vehicle_claims"""

CLEAN_RECORDS = (
    f"WITH {_PREPARATION_CTES} SELECT row_id, {MODELLING_COLUMNS} FROM clean"
)

NONZERO_NUMBERS = f"SELECT {expand_template('$', NUMERIC_COLUMNS)} FROM vehicle_claims WHERE claim_amount <> 0 AND NOT isnan(claim_amount)"

PREPARED_RECORDS = (
    f"WITH {_PREPARATION_CTES} SELECT row_id, split, {MODELLING_COLUMNS} FROM kept"
)

SPLIT_PREVIEW = f"{PREPARED_RECORDS} QUALIFY row_number() OVER (PARTITION BY split ORDER BY row_id) <= 5"

PREPARED_WITH_NATURAL_TEST = f"""
WITH {_PREPARATION_CTES} SELECT row_id, split, {MODELLING_COLUMNS} FROM clean WHERE is_training OR split = 'test'
"""

CATEGORY_INDEX = (
    f"WITH {_PREPARATION_CTES}, {_level_ctes('clean')} SELECT * FROM levels"
)

ONE_HOT_CATEGORIES = f"""
WITH {_PREPARATION_CTES}, {_level_ctes("clean")}
SELECT row_id, {expand_template(f"array_pop_back({_INDICATORS}) AS $_ohe", CATEGORICAL_FEATURES)} FROM clean, known
"""

LINEAR_FEATURES = f"""
WITH {_PREPARATION_CTES}, {_level_ctes("(SELECT * FROM clean WHERE is_training)")}
SELECT row_id, is_training, flatten([{expand_template(_INDICATORS, CATEGORICAL_FEATURES)}, [{expand_template("$", NUMERIC_FEATURES)}]]) AS features
FROM clean, known
"""

TREE_FEATURES = f"""
WITH {_PREPARATION_CTES}, {_level_ctes("(SELECT * FROM clean WHERE is_training)")}
SELECT row_id, is_training,
    [{expand_template("coalesce(list_position($_levels, $) - 1, len($_levels))", CATEGORICAL_FEATURES)}, {expand_template("$", NUMERIC_FEATURES)}] AS features
FROM clean, known
"""

UNSEEN_LEVELS = f"""
WITH {_PREPARATION_CTES},
stored AS ({union("SELECT '$' AS column_name, $ AS level_name, is_training, claim_amount FROM clean", CATEGORICAL_FEATURES)}),
incoming AS ({union("SELECT '$' AS column_name, $::VARCHAR AS level_name, delivery_id FROM claim_feed", CATEGORICAL_FEATURES)}),
known AS (
    SELECT 'gate' AS model, * FROM stored WHERE is_training
    UNION ALL SELECT 'size', * FROM stored WHERE is_training AND claim_amount > 0
),
counts AS (
    SELECT unnest(['gate', 'size']) AS model, column_name, level_name,
        count(is_training) AS n_rows, count(DISTINCT delivery_id) AS n_deliveries
    FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM incoming WHERE level_name <> '?')
    GROUP BY column_name, level_name
)
SELECT * FROM counts ANTI JOIN known USING (model, column_name, level_name)
"""

_WIDE_CATEGORICAL_FEATURES = [
    *CATEGORICAL_FEATURES,
    "blind_make",
    "blind_model",
    "blind_submodel",
]
SPARSE_FEATURES = f"""
WITH {_PREPARATION_CTES}, {_level_ctes("(SELECT * FROM clean WHERE is_training)", _WIDE_CATEGORICAL_FEATURES)},
slots AS (
    SELECT *, (rank() OVER (ORDER BY list_position({_WIDE_CATEGORICAL_FEATURES + NUMERIC_FEATURES}, column_name), level_index) - 1)::INT AS slot
    FROM (FROM levels UNION ALL BY NAME SELECT unnest({NUMERIC_FEATURES}) AS column_name, '' AS level_name)
),
cells(row_id, column_name, level_name, value) AS (
    {union("SELECT row_id, '$', $, 1 FROM clean", _WIDE_CATEGORICAL_FEATURES)}
    UNION ALL {union("SELECT row_id, '$', '', $ FROM clean WHERE $ <> 0", NUMERIC_FEATURES)}
),
vectors AS (
    SELECT row_id, list(slot ORDER BY slot) AS slots, list(value ORDER BY slot) AS slot_values
    FROM cells JOIN slots USING (column_name, level_name) GROUP BY row_id
)
SELECT row_id, is_training, (SELECT count(*)::INT FROM slots) AS n_slots, coalesce(vectors.slots, []) AS slots,
    coalesce(slot_values, []) AS slot_values
FROM clean LEFT JOIN vectors USING (row_id)
"""

FILE_AUDIT = f"""
WITH {CSV_FIELDS},
lines AS (
    SELECT file_name, line_id, CASE WHEN trim(raw_line, ' ') <> '' THEN texts END AS texts
    FROM claim_lines JOIN fields USING (line_id)
),
headers AS (
    SELECT file_name, coalesce([coalesce(name, '') FOR name IN arg_min(texts, line_id)], []) AS column_names,
        min(line_id) FILTER (texts IS NOT NULL) AS header_id
    FROM lines GROUP BY file_name
)
SELECT file_name, column_names, count(*) OVER (PARTITION BY column_names) AS n_same_header, count(*) AS n_lines,
    count(*) FILTER (texts IS NULL) AS n_blank,
    count(*) FILTER (len(texts) = len(column_names) AND line_id > header_id) AS n_fitting,
    count(*) FILTER (len(texts) < len(column_names)) AS n_short,
    count(*) FILTER (len(texts) > len(column_names)) AS n_long
FROM lines JOIN headers USING (file_name) GROUP BY file_name, column_names
"""
