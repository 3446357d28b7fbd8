"""Common table expressions and SQL fragments shared by the DuckDB reference queries.

They are kept simple and independent of the Spark implementation so that they can be used to verify it.
"""

FEATURES = "age, sex, bmi, children, smoker, region_northwest, region_southeast, region_southwest"
FEATURE_NAMES = FEATURES.split(", ")

ENCODED_FEATURES = """
    age::INT AS age, CASE sex WHEN 'female' THEN 1 WHEN 'male' THEN 0 END AS sex,
    CASE WHEN isfinite(bmi) THEN bmi END AS bmi, children::INT AS children,
    CASE smoker WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS smoker,
    coalesce(region = 'northwest', false)::INT AS region_northwest,
    coalesce(region = 'southeast', false)::INT AS region_southeast,
    coalesce(region = 'southwest', false)::INT AS region_southwest
"""

IS_VALID_RECORD = """coalesce(
    age IS NOT NULL AND children IS NOT NULL AND isfinite(bmi) AND isfinite(charges)
    AND sex IN ('male', 'female') AND smoker IN ('yes', 'no')
    AND region IN ('northeast', 'northwest', 'southeast', 'southwest'), false)
"""

RULES_CTE = """
rules(place, column_name, low, high, allowed) AS (VALUES
    (1, 'age', 18, 100, NULL), (2, 'sex', NULL, NULL, ['male', 'female']), (3, 'bmi', 10, 60, NULL),
    (4, 'children', 0, 10, NULL), (5, 'smoker', NULL, NULL, ['yes', 'no']),
    (6, 'region', NULL, NULL, ['northeast', 'northwest', 'southeast', 'southwest']), (7, 'charges', 0, 200000, NULL))
"""

VALID_INITIAL_CTE = f"""
sound_initial AS (SELECT record_id, broker_id, {ENCODED_FEATURES}, charges FROM initial_policies WHERE {IS_VALID_RECORD})
"""
HOLDOUT_CTE = f"holdout AS (SELECT record_id, broker_id, batch_no, {ENCODED_FEATURES}, charges FROM holdout_policies)"
VALID_HOLDOUT_CTE = f"sound_holdout AS (SELECT record_id, batch_no, {ENCODED_FEATURES}, charges FROM holdout_policies WHERE {IS_VALID_RECORD})"

PROCESSED_CTE = f"""{VALID_INITIAL_CTE},
quartiles AS (SELECT quantile_cont(bmi, [0.25, 0.75]) b, quantile_cont(charges, [0.25, 0.75]) c FROM sound_initial),
fences AS (
    SELECT b[1] - 1.5 * (b[2] - b[1]) bmi_low, b[2] + 1.5 * (b[2] - b[1]) bmi_high,
           c[1] - 1.5 * (c[2] - c[1]) charges_low, c[2] + 1.5 * (c[2] - c[1]) charges_high
    FROM quartiles),
processed AS (
    SELECT * REPLACE (
        least(greatest(bmi, (SELECT bmi_low FROM fences)), (SELECT bmi_high FROM fences)) AS bmi,
        least(greatest(charges, (SELECT charges_low FROM fences)), (SELECT charges_high FROM fences)) AS charges)
    FROM sound_initial)
"""

SPLIT_CTE = f"""{PROCESSED_CTE},
divided AS (
    SELECT *, if(row_number() OVER (ORDER BY md5('42|' || record_id)) <= ceil(count(*) OVER () / 5), 'test', 'train')
              AS split
    FROM processed)
"""

CALLS_CTE = "calls AS (SELECT DISTINCT ON (prediction_id) * FROM serving_log)"

LATEST_METRICS_CTE = """
recorded AS (
    SELECT run_id, metric_name, metric_value FROM run_metrics WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_value DESC) = 1),
recorded_rmse AS (SELECT run_id, metric_value AS rmse FROM recorded WHERE metric_name = 'rmse')
"""

PRODUCTION_CTE = """
last_changes AS (
    SELECT model_name, version_no FROM alias_changes WHERE alias_name = 'production'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY changed_at DESC, change_id DESC) = 1),
production_versions AS (SELECT * FROM model_versions JOIN last_changes USING (model_name, version_no)),
production_model AS (
    SELECT * FROM production_versions JOIN stored_models USING (run_id) WHERE model_name = 'charge_model')
"""

RISK_TIER = """CASE WHEN predicted_charge < 8000 THEN 'Low Risk' WHEN predicted_charge < 20000 THEN 'Medium Risk'
                    ELSE 'High Risk' END"""


def parse_number_expr(text_expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text_expr}, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
                     THEN coalesce(try_cast({text_expr} AS DOUBLE), 'inf'::DOUBLE) END"""


def json_object(text_expr: str) -> str:
    """Build an expression that returns the text if it is a single strict JSON object, otherwise NULL.

    NaN, Infinity and trailing commas are rejected explicitly because DuckDB accepts them.
    """
    without_strings = rf"""regexp_replace({text_expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN NOT json_valid({text_expr}) THEN NULL
                     WHEN regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]') THEN NULL
                     WHEN json_type({text_expr}) = 'OBJECT' THEN {text_expr} END"""


def json_number(json_expr: str, path: str, sql_type: str = "DOUBLE") -> str:
    number = f"try_cast(json_extract_string({json_expr}, '$.{path}') AS DOUBLE)"
    integer_check = "true" if sql_type == "DOUBLE" else f"{number} = floor({number})"
    is_number = f"json_type({json_expr}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} AND {integer_check} THEN try_cast({number} AS {sql_type}) END"


VALID_POSTS_CTE = f"""
valid_posts AS (
    SELECT * FROM feedback_posts
    WHERE prediction_id IS NOT NULL AND isfinite(actual_charge) AND actual_charge >= 0
      AND isfinite(predicted_charge) AND predicted_charge >= 0 AND {json_object("input_features")} IS NOT NULL)
"""


def body_validation_ctes(table: str, key_col: str, body_col: str) -> str:
    """Build the CTEs that validate request bodies.

    ``fields`` holds each input field with its rejection reason, if any. ``accepted`` holds the features of valid bodies.
    """
    return f"""{RULES_CTE},
bodies AS (SELECT DISTINCT {key_col}, {json_object(body_col)} AS body FROM {table}),
members AS (
    SELECT *, json_type(body, '$.' || column_name) AS kind, json_extract_string(body, '$.' || column_name) AS word
    FROM bodies JOIN rules ON column_name <> 'charges'),
fields AS (
    SELECT *, {parse_number_expr("word")} AS amount, CASE
        WHEN kind IS NULL THEN 'missing'
        WHEN allowed IS NOT NULL THEN
            CASE WHEN kind <> 'VARCHAR' THEN 'wrong_type' WHEN lower(word) NOT IN allowed THEN 'not_allowed' END
        WHEN amount IS NULL OR (column_name <> 'bmi' AND amount <> floor(amount)) THEN 'wrong_type'
        WHEN amount NOT BETWEEN low AND high THEN 'out_of_range' END AS reason
    FROM members),
inputs AS (
    SELECT {key_col}, max(amount) FILTER (place = 1) age, max(lower(word)) FILTER (place = 2) sex,
           max(amount) FILTER (place = 3) bmi, max(amount) FILTER (place = 4) children,
           max(lower(word)) FILTER (place = 5) smoker, max(lower(word)) FILTER (place = 6) region
    FROM fields GROUP BY {key_col} HAVING count(reason) = 0),
accepted AS (SELECT {key_col}, {ENCODED_FEATURES} FROM inputs)
"""


REQUESTS_CTE = body_validation_ctes("predict_requests", "request_id", "request_body")


def unpivot_sql(
    table: str, id_cols: str = "NULL AS nothing", value_cols: str = FEATURES
) -> str:
    """Build a subquery that unpivots ``value_cols`` of ``table`` into ``id_cols``, ``feature`` and the value ``x``."""
    selects = (
        f"SELECT {id_cols}, '{name}' AS feature, {name}::DOUBLE AS x FROM {table}"
        for name in value_cols.split(", ")
    )
    return f"({' UNION ALL '.join(selects)})"
