"""DuckDB reference SQL for the data quality and outlier queries."""

from ratewright.queries.inputs_sql import (
    PROCESSED_CTE,
    RULES_CTE,
    VALID_INITIAL_CTE,
    unpivot_sql,
)

_VALIDATION_CTE = f"""{RULES_CTE},
checks AS (
    SELECT *, 'missing' AS check_name, 'error' AS severity FROM rules
    UNION ALL SELECT *, if(allowed IS NULL, 'range', 'category'), if(allowed IS NULL, 'warn', 'error') FROM rules),
policies AS (
    SELECT 'initial' AS dataset, * FROM initial_policies
    UNION ALL BY NAME SELECT 'holdout' AS dataset, * FROM holdout_policies),
findings AS (
    SELECT *, [age, NULL, bmi, children, NULL, NULL, charges][place] AS amount,
           [NULL, sex, NULL, NULL, smoker, region][place] AS word,
           coalesce(CASE check_name WHEN 'missing' THEN word IS NULL AND NOT coalesce(isfinite(amount), false)
                                    WHEN 'range' THEN isfinite(amount) AND amount NOT BETWEEN low AND high
                                    ELSE word NOT IN allowed END, false) AS fails
    FROM policies JOIN checks ON true)
"""

QUALITY_REPORT = f"""
WITH {_VALIDATION_CTE}, datasets AS (SELECT unnest(['initial', 'holdout']) AS dataset, * FROM checks)
SELECT dataset, column_name, check_name, severity, count(*) FILTER (fails) AS failed_rows, count(fails) AS total_rows
FROM datasets LEFT JOIN findings USING (dataset, column_name, check_name, severity) GROUP BY ALL
"""

UNEXPECTED_CATEGORIES = f"""
WITH {_VALIDATION_CTE}
SELECT dataset, column_name, word AS found, count(*) AS records, count(DISTINCT broker_id) AS brokers,
       bool_or(lower(word) IN allowed) AS case_only
FROM findings WHERE fails AND check_name = 'category' GROUP BY ALL
"""

RECORDS_WITH_FAILED_CHECKS = f"""
WITH {_VALIDATION_CTE}, failed AS (SELECT *, column_name || ':' || check_name AS finding FROM findings WHERE fails)
SELECT record_id, coalesce(string_agg(finding, ',' ORDER BY place) FILTER (severity = 'error'), '') AS errors,
       coalesce(string_agg(finding, ',' ORDER BY place) FILTER (severity = 'warn'), '') AS warnings,
       if(bool_or(severity = 'error'), 'quarantine', 'keep') AS action
FROM failed WHERE dataset = 'holdout' GROUP BY record_id
"""

OUTLIER_VALUES = f"""
WITH {PROCESSED_CTE}
SELECT record_id, feature AS column_name, raw.x AS original, if(raw.x < clipped.x, 'low', 'high') AS side,
       clipped.x AS capped
FROM {unpivot_sql("sound_initial", "record_id", "bmi, charges")} raw
JOIN {unpivot_sql("processed", "record_id", "bmi, charges")} clipped USING (record_id, feature)
WHERE raw.x <> clipped.x
"""

OUTLIER_BOUNDS_BY_BROKER = f"""
WITH {VALID_INITIAL_CTE}, amounts AS {unpivot_sql("sound_initial", "broker_id", "bmi, charges")},
fences AS (
    SELECT broker_id, feature, count(*) AS records, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM amounts GROUP BY broker_id, feature)
SELECT broker_id, feature AS column_name, records, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (x < lower_fence) AS below, count(*) FILTER (x > upper_fence) AS above
FROM amounts JOIN fences USING (broker_id, feature) GROUP BY ALL
"""
