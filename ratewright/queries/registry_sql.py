"""DuckDB reference SQL for the registry queries."""

from ratewright.queries.inputs_sql import (
    PRODUCTION_CTE,
    LATEST_METRICS_CTE,
    json_number,
    json_object,
)

TRACKING_TABLE = f"""
WITH {LATEST_METRICS_CTE},
runs AS (SELECT *, {json_object("params_json")} AS params FROM training_runs),
metrics AS (
    SELECT run_id, max(metric_value) FILTER (metric_name = 'rmse') AS rmse,
           max(metric_value) FILTER (metric_name = 'mae') AS mae, max(metric_value) FILTER (metric_name = 'r2') AS r2,
           max(metric_value) FILTER (metric_name = 'inference_latency_ms') AS inference_latency_ms
    FROM recorded GROUP BY run_id)
SELECT run_id, model_name, model_family, run_status, dataset_hash, {json_number("params", "alpha")} AS alpha,
       {json_number("params", "n_estimators", "INT")} AS n_estimators,
       {json_number("params", "max_depth", "INT")} AS max_depth,
       {json_number("params", "learning_rate")} AS learning_rate,
       rmse, mae, r2, inference_latency_ms, coalesce(inference_latency_ms > 200, false) AS too_slow
FROM runs LEFT JOIN metrics USING (run_id)
"""

LEADERBOARD = f"""
WITH {LATEST_METRICS_CTE},
best AS (
    SELECT model_name, model_family, count(*) AS runs, first(run_id ORDER BY rmse, started_at, run_id) AS best_run_id,
           min(rmse) AS best_rmse
    FROM training_runs JOIN recorded_rmse USING (run_id) WHERE run_status = 'FINISHED' GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY model_name ORDER BY best_rmse, model_family))::INT AS family_rank FROM best
"""

VERSIONS_AFTER_REGISTRATION = f"""
WITH {LATEST_METRICS_CTE}
SELECT model_name, version_no, run_id, false AS is_new FROM model_versions
UNION ALL
SELECT model_name,
       (SELECT coalesce(max(version_no), 0) FROM model_versions v WHERE v.model_name = r.model_name)
       + row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id), run_id, true
FROM training_runs r SEMI JOIN recorded_rmse USING (run_id) ANTI JOIN model_versions USING (run_id)
WHERE run_status = 'FINISHED'
"""

STAGES_AFTER_PROMOTION = f"""
WITH {LATEST_METRICS_CTE}, {PRODUCTION_CTE},
versions AS (
    SELECT v.model_name, v.version_no, rmse, p.version_no IS NOT NULL AS was_production
    FROM model_versions v LEFT JOIN recorded_rmse USING (run_id)
    LEFT JOIN production_versions p ON p.model_name = v.model_name AND p.version_no = v.version_no),
winners AS (
    SELECT model_name, first(version_no ORDER BY rmse NULLS LAST, was_production DESC, version_no DESC) AS winner
    FROM versions WHERE rmse IS NOT NULL OR was_production GROUP BY model_name)
SELECT versions.*, CASE WHEN version_no = winner THEN 'Production' WHEN was_production THEN 'Archived' ELSE 'None' END
       AS stage
FROM versions LEFT JOIN winners USING (model_name)
"""

MODEL_CARDS = f"""
WITH {LATEST_METRICS_CTE}, {PRODUCTION_CTE}
SELECT model_name, coalesce(version_no::VARCHAR, 'none') AS model_version,
       if(version_no IS NULL, 'not loaded', 'Production') AS model_stage, rmse
FROM (SELECT DISTINCT model_name FROM model_versions) LEFT JOIN production_versions USING (model_name)
LEFT JOIN recorded_rmse USING (run_id)
"""

PRODUCTION_PERIODS = """
WITH changes AS (
    SELECT model_name, changed_at, version_no FROM alias_changes WHERE alias_name = 'production'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY model_name, changed_at)),
ended AS (
    SELECT *, (
        SELECT min(changed_at) FROM changes later
        WHERE later.model_name = c.model_name AND later.changed_at > c.changed_at
          AND later.version_no IS DISTINCT FROM c.version_no) AS valid_to
    FROM changes c)
SELECT model_name, min(changed_at) AS valid_from, valid_to, version_no, run_id
FROM ended JOIN model_versions USING (model_name, version_no) GROUP BY ALL
"""
