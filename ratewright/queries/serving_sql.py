"""DuckDB reference SQL for the queries on prediction requests and the serving log."""

from ratewright.queries.inputs_sql import (
    CALLS_CTE,
    REQUESTS_CTE,
    RISK_TIER,
    VALID_POSTS_CTE,
)

REJECTED_FIELDS = f"""
WITH {REQUESTS_CTE}
SELECT request_id, column_name AS field, reason FROM fields WHERE body IS NOT NULL AND reason IS NOT NULL
UNION ALL SELECT request_id, 'body', 'malformed' FROM bodies WHERE body IS NULL
"""

SERVICE_COUNTERS = f"""
WITH {CALLS_CTE}, {VALID_POSTS_CTE}
SELECT 'prediction_requests_total' AS metric, count(*) AS total FROM calls WHERE http_status <> 422
UNION ALL SELECT 'prediction_errors_total', count(*) FROM calls WHERE http_status >= 500
UNION ALL SELECT 'prediction_rejections_total', count(*) FROM calls WHERE http_status = 422
UNION ALL SELECT 'feedback_submissions_total', count(*) FROM valid_posts
"""

METRIC_HISTOGRAMS = f"""
WITH {CALLS_CTE},
observations AS (
    SELECT unnest(['prediction_latency_seconds', 'predicted_cost_value']) AS metric,
           unnest([latency_ms / 1000, predicted_charge]) AS x
    FROM calls WHERE http_status = 200),
bounds AS (
    SELECT 'prediction_latency_seconds' AS metric,
           unnest(['0.001', '0.005', '0.01', '0.025', '0.05', '0.1', '0.2', '0.5', '1.0', '+Inf']) AS le
    UNION ALL
    SELECT 'predicted_cost_value', unnest(['1000', '5000', '10000', '20000', '30000', '50000', '100000', '+Inf']))
SELECT metric, le, count(*) FILTER (x <= le::DOUBLE) AS bucket_count, count(x) AS value_count,
       coalesce(sum(x), 0) AS value_sum
FROM bounds LEFT JOIN (FROM observations WHERE isfinite(x)) USING (metric) GROUP BY metric, le
"""

SCRAPE_WINDOWS = f"""
WITH {CALLS_CTE},
windows AS (
    SELECT time_bucket(INTERVAL 15 SECONDS, served_at) AS window_start, count(*) AS requests,
           count(*) FILTER (http_status >= 500) AS errors,
           avg(latency_ms) FILTER (http_status = 200 AND isfinite(latency_ms)) AS mean_latency_ms
    FROM calls WHERE http_status <> 422 GROUP BY window_start)
SELECT *, (sum(requests) OVER w)::BIGINT AS requests_total, (sum(errors) OVER w)::BIGINT AS errors_total
FROM windows WINDOW w AS (ORDER BY window_start)
"""

PREDICTION_CARDS = f"""
WITH {CALLS_CTE}
SELECT prediction_id, {RISK_TIER} AS risk_tier,
       if(predicted_charge < 0, '-$', '$') || format('{{:,}}', round(abs(predicted_charge))::HUGEINT) AS charge_text,
       replace(model_name, '_', ' ') AS model_label, 'v' || model_version AS version_label,
       coalesce(isfinite(latency_ms) AND latency_ms < 200, false) AS latency_ok
FROM calls WHERE http_status = 200 AND isfinite(predicted_charge)
"""

_IMPACT_ENTRIES_CTE = f"""{CALLS_CTE},
listed AS (
    SELECT prediction_id, coalesce(model_version, 'unknown') AS model_version,
           generate_subscripts(feature_importance, 1) AS place, unnest(feature_importance, recursive := true)
    FROM calls WHERE http_status = 200),
entries AS (FROM listed WHERE isfinite(impact))
"""

RANKED_IMPACTS = f"""
WITH {_IMPACT_ENTRIES_CTE},
labels(feature, shown) AS (VALUES
    ('age', 'Age'), ('sex', 'Sex'), ('bmi', 'BMI'), ('children', 'Children'), ('smoker', 'Smoker'),
    ('region_northwest', 'Region NW'), ('region_southeast', 'Region SE'), ('region_southwest', 'Region SW'))
SELECT prediction_id, (row_number() OVER (PARTITION BY prediction_id ORDER BY abs(impact) DESC, place))::INT
       AS impact_rank,
       coalesce(shown, feature) AS label, floor(impact) + (impact - floor(impact) >= 0.5)::INT AS dollars
FROM entries LEFT JOIN labels USING (feature)
"""

CHART_LABELS = f"""
WITH {_IMPACT_ENTRIES_CTE},
rounded AS (SELECT *, floor(impact)::HUGEINT + (impact - floor(impact) >= 0.5)::INT AS dollars FROM entries)
SELECT prediction_id,
       string_agg(if(dollars < 0, '-$', '+$') || format('{{:,}}', abs(dollars)), '; ' ORDER BY abs(impact) DESC, place)
       AS impacts_text,
       '$' || floor((min(dollars) + 500) / 1000)::HUGEINT || 'k' AS lowest_text,
       '$' || floor((max(dollars) + 500) / 1000)::HUGEINT || 'k' AS highest_text
FROM rounded GROUP BY prediction_id
"""

IMPORTANCE_BY_VERSION = f"""
WITH {_IMPACT_ENTRIES_CTE},
explained AS (FROM entries WHERE feature IS NOT NULL QUALIFY bool_or(impact <> 0) OVER (PARTITION BY prediction_id))
SELECT model_version, feature, count(*) AS entries, avg(abs(impact)) AS mean_abs_impact, avg(impact) AS mean_impact,
       (row_number() OVER (PARTITION BY model_version ORDER BY avg(abs(impact)) DESC, feature))::INT AS importance_rank
FROM explained GROUP BY model_version, feature
"""

RISK_TIERS_BY_BMI_BAND = f"""
WITH {CALLS_CTE},
labelled AS (
    SELECT predicted_charge, {RISK_TIER} AS risk_tier,
           CASE WHEN NOT coalesce(isfinite(inputs.bmi), false) THEN 'Unknown' WHEN inputs.bmi < 18.5 THEN 'Underweight'
                WHEN inputs.bmi < 25 THEN 'Normal' WHEN inputs.bmi < 30 THEN 'Overweight' ELSE 'Obese' END AS bmi_band
    FROM calls WHERE http_status = 200 AND isfinite(predicted_charge))
SELECT bmi_band, risk_tier, count(*) AS predictions, count(*) / sum(count(*)) OVER (PARTITION BY bmi_band) AS share,
       avg(predicted_charge) AS mean_charge
FROM labelled GROUP BY bmi_band, risk_tier
"""

LATENCY_REPORT = f"""
WITH {CALLS_CTE}
SELECT served_at::DATE AS served_on, coalesce(model_version, 'unknown') AS model_version, count(*) AS calls,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms,
       count(*) FILTER (latency_ms > 200) AS slow_calls, avg(latency_ms) > 200 AS breached
FROM calls WHERE http_status = 200 AND isfinite(latency_ms) GROUP BY 1, 2
"""

SERVED_VERSION_AUDIT = f"""
WITH {CALLS_CTE},
aliased AS (
    SELECT *, (
        SELECT first(version_no ORDER BY changed_at DESC, change_id DESC) FROM alias_changes a
        WHERE a.model_name = calls.model_name AND alias_name = 'production' AND changed_at <= served_at) AS version_no
    FROM calls WHERE http_status = 200 AND model_name = 'charge_model')
SELECT served_at::DATE AS served_on, coalesce(model_version, 'unknown') AS served_version,
       v.version_no AS production_version, count(*) AS calls,
       served_version IS DISTINCT FROM production_version::VARCHAR AS is_stale
FROM aliased LEFT JOIN model_versions v USING (model_name, version_no) GROUP BY 1, 2, 3
"""
