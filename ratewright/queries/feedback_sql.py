"""DuckDB reference SQL for the feedback queries."""

from ratewright.queries.inputs_sql import (
    CALLS_CTE,
    FEATURES,
    LATEST_METRICS_CTE,
    VALID_POSTS_CTE,
    body_validation_ctes,
)

_IS_LATEST = "row_number() OVER (PARTITION BY prediction_id ORDER BY received_at DESC, post_id DESC) = 1"

DAILY_ACCURACY = f"""
WITH {VALID_POSTS_CTE}, errors AS (SELECT received_at::DATE AS day, predicted_charge - actual_charge AS e FROM valid_posts)
SELECT day AS received_on, count(*) AS posts, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e) AS bias,
       (SELECT avg(abs(week.e)) FROM errors AS week WHERE week.day BETWEEN errors.day - 6 AND errors.day) AS mae_7d
FROM errors GROUP BY day
"""

POST_OUTCOMES = f"""
WITH {CALLS_CTE}, {VALID_POSTS_CTE}
SELECT post_id,
       CASE WHEN is_valid IS NULL THEN 'invalid'
            WHEN served_at IS NULL THEN 'unknown_prediction' WHEN http_status <> 200 THEN 'not_answered'
            WHEN received_at < served_at THEN 'before_prediction' ELSE 'matched' END AS outcome,
       if(outcome = 'matched', c.model_version, NULL) AS model_version,
       if(outcome = 'matched' AND isfinite(c.predicted_charge), p.predicted_charge - c.predicted_charge, NULL)
       AS charge_gap
FROM feedback_posts p LEFT JOIN calls c USING (prediction_id)
LEFT JOIN (SELECT post_id, true AS is_valid FROM valid_posts) USING (post_id)
"""

DAILY_COVERAGE = f"""
WITH {CALLS_CTE}, {VALID_POSTS_CTE},
per_call AS (
    SELECT served_at, count(post_id) AS n, (epoch_us(min(received_at)) - epoch_us(served_at)) / 3600e6 AS wait
    FROM calls c LEFT JOIN valid_posts p ON p.prediction_id = c.prediction_id AND received_at >= served_at
    WHERE http_status = 200 GROUP BY c.prediction_id, served_at)
SELECT served_at::DATE AS served_on, count(*) AS predictions, count(wait) AS with_feedback, sum(n)::BIGINT AS posts,
       count(wait) / count(*) AS coverage, avg(wait) AS mean_wait_hours
FROM per_call GROUP BY served_on
"""

LABELLED_RECORDS = f"""
WITH {VALID_POSTS_CTE}, {body_validation_ctes("valid_posts", "post_id", "input_features")}
SELECT prediction_id, post_id, {FEATURES}, actual_charge AS charges
FROM valid_posts JOIN accepted USING (post_id) QUALIFY {_IS_LATEST}
"""

FEEDBACK_LOG = f"WITH {VALID_POSTS_CTE} SELECT *, abs(actual_charge - predicted_charge) AS error FROM valid_posts"

CURRENT_CHARGES = f"""
WITH {VALID_POSTS_CTE}
SELECT prediction_id, post_id, received_at, actual_charge, predicted_charge,
       count(*) OVER (PARTITION BY prediction_id) AS posts
FROM valid_posts QUALIFY {_IS_LATEST}
"""

FEEDBACK_PAIRS = f"""
WITH {CALLS_CTE}, {VALID_POSTS_CTE}
SELECT post_id, prediction_id, model_version, actual_charge, c.predicted_charge AS served_charge,
       abs(actual_charge - c.predicted_charge) AS error
FROM valid_posts JOIN calls c USING (prediction_id)
WHERE http_status = 200 AND isfinite(c.predicted_charge)
  AND served_at BETWEEN received_at - INTERVAL 7 DAYS AND received_at
"""

DECAY_BY_VERSION = f"""
WITH {CALLS_CTE}, {VALID_POSTS_CTE}, {LATEST_METRICS_CTE},
measured AS (
    SELECT model_version, count(*) AS labelled, sqrt(avg(pow(c.predicted_charge - actual_charge, 2))) AS rmse
    FROM (FROM valid_posts QUALIFY {_IS_LATEST}) JOIN calls c USING (prediction_id)
    WHERE http_status = 200 AND model_name = 'charge_model' AND model_version IS NOT NULL
      AND isfinite(c.predicted_charge)
    GROUP BY model_version),
baselines AS (
    SELECT version_no::VARCHAR AS model_version, rmse AS baseline_rmse
    FROM model_versions JOIN recorded_rmse USING (run_id) WHERE model_name = 'charge_model')
SELECT *, coalesce(baseline_rmse > 0 AND (rmse - baseline_rmse) / baseline_rmse * 100 > 10, false) AS degraded
FROM measured LEFT JOIN baselines USING (model_version)
"""

# Feedback posts that supply labels to the retraining loop, in arrival order.
SERVED_LABELS = f"""
WITH {CALLS_CTE}, {VALID_POSTS_CTE}, {body_validation_ctes("valid_posts", "post_id", "input_features")}
SELECT prediction_id, date_trunc('week', received_at)::DATE AS week, accepted.*, actual_charge AS charges
FROM valid_posts JOIN accepted USING (post_id) JOIN calls USING (prediction_id)
WHERE http_status = 200 AND received_at >= served_at ORDER BY received_at, post_id
"""
