"""DuckDB reference SQL for the drift queries."""

from ratewright.queries.inputs_sql import (
    CALLS_CTE,
    ENCODED_FEATURES,
    HOLDOUT_CTE,
    PROCESSED_CTE,
    REQUESTS_CTE,
    unpivot_sql,
)


def _drift_ctes(baseline: str, current: str) -> str:
    """Build the ``counts`` (per bin) and ``scores`` CTEs from two long-format inputs with an ``owner`` column.

    Bin edges are computed per ``owner``, and each ``part`` of ``current`` is compared with that owner's baseline.
    """
    return f"""
old_values AS (SELECT * FROM {baseline} WHERE isfinite(x)),
new_values AS {current},
spans AS (
    SELECT owner, feature, count(*) AS old_rows, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
           max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM old_values GROUP BY owner, feature),
bins AS (
    SELECT *, low + bin_no * ((high - low) / 10) AS lower_edge,
           if(bin_no = 9, high, low + (bin_no + 1) * ((high - low) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(10))::INT AS bin_no FROM spans)),
old_counts AS (
    SELECT owner, feature, bin_no, count(*) AS n FROM old_values JOIN bins USING (owner, feature)
    WHERE x >= lower_edge AND (x < upper_edge OR (bin_no = 9 AND x = high)) GROUP BY ALL),
new_counts AS (
    SELECT owner, part, feature, bin_no, count(*) AS n FROM new_values JOIN bins USING (owner, feature)
    WHERE x >= lower_edge AND (x < upper_edge OR (bin_no = 9 AND x = high)) GROUP BY ALL),
parts AS (
    SELECT owner, part, feature, count(*) AS new_rows, count(*) FILTER (isfinite(x)) AS new_present
    FROM new_values GROUP BY ALL),
counts AS (
    SELECT owner, part, feature, bin_no, lower_edge, upper_edge, old_rows, new_rows, new_present,
           coalesce(o.n, 0) AS baseline_count, coalesce(n.n, 0) AS new_count
    FROM bins JOIN parts USING (owner, feature) LEFT JOIN old_counts o USING (owner, feature, bin_no)
    LEFT JOIN new_counts n USING (owner, part, feature, bin_no)),
shares AS (
    SELECT *, greatest(baseline_count, 0.001) / sum(greatest(baseline_count, 0.001)) OVER w AS e,
           greatest(new_count, 0.001) / sum(greatest(new_count, 0.001)) OVER w AS a
    FROM counts WINDOW w AS (PARTITION BY owner, part, feature)),
scores AS (
    SELECT owner, part, feature, old_rows, new_rows, new_present, sum(new_count)::BIGINT AS new_binned,
           sum((a - e) * ln(a / e)) AS psi
    FROM shares GROUP BY ALL)
"""


def _training_drift_ctes(table: str, group_expr: str = "0") -> str:
    baseline = unpivot_sql("processed", "0 AS owner")
    current = unpivot_sql(table, f"0 AS owner, {group_expr} AS part")
    return f"{PROCESSED_CTE}, {_drift_ctes(baseline, current)}"


BIN_COUNTS = f"""
WITH {HOLDOUT_CTE}, {_training_drift_ctes("holdout")}
SELECT feature, bin_no, lower_edge, upper_edge, baseline_count, new_count FROM counts
"""

DRIFT_REPORT = f"""
WITH {HOLDOUT_CTE}, {_training_drift_ctes("holdout")}
SELECT feature, round(s.psi, 6) AS psi,
       CASE WHEN s.psi < 0.1 THEN 'stable' WHEN s.psi < 0.2 THEN 'moderate' ELSE 'significant' END AS level,
       new_rows - new_present AS new_missing, new_present - new_binned AS new_outside,
       bool_or(s.psi >= 0.2) OVER () AS drift_detected
FROM scores s
"""

DRIFT_BY_BATCH = f"""
WITH {HOLDOUT_CTE}, {_training_drift_ctes("holdout", "batch_no")}
SELECT part AS batch_no, feature, new_rows AS records, psi, psi >= 0.2 AS drifted,
       min(if(psi >= 0.2, part, NULL)) OVER (PARTITION BY feature) AS first_drifted_batch
FROM scores
"""

DRIFT_BY_BROKER = f"""
WITH {PROCESSED_CTE}, {HOLDOUT_CTE},
{_drift_ctes(unpivot_sql("processed", "broker_id AS owner"), unpivot_sql("holdout", "broker_id AS owner, 0 AS part"))}
SELECT owner AS broker_id, feature, old_rows AS baseline_rows, new_rows, psi, psi >= 0.2 AS drifted FROM scores
"""

PREDICTION_DRIFT = f"""
WITH {CALLS_CTE},
charges AS (
    SELECT 0 AS owner, served_at::DATE AS part, 'charge' AS feature, predicted_charge AS x,
           served_at::DATE < min(served_at::DATE) OVER () + 7 AS is_early
    FROM calls WHERE http_status = 200 AND isfinite(predicted_charge)),
{_drift_ctes("(FROM charges WHERE is_early)", "(FROM charges WHERE NOT is_early)")}
SELECT part AS served_on, new_rows AS predictions, mean_charge, psi, psi >= 0.2 AS drifted
FROM scores JOIN (SELECT part, avg(x) AS mean_charge FROM charges GROUP BY part) USING (part)
"""

_ITEM_FEATURES = "l_quantity, l_discount, l_tax"

LINE_ITEM_DRIFT = f"""
WITH early AS (FROM lineitem WHERE l_shipdate < '2000-07-01'), late AS (FROM lineitem WHERE l_shipdate >= '2000-07-01'),
{_drift_ctes(unpivot_sql("early", "0 AS owner", _ITEM_FEATURES), unpivot_sql("late", "0 AS owner, 0 AS part", _ITEM_FEATURES))}
SELECT feature, old_rows AS baseline_values, new_binned AS new_values, psi, psi >= 0.2 AS drifted FROM scores
"""

DAILY_REQUEST_DRIFT = f"""
WITH {REQUESTS_CTE},
dated AS (FROM accepted JOIN (SELECT DISTINCT request_id, received_at FROM predict_requests) USING (request_id)),
{_training_drift_ctes("dated", "received_at::DATE")}
SELECT part AS received_on, feature, new_rows AS requests, psi, psi >= 0.2 AS drifted FROM scores
"""

LATEST_DAY_DRIFT = f"""
WITH {CALLS_CTE},
served AS (
    SELECT served_at, {ENCODED_FEATURES}
    FROM (SELECT served_at, inputs.* FROM calls WHERE http_status = 200 AND inputs IS NOT NULL)),
{_training_drift_ctes("served", "served_at::DATE")}
SELECT feature, part AS served_on, new_rows AS calls, psi AS drift_score FROM scores QUALIFY part = max(part) OVER ()
"""
