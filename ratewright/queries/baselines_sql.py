"""DuckDB reference SQL for the profiling queries."""

from ratewright.queries.inputs_sql import (
    PROCESSED_CTE,
    VALID_HOLDOUT_CTE,
    json_number,
    json_object,
    unpivot_sql,
)

FEATURE_PROFILES = f"""
WITH {PROCESSED_CTE}
SELECT feature, count(*) AS count, avg(x) AS mean, var_samp(x) AS variance, stddev_samp(x) AS std, min(x) AS min,
       max(x) AS max, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75
FROM {unpivot_sql("processed")} GROUP BY feature
"""

CUMULATIVE_PROFILES = f"""
WITH {PROCESSED_CTE}, {VALID_HOLDOUT_CTE},
amounts AS ({unpivot_sql("processed", "NULL::INT AS arrival")} UNION ALL {unpivot_sql("sound_holdout", "batch_no")})
SELECT batch_no, feature, count(*) AS count, avg(x) AS mean, var_samp(x) AS variance, min(x) AS min, max(x) AS max
FROM (SELECT DISTINCT batch_no FROM sound_holdout) JOIN amounts ON arrival IS NULL OR arrival <= batch_no
GROUP BY batch_no, feature
"""

_STATISTICS = ", ".join(
    f"{json_number('entry', name)} AS {name}"
    for name in ("mean", "variance", "std", "min", "max", "p25", "p50", "p75")
)

RUN_PROFILES = f"""
WITH readable AS (SELECT run_id, {json_object("baselines_json")} AS document FROM training_runs),
entries AS (
    SELECT run_id, document, unnest(json_keys(document)) AS feature, unnest(json_extract(document, '$.*')) AS entry
    FROM readable)
SELECT DISTINCT ON (run_id, feature) run_id, feature, {_STATISTICS}, {json_number("entry", "count", "BIGINT")} AS count,
       {json_number("document", "_meta.row_count", "BIGINT")} AS row_count,
       if(json_type(document, '$._meta.source') = 'VARCHAR', document ->> '$._meta.source', NULL) AS source
FROM entries WHERE NOT starts_with(feature, '_') AND json_type(entry) = 'OBJECT'
"""
