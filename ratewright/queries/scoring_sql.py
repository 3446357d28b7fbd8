"""DuckDB reference SQL for the sampling query. Scores and attributions are tested by brute force."""

from ratewright.queries.inputs_sql import FEATURES, VALID_HOLDOUT_CTE

BACKGROUND_SAMPLE = f"""
WITH {VALID_HOLDOUT_CTE}
SELECT (row_number() OVER (ORDER BY md5('0|' || record_id)))::INT AS sample_no, record_id, {FEATURES}
FROM sound_holdout QUALIFY sample_no <= 50
"""
