"""DuckDB reference SQL for the queries that encode records and requests."""

from ratewright.queries.inputs_sql import (
    FEATURE_NAMES,
    FEATURES,
    HOLDOUT_CTE,
    PROCESSED_CTE,
    REQUESTS_CTE,
    VALID_HOLDOUT_CTE,
    SPLIT_CTE,
)

_STANDARDISED_FEATURES = ", ".join(
    f"""({name} - (SELECT coalesce(avg({name}), 0) FROM divided WHERE split = 'train'))
        / (SELECT if(min({name}) < max({name}), stddev_pop({name}), 1) FROM divided WHERE split = 'train') AS {name}"""
    for name in FEATURE_NAMES
)

PROCESSED_INITIAL = (
    f"WITH {PROCESSED_CTE} SELECT record_id, {FEATURES}, charges FROM processed"
)

PROCESSED_HOLDOUT = f"""
WITH {HOLDOUT_CTE} SELECT record_id, batch_no, {FEATURES}, if(isfinite(charges), charges, NULL) AS charges FROM holdout
"""

MERGED_TRAINING_TABLE = f"""
WITH {PROCESSED_CTE}, {VALID_HOLDOUT_CTE}
SELECT 'initial' AS origin, record_id, NULL::INT AS batch_no, {FEATURES}, charges FROM processed
UNION ALL SELECT 'holdout', record_id, batch_no, {FEATURES}, charges FROM sound_holdout
"""

TRAIN_AND_TEST_SETS = f"WITH {SPLIT_CTE} SELECT record_id, split, {_STANDARDISED_FEATURES}, charges FROM divided"

TRANSFORMED_HOLDOUT = f"""
WITH {SPLIT_CTE}, {VALID_HOLDOUT_CTE},
clipped AS (
    SELECT * REPLACE (least(greatest(bmi, bmi_low), bmi_high) AS bmi),
           coalesce(bmi NOT BETWEEN bmi_low AND bmi_high, false) AS bmi_capped
    FROM sound_holdout JOIN fences ON true)
SELECT record_id, {_STANDARDISED_FEATURES}, bmi_capped, charges FROM clipped
"""

ONE_HOT_REGIONS = """
WITH layout AS (
    SELECT region, (row_number() OVER (ORDER BY region) - 2)::INT AS place
    FROM initial_policies WHERE region IS NOT NULL GROUP BY region)
SELECT record_id, (SELECT count(*)::INT FROM layout WHERE place >= 0) AS width,
       CASE WHEN region IS NULL THEN 'missing' WHEN place IS NULL THEN 'unseen' WHEN place < 0 THEN 'reference'
            ELSE 'encoded' END AS outcome,
       if(place >= 0, place, NULL) AS hot_position, if(place >= 0, 'region_' || region, NULL) AS hot_column
FROM holdout_policies LEFT JOIN layout USING (region)
"""

ENCODED_REQUESTS = f"""
WITH {REQUESTS_CTE}
SELECT request_id, age IS NOT NULL AS is_valid, {FEATURES} FROM bodies LEFT JOIN accepted USING (request_id)
"""
