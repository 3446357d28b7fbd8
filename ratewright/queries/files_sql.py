"""DuckDB reference SQL for the queries on delivered files."""

from ratewright.queries.inputs_sql import (
    ENCODED_FEATURES,
    RULES_CTE,
    IS_VALID_RECORD,
    parse_number_expr,
)

_COLUMNS = "age, sex, bmi, children, smoker, region, charges"

_FILES_CTE = f"""{RULES_CTE},
texts AS (
    SELECT file_id, list_filter(
        regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '\\r?\\n'), lambda l: l <> '') AS lines
    FROM source_files),
lines AS (SELECT file_id, generate_subscripts(lines, 1)::INT - 1 AS row_no, unnest(lines) AS line FROM texts),
split AS (
    SELECT file_id, row_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM lines),
headers AS (
    SELECT f.file_id, rules.*, list_position(fields, column_name) AS field_no
    FROM source_files f JOIN rules ON true LEFT JOIN split s ON s.file_id = f.file_id AND row_no = 0),
words AS (SELECT *, fields[field_no] AS word FROM split JOIN headers USING (file_id) WHERE row_no > 0),
cells AS (
    SELECT *, {parse_number_expr("word")} AS amount, coalesce(CASE
        WHEN allowed IS NOT NULL THEN word NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
        WHEN column_name IN ('age', 'children') THEN amount = floor(amount) AND try_cast(amount AS INT) IS NOT NULL
        ELSE isfinite(amount) END, false) AS present
    FROM words),
records AS (
    SELECT file_id, row_no, (max(amount) FILTER (present AND place = 1))::INT AS age,
           max(word) FILTER (present AND place = 2) AS sex, max(amount) FILTER (present AND place = 3) AS bmi,
           (max(amount) FILTER (present AND place = 4))::INT AS children,
           max(word) FILTER (present AND place = 5) AS smoker, max(word) FILTER (present AND place = 6) AS region,
           max(amount) FILTER (present AND place = 7) AS charges
    FROM cells GROUP BY file_id, row_no),
absences AS (
    SELECT file_id, coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (field_no IS NULL), '') AS absent
    FROM headers GROUP BY file_id),
faults AS (
    SELECT file_id, count(DISTINCT row_no) AS row_count, absent AS absent_columns,
           count(*) FILTER (field_no IS NOT NULL AND NOT present) AS missing_values,
           count(*) FILTER (present AND amount NOT BETWEEN low AND high) AS out_of_range,
           count(*) FILTER (present AND word NOT IN allowed) AS bad_categories
    FROM absences LEFT JOIN cells USING (file_id) GROUP BY file_id, absent),
verdicts AS (
    SELECT *, CASE WHEN absent_columns <> '' THEN 'absent_columns' WHEN missing_values > 0 THEN 'missing_values'
                   WHEN bad_categories > 0 THEN 'bad_categories' ELSE 'passed' END AS verdict
    FROM faults)
"""

CSV_RECORDS = f"WITH {_FILES_CTE} SELECT * FROM records"

FILE_VALIDATION_RESULTS = f"WITH {_FILES_CTE} SELECT * FROM verdicts"

CURRENT_FILE_RECORDS = f"""
WITH {_FILES_CTE},
current_files AS (
    SELECT file_id FROM source_files JOIN verdicts USING (file_id) WHERE verdict = 'passed'
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY delivered_at DESC, file_id DESC) = 1)
SELECT file_id, row_no, {ENCODED_FEATURES}, charges FROM records JOIN current_files USING (file_id)
"""

# The CSV lines that monitoring ingests.
NEW_LINES_BY_MONTH = f"""
WITH {_FILES_CTE},
taken AS (
    SELECT file_id, date_trunc('month', delivered_at)::DATE AS month_start
    FROM source_files JOIN verdicts USING (file_id) WHERE absent_columns = ''
    QUALIFY row_number() OVER (PARTITION BY file_path, csv_text ORDER BY delivered_at, file_id) = 1)
SELECT month_start, {IS_VALID_RECORD} AS is_sound, {ENCODED_FEATURES}, charges FROM records JOIN taken USING (file_id)
"""

FILE_FINGERPRINTS = """
SELECT file_id, md5(csv_text) AS md5, strlen(csv_text) AS size_bytes,
       CASE WHEN row_number() OVER w = 1 THEN 'new'
            WHEN lag(csv_text) OVER w IS NOT DISTINCT FROM csv_text THEN 'unchanged' ELSE 'changed' END AS change
FROM source_files WINDOW w AS (PARTITION BY file_path ORDER BY delivered_at, file_id)
"""

# The fingerprint format is implementation-defined, so only the other columns are selected.
DUPLICATE_DELIVERIES = f"""
WITH deliveries AS (
    SELECT broker_id, batch_no, count(*) AS row_count, list_sort(list(struct_pack({_COLUMNS}))) AS content
    FROM holdout_policies GROUP BY broker_id, batch_no)
SELECT broker_id, batch_no, row_count, nullif(min(batch_no) OVER (PARTITION BY broker_id, content), batch_no)
       AS same_as_batch
FROM deliveries
"""
