"""Predefined jobs over a folder of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

All jobs use the default settings. Outputs are written to a new workspace under ``spark.checkpoint.dir``, and
``data_dir`` is never modified. Each query group has a matching ``*_sql`` module with equivalent DuckDB SQL,
which the tests use as a reference.
"""

QUERY_GROUPS = (
    "files",
    "quality",
    "ingestion",
    "baselines",
    "drift",
    "training",
    "scoring",
    "serving",
    "feedback",
    "registry",
    "lifecycle",
)
