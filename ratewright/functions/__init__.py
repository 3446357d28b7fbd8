"""Row-level and aggregate expression builders that take and return Spark SQL expression strings.

Unlike ``Column`` objects, which need one JVM call per operator, a string sends the whole expression in a single call.
This saves seconds of planning for every job and micro-batch, and produces the same optimized plan.
"""
