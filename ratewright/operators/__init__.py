"""DataFrame transformations that write no output: validation, statistics, drift detection and skew-safe joins."""
