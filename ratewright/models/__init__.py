"""Fitting, scoring and explaining the five model families."""
