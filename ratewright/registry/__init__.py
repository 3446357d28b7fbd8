"""Model registry: runs, metrics, saved models, versions and aliases, stored as append-only tables."""
