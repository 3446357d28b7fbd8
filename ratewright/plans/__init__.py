"""Batch jobs that combine operators and publish results. Each is safe to rerun after an interruption."""
