"""Read input tables, streams and CSV files, and publish outputs."""
