"""Batch jobs that orchestrate models, data quality checks and storage."""
