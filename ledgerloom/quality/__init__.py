"""Data quality checks, cross-layer reconciliation and raw data audits."""
