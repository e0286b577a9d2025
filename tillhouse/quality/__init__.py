"""Data quality checks: declarative tests, contracts, freshness, reconciliation and profiling."""
