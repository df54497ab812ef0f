"""Data quality checks, validation reports and file profiling."""
