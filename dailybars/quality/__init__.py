"""Read-only data quality checks for landed vendor responses, raw batches and warehouse tables."""
