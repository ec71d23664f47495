"""Exact analytics on warehouse tables: returns, aligned datasets, benchmarks, regimes and symbol graphs."""
