"""Batch jobs that write data: extracts, loads, end-to-end feeds, backlog processing and the full warehouse build."""
