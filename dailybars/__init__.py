"""Spark pipelines that load raw vendor responses into a validated daily market data warehouse and analyse it."""

__version__ = "0.1.0"
