"""Readers and writers for vendor responses, raw datasets and keyed warehouse tables."""
