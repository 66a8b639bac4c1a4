"""Operator pipelines that transform raw lines or records into one row per order."""
