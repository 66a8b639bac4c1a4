"""Batch jobs that write and maintain the staging and summary outputs."""
