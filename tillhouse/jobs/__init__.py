"""Idempotent batch jobs that take DataFrames and output directories and publish tables."""
