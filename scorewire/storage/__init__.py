"""Parquet storage for jobs: scratch data and idempotent output writes."""
