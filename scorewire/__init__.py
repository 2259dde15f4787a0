"""Spark batch and streaming jobs that process customer risk scores from message topics and logs."""

__version__ = "0.1.0"
