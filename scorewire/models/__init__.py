"""Models trained on scores and logs.

Each model first aggregates its input to one row per customer or log template, then trains on that.
"""
