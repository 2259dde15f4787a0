"""Structured Streaming jobs.

Each `start_...` function starts a job on live sources and returns the running query. The matching
`stream_...(spark, data_dir)` function replays an archive through the same job and returns its
output. Every job's output is independent of micro-batch boundaries and restarts.
"""
