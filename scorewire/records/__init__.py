"""Parse raw messages and log lines into typed records, in both batch and streaming queries."""
