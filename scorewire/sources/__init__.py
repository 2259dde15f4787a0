"""Data sources: archived tables, text files and message topics."""
