"""Data quality reports on incoming messages, dropped records and their causes."""
