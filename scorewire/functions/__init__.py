"""Column expressions for parsing raw values. They return null on invalid input and never raise."""
