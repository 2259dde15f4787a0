"""Jobs that decode and load archived topic messages."""
