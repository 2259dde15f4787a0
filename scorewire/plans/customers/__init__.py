"""Jobs that maintain customer tables and join them to risk scores."""
