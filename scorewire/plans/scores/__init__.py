"""Risk score reports by customer, birth year and day."""
