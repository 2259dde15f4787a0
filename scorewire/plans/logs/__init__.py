"""Jobs that process text files and application logs."""
