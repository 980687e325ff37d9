"""Column functions: time parsing and formatting, reproducible jitter, JSON encoding."""
