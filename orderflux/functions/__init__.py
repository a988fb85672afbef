"""Column expressions: JSON codec, stored typing, ids, times and log lines."""
