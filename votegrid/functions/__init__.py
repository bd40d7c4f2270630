"""Column expressions used across the reports."""
