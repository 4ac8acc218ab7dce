"""Column expressions used across the warehouse: dates, metrics and name folding."""
