"""Column expressions used across reports: predicates, labels, measures."""
