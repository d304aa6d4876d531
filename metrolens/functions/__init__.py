"""Column expressions: calendar, guarded ratios, labels and name keys."""
