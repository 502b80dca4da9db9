"""Column expressions: exact means, local timestamps, coordinates and pollution scales."""
