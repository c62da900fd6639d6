"""Column expressions, display labels and report cell formats."""
