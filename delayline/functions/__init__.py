"""Column expressions for times, coordinates and delays."""
