"""Structured Streaming jobs. Each starts a query and returns it without blocking."""
