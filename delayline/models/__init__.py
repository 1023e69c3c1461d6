"""Delay prediction models, each with error metrics on held-out days."""
