"""Batch jobs that read inputs, apply transformations from ``plans`` and write outputs."""
