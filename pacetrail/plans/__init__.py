"""Batch jobs that read landed data and publish tables."""
