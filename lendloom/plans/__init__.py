"""Batch jobs that read source tables and write feature tables."""
