"""Schemas of the source tables, their readers, and the output tables."""
