"""Read-only reports on source tables, delivered files and feature tables."""
