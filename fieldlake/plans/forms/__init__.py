"""Publish forms as CSV files, and count, validate and catalog the published files."""
