"""Readers and writers for declared tables, CSV, the form bucket, exports and merged tables."""
