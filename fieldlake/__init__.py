"""Spark data pipelines for a field study: forms, consent tracking, anomalies and job runs."""

__version__ = "0.1.0"
