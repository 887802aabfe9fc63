"""Skew-resistant DataFrame operations shared across jobs."""
