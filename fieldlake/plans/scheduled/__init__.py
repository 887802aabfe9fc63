"""Scheduler entry points that run tasks sequentially and are safe to rerun."""
