"""Household visits, visit attendance and the participant register."""
