"""Execution histories, failures and alerts for each site's scheduled job runs."""
