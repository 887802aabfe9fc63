"""Raw form server submissions: versioning, reconciliation, backups, validation and activity."""
