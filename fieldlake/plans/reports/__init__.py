"""Platform outputs: query exports, monitoring reports and the study analysis."""
