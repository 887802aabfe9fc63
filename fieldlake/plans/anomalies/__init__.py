"""Rule-based anomaly detection, assignment and resolution tracking."""
