"""Models trained on logs, metrics and past incidents."""
