"""Read-only analyses of topic messages and log files."""
