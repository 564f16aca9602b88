"""Column expressions for log text, timestamps, log levels and topic messages."""
