"""Structured Streaming jobs that keep durable tables up to date."""
