"""Structured Streaming jobs over landed telemetry and match responses."""
