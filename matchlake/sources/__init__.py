"""Readers of the landed tables, telemetry parsing, document decoding and the fetcher."""
