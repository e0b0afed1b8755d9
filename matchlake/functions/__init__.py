"""Column expressions and the per-row JSON sketch helper."""
