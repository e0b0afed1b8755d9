"""End-to-end runs built from the operators and sinks."""
