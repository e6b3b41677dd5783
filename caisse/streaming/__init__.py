"""Structured Streaming: running live reports and the valid-sales sink."""
