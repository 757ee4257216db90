"""Structured Streaming: micro-batch writers and stateful per-station streams."""
