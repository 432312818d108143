"""Structured Streaming jobs that write one warehouse commit per micro-batch."""
