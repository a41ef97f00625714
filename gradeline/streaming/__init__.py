"""Structured Streaming jobs over the run event stream."""
