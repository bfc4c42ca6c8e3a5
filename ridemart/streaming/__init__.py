"""Continuous processing of raw offers with Structured Streaming."""
