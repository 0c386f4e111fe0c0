"""Structured Streaming jobs that fold arriving files into the catalog."""
