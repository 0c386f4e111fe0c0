"""Preparing text for training language models: extraction, filters, deduplication, packing."""
