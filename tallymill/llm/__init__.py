"""LLM training data preparation: extraction, filtering, deduplication, mixing and packing.

This package builds on the library's shared helpers. Nothing else in the library depends on it.
"""
