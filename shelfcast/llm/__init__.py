"""Preparing text for language-model training: scoring, filtering, deduplication, packing and output."""
