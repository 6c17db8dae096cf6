"""Operators for preparing language-model training data: scans, labels, deduplication, mixing and packing."""
