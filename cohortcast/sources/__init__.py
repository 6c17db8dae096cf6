"""Validated reads of the raw inputs and versioned writes of published tables."""
