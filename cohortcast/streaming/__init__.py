"""Structured Streaming versions of the activation jobs."""
