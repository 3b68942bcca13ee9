"""Structured Streaming versions of the loader and its monitors."""
