"""Batch analyses of the loaded tables."""
