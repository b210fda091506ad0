"""Enrich claims by joining them to the rate, handler and status lookup tables."""
