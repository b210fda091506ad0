"""Structured Streaming jobs that update results incrementally as claims and changes arrive."""
