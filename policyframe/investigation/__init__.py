"""Detect related, duplicate and suspicious claims, and sample claims for audit."""
