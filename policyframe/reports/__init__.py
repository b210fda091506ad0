"""Claim reports: totals, rankings and risk scores."""
