"""Identify payable claims by status."""

from collections.abc import Sequence

from pyspark.sql import Column

from policyframe.quality.spelling import match_standard_spelling

# Claims with these statuses will not be paid.
NON_PAYABLE_STATUSES = ("Rejected", "Withdrawn")


def is_payable(non_payable_statuses: Sequence[str] = NON_PAYABLE_STATUSES) -> Column:
    """Check that ``claim_status`` is not a non-payable status or a misspelling of one. True for a null status."""
    return match_standard_spelling("claim_status", non_payable_statuses).isNull()
