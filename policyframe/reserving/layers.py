"""Allocate net losses to excess-of-loss reinsurance layers."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import ratio, total_or_zero
from policyframe.reserving.cost import NON_PAYABLE_STATUSES, is_payable

# Lower bounds, as net claim amounts, of the layers above the first.
ATTACHMENT_POINTS = (5_000, 25_000, 100_000)


def losses_by_layer(
    claims: DataFrame,
    attachment_points: Sequence[int] = ATTACHMENT_POINTS,
    non_payable_statuses: Sequence[str] = NON_PAYABLE_STATUSES,
) -> DataFrame:
    """Return the number of claims reaching each layer and the loss allocated to it, by policy type and year.

    Includes only claims with a positive net amount and a status outside ``non_payable_statuses``.
    The top layer is unbounded (``layer_to`` is null), so the layers sum to the total loss.
    """
    net = F.col("net_claim")

    def aggregate_layer(lower: int, upper: int | None) -> Column:
        loss = total_or_zero(F.when(net > lower, F.least(net, F.lit(upper)) - lower))
        return F.struct(
            F.lit(lower).cast("long").alias("layer_from"),
            F.lit(upper).cast("long").alias("layer_to"),
            F.count_if(net > lower).alias("claim_count"),
            loss.alias("layer_loss"),
            ratio(loss, F.sum(net)).alias("loss_share"),
        )

    layers = [
        aggregate_layer(lower, upper)
        for lower, upper in pairwise([0, *sorted(attachment_points), None])
    ]
    return (
        claims.filter((net > 0) & is_payable(non_payable_statuses))
        .groupBy("policy_type", F.year("reported_at").alias("report_year"))
        .agg(F.array(*layers).alias("layers"))
        .select("policy_type", "report_year", F.inline("layers"))
    )
