"""Customer-level claim analysis. Names are matched on ``customer_key``, and anonymous names are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import total
from policyframe.functions.names import customer_key, has_customer_name
from policyframe.operators.components import merge_overlapping_sets
from policyframe.operators.groups import with_group_aggregates
from policyframe.workspace import materialize


def summarize_exposure(claims: DataFrame) -> DataFrame:
    """Compute the claim count, distinct policy count, total net claim and largest claim per customer."""
    return (
        claims.filter(has_customer_name())
        .groupBy(customer_key().alias("customer_key"))
        .agg(
            F.count("*").alias("claim_count"),
            F.count_distinct("policy_id").alias("policy_count"),
            total("net_claim").alias("total_net_claim"),
            F.max("claim_amount").alias("largest_claim"),
        )
    )


def find_linked_policies(claims: DataFrame) -> DataFrame:
    """Link policies by shared customers and return each with its connected component's minimum ID and size.

    Each customer's policies form one set, labelled by its minimum policy ID. This avoids generating
    policy pairs, so the cost stays linear even if one customer holds a third of all policies.
    """
    customer = F.when(has_customer_name(), customer_key()).alias("customer")
    holdings = materialize(
        claims.filter("policy_id IS NOT NULL").select("policy_id", customer).distinct(),
        "holdings",
    )
    group_aggregates = {"group_id": F.min("policy_id"), "group_size": F.count("*")}

    customer_groups = with_group_aggregates(
        holdings.filter("customer IS NOT NULL"), "customer", group_aggregates
    )
    memberships = customer_groups.filter("group_size > 1").selectExpr(
        "policy_id AS member", "group_id AS label"
    )
    components = materialize(
        merge_overlapping_sets(memberships).toDF("policy_id", "label"),
        "linked-policies",
    )

    linked = with_group_aggregates(components, "label", group_aggregates).drop("label")
    unlinked = (
        holdings.select("policy_id").distinct().join(components, "policy_id", "anti")
    )
    return linked.unionByName(
        unlinked.selectExpr("policy_id", "policy_id AS group_id", "1 AS group_size")
    )
