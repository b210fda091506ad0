"""Stored totals per policy type, updated incrementally from the change log to avoid full recomputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policyframe.changes.log import CLAIM_KEY, get_latest_changes, has_key, is_delete
from policyframe.functions.money import net_claim, total_or_zero
from policyframe.operators.joins import join_summary
from policyframe.operators.selection import get_latest_per_key
from policyframe.sinks.commits import CommitLog

_TOTALS_SCHEMA = "policy_type string, policies long, net_claim decimal(38, 2)"
# A claim's contribution to the totals after this change (entry) and after the previously applied one (replaced).
_APPLIED_CHANGES_SCHEMA = f"""
    policy_id long, reported_at timestamp_ntz, change_id long, entry struct<{_TOTALS_SCHEMA}>, replaced struct<{_TOTALS_SCHEMA}>
"""


class StoredTotals:
    """Maintains row counts and net claim totals per policy type in ``base_dir``, initialized from ``claims``.

    A refresh first records its changes in a write-ahead log, then derives the next totals from that log.
    If it is interrupted, the next refresh completes the work without applying any change twice.
    """

    def __init__(self, claims: DataFrame, base_dir: str) -> None:
        spark = claims.sparkSession
        self._claims = claims.select(
            *CLAIM_KEY, "policy_type", F.lit(1).alias("policies"), "net_claim"
        )
        self._totals = CommitLog(
            spark, f"{base_dir}/totals", StructType.fromDDL(_TOTALS_SCHEMA)
        )
        self._applied = CommitLog(
            spark, f"{base_dir}/applied", StructType.fromDDL(_APPLIED_CHANGES_SCHEMA)
        )

    def refresh(self, changes: DataFrame) -> None:
        """Write the initial totals if they do not exist yet, then apply any new changes."""
        self._totals.write(0, _aggregate_totals(self._claims))
        self._applied.write(max(self._applied.latest(), 0) + 1, self._news(changes))
        for version in range(self._totals.latest() + 1, self._applied.latest() + 1):
            deltas = self._adjustments(self._applied.read([version]))
            self._totals.write(
                version,
                _aggregate_totals(self._totals.read([version - 1]).unionByName(deltas)),
            )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read([self._totals.latest()])

    def compare_with_start(self) -> DataFrame:
        """Return the initial and current totals for each policy type."""
        old = self._totals.read([0]).toDF(
            "policy_type", "old_policies", "old_net_claim"
        )
        new = self.read().toDF("policy_type", "new_policies", "new_net_claim")
        return (
            old.unionByName(new, allowMissingColumns=True)
            .groupBy("policy_type")
            .agg(
                *(
                    F.coalesce(F.sum(name), F.lit(0)).alias(name)
                    for name in ("old_policies", "new_policies")
                ),
                *(
                    total_or_zero(name).alias(name)
                    for name in ("old_net_claim", "new_net_claim")
                ),
            )
        )

    def _news(self, changes: DataFrame) -> DataFrame:
        """Return each claim's latest change if it is newer than any already applied to that claim."""
        row_count = (~is_delete()).cast("long")
        entry = F.struct("policy_type", row_count, row_count * net_claim()).cast(
            f"struct<{_TOTALS_SCHEMA}>"
        )
        latest = get_latest_changes(
            changes.select(*CLAIM_KEY, "change_id", entry.alias("entry"))
        )
        applied = get_latest_per_key(
            self._applied.read().drop("replaced"), CLAIM_KEY, "change_id"
        )
        # Both sides have one row per claim, so this join has no hot keys.
        joined = latest.join(
            applied.toDF(*CLAIM_KEY, "applied_id", "replaced"), list(CLAIM_KEY), "left"
        )
        return joined.filter("applied_id IS NULL OR change_id > applied_id").drop(
            "applied_id"
        )

    def _adjustments(self, new_changes: DataFrame) -> DataFrame:
        """Return deltas that add each new entry and retract the previous one (the original rows on a first change)."""
        first_change_keys = new_changes.filter("replaced IS NULL").select(*CLAIM_KEY)
        originals = join_summary(
            self._claims.filter(has_key()), first_change_keys, CLAIM_KEY, "left_semi"
        )
        retractions = originals.drop(*CLAIM_KEY).unionByName(
            new_changes.filter("replaced IS NOT NULL").select("replaced.*")
        )
        return new_changes.select("entry.*").union(
            retractions.selectExpr("policy_type", "-policies", "-net_claim")
        )


def _aggregate_totals(entries: DataFrame) -> DataFrame:
    totals = entries.groupBy("policy_type").agg(
        F.sum("policies").alias("policies"),
        total_or_zero("net_claim").cast("decimal(38, 2)").alias("net_claim"),
    )
    return totals.filter("policies > 0")
