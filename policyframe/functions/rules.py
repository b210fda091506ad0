"""Row-level data quality rules for claims. A null value fails only its not-null rule."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from policyframe.functions.money import net_claim

# Non-nullable columns, valid claim statuses, and the tolerance for the net claim consistency check.
MANDATORY_COLUMNS = (
    "policy_id",
    "policy_type",
    "claim_amount",
    "recovery_amount",
    "claim_status",
    "premium",
)
ALLOWED_STATUSES = ("Approved", "Pending", "Rejected")
NET_TOLERANCE = Decimal("0.0001")


@dataclass(frozen=True, eq=False)
class Rule:
    """A named data quality check. A claim fails when ``fails`` is true and passes when it is false or null."""

    name: str
    family: str
    fails: Column


def parse_list(setting: str) -> tuple[str, ...]:
    """Split a comma-separated string, stripping whitespace and dropping empty entries."""
    return tuple(filter(None, map(str.strip, setting.split(","))))


def status_rule(allowed_statuses: Sequence[str] = ALLOWED_STATUSES) -> Rule:
    """Build a rule requiring ``claim_status`` to exactly match one of ``allowed_statuses``."""
    status = F.col("claim_status")
    return Rule(
        "invalid_status", "status", status.isNotNull() & ~status.isin(*allowed_statuses)
    )


def recovery_rule() -> Rule:
    """Build a rule that fails when ``recovery_amount`` exceeds ``claim_amount``."""
    return Rule(
        "recovery_exceeds_claim", "recovery", F.expr("recovery_amount > claim_amount")
    )


def net_rule(net_column: str = "net_claim") -> Rule:
    """Build a rule requiring ``net_column`` to equal claim minus recovery, within ``NET_TOLERANCE``."""
    return Rule(
        "net_claim_mismatch",
        "consistency",
        F.abs(F.col(net_column) - net_claim()) > NET_TOLERANCE,
    )


def row_rules(allowed_statuses: Sequence[str] = ALLOWED_STATUSES) -> list[Rule]:
    """Return all rules that apply to a claim's source columns."""
    return [
        *(Rule(f"null_{name}", "null", F.isnull(name)) for name in MANDATORY_COLUMNS),
        Rule("negative_claim", "range", F.expr("claim_amount < 0")),
        Rule("negative_recovery", "range", F.expr("recovery_amount < 0")),
        Rule("non_positive_premium", "range", F.expr("premium <= 0")),
        recovery_rule(),
        status_rule(allowed_statuses),
    ]


def fails_any(rules: Iterable[Rule]) -> Column:
    """Return true if the claim fails any rule, and false or null otherwise."""
    return reduce(or_, (rule.fails for rule in rules))


def passes_all(rules: Iterable[Rule]) -> Column:
    """Return whether the claim passes every rule. The result is never null."""
    return ~fails_any(rules).eqNullSafe(True)


def failed_rules(rules: Iterable[Rule]) -> Column:
    """Return an array of the failed rule names. Avoids ``array_compact``, which would fall back from codegen."""
    return F.array_remove(
        F.array(*(F.when(rule.fails, rule.name).otherwise("") for rule in rules)), ""
    )
