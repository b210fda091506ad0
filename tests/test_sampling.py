"""Tests that the audit sample is unbiased and deterministic for a given input and seed."""

import math
from collections import Counter, defaultdict

import pytest

from policyframe.investigation.jobs import audit_sample_by_type
from policyframe.investigation.sampling import sample_by_type
from policyframe.sources.schemas import CLAIM_COLUMNS
from policyframe.sources.tables import read_table
from tests.comparing import collect_rows, sql_rows


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_samples_up_to_fifty_rows_per_policy_type(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    claims = sql_rows(data_dir, "SELECT * FROM claims")
    sample = audit_sample_by_type(spark, data_dir).collect()
    assert not Counter(row[1:-1] for row in sample) - Counter(claims)

    sampled_by_type = defaultdict(list)
    for row in sample:
        sampled_by_type[row.policy_type].append((row.sample_no, row.sample_weight))
    for policy_type, size in Counter(row[1] for row in claims).items():
        assert sorted(sampled_by_type[policy_type]) == [
            (i + 1, size / min(size, 50)) for i in range(min(size, 50))
        ]


def test_sample_is_unbiased_by_amount_and_report_time(spark, sample_dir):
    sample = audit_sample_by_type(spark, sample_dir).collect()
    for column in ("claim_amount", "reported_at"):
        query = f"""
            SELECT policy_type, {column},
                   (rank() OVER w - 1 + count(*) OVER w) / 2 / count(*) OVER (PARTITION BY policy_type)
            FROM claims WINDOW w AS (PARTITION BY policy_type ORDER BY {column} NULLS FIRST)
        """
        percentile_ranks = {row[:2]: row[2] for row in sql_rows(sample_dir, query)}
        mean_rank = sum(
            percentile_ranks[row.policy_type, row[column]] for row in sample
        ) / len(sample)
        assert abs(mean_rank - 0.5) <= 1.5 / math.sqrt(len(sample))


def test_sample_depends_on_seed_but_not_partitioning(spark, tiny_dir):
    claims = read_table(spark, tiny_dir, "claims")
    baseline = set(collect_rows(sample_by_type(claims, seed=1)))
    assert (
        set(
            collect_rows(
                sample_by_type(
                    claims.repartition(5).sortWithinPartitions(*CLAIM_COLUMNS), seed=1
                )
            )
        )
        == baseline
    )
    assert set(collect_rows(sample_by_type(claims, seed=2))) != baseline


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    # In each of 600 policy types, 7 of the 10 rows are identical.
    claims = spark.range(6000).selectExpr(
        "string(id div 10) AS policy_type", "greatest(id % 10, 6) AS claim_amount"
    )
    sample_counts = Counter(
        row.claim_amount for row in sample_by_type(claims, size=2).collect()
    )
    assert {
        amount: count / 1200 for amount, count in sample_counts.items()
    } == pytest.approx({6: 0.7, 7: 0.1, 8: 0.1, 9: 0.1}, abs=0.035)
