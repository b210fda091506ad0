"""Test that job plans prune columns, push down filters and avoid unnecessary shuffles."""

import re

import pytest

from policyframe.catalog import JOBS
from tests.comparing import get_physical_plan

# Hot-key salting uses this row index, which the reader generates rather than reads from the file.
ROW_NUMBER = "_tmp_metadata_row_index"


def columns_read(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("claim_window_report", {"policy_type", "claim_amount"}),
        ("duplicate_policy_groups", {"policy_id"}),
        (
            "policy_handler_join",
            {
                "policy_id",
                "policy_type",
                "claim_amount",
                "rate",
                "handler_name",
                ROW_NUMBER,
            },
        ),
        ("approx_frequent_customers", {"customer_name"}),
    ],
)
def test_unused_columns_are_pruned(at_scale, tiny_dir, name, expected):
    assert columns_read(get_physical_plan(JOBS[name](at_scale, tiny_dir))) == expected


def test_filters_are_pushed_down(spark, tiny_dir):
    assert "EqualTo(claim_status,Pending)" in get_physical_plan(
        JOBS["handler_review_queue"](spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "name", ["claim_risk_scoring", "invalid_claim_rows", "rates_handlers_join"]
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, tiny_dir, name):
    assert not re.search(
        r"\bExchange|Python", get_physical_plan(JOBS[name](spark, tiny_dir))
    )


@pytest.mark.parametrize(
    "name", ["top_claims_per_type", "quality_issue_samples", "handler_review_queue"]
)
def test_top_n_jobs_apply_partial_limit_before_shuffle(spark, tiny_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(JOBS[name](spark, tiny_dir))
    )


def test_top_values_are_limited_per_partition_before_merge(spark, tiny_dir):
    plan = get_physical_plan(JOBS["top_category_values"](spark, tiny_dir))
    assert (
        len(re.findall(r"\) TakeOrderedAndProject\nInput .*\nArguments: 10,", plan))
        == 3
    )


def test_python_rules_use_arrow_udfs(spark, tiny_dir):
    assert "ArrowEvalPython" in get_physical_plan(
        JOBS["caller_rule_scoring"](spark, tiny_dir)
    )
