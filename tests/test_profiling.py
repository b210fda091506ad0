"""Test that approximate statistics stay within their error bounds and profiles support arbitrary schemas."""

import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from policyframe.profiling import columns, extremes, jobs, sketches
from tests.building import make_claim, make_claims_df, make_df_from_columns
from tests.comparing import assert_same_rows, collect_rows, sql_rows

BASE_CLAIMS_SQL = "(SELECT *, claim_amount - recovery_amount AS net_claim FROM claims)"


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_count_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (
        exact > 0 or estimate == 0
    )


def test_numeric_summary(spark, data_dir):
    summary = jobs.numeric_summary(spark, data_dir).collect()
    assert [row[0] for row in summary] == [
        "policy_id",
        "claim_amount",
        "recovery_amount",
        "premium",
        "net_claim",
    ]
    for name, count, *stats in summary:
        query = f"SELECT {name}::DOUBLE FROM {BASE_CLAIMS_SQL} WHERE {name} IS NOT NULL ORDER BY 1"
        values = [value for (value,) in sql_rows(data_dir, query)]
        assert count == len(values)
        if not values:
            assert set(stats) == {None}
            continue
        minimum, *quartiles, maximum, mean, stddev = stats
        expected = [
            values[0],
            values[-1],
            statistics.fmean(values),
            statistics.stdev(values),
        ]
        assert [minimum, maximum, mean, stddev] == pytest.approx(expected, rel=1e-9)
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.0001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_distinct_estimates(spark, data_dir):
    estimates = jobs.approx_distinct_profile(spark, data_dir).collect()
    assert len(estimates) == 9
    for name, count, estimate in estimates:
        [(non_null_count, distinct_count)] = sql_rows(
            data_dir,
            f"SELECT count({name}), count(DISTINCT {name}) FROM {BASE_CLAIMS_SQL}",
        )
        assert count == non_null_count and is_count_within_tolerance(
            estimate, distinct_count
        )


def test_frequent_customers(spark, data_dir):
    exact_counts = dict(
        sql_rows(data_dir, "SELECT customer_name, count(*) FROM claims GROUP BY 1")
    )
    exact_counts.pop(None, None)
    total = sum(exact_counts.values())
    estimates = dict(jobs.approx_frequent_customers(spark, data_dir).collect())
    assert {
        name for name, count in exact_counts.items() if count > total / 1000
    } <= set(estimates)
    assert all(
        abs(count - exact_counts[name]) <= total / 2000 <= exact_counts[name]
        for name, count in estimates.items()
    )


def test_customer_rollup_from_stored_sketches(spark, data_dir, tmp_path):
    exact_sql = """
        SELECT policy_type, period, count(*), count(DISTINCT customer_name)
        FROM (SELECT *, unnest([strftime(reported_at, '%Y-%m'), strftime(reported_at, '%Y'), 'all']) AS period
              FROM claims WHERE customer_name IS NOT NULL AND reported_at IS NOT NULL)
        GROUP BY ALL
    """
    exact_counts = {row[:3]: row[3] for row in sql_rows(data_dir, exact_sql)}
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(
            jobs.approx_customer_rollup(spark, data_dir, str(tmp_path))
        )
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        is_count_within_tolerance(estimates[key], exact_counts[key])
        for key in exact_counts
    )
    assert (tmp_path / "customer_sketches" / "_SUCCESS").exists()


def test_claim_percentiles(spark, data_dir):
    rows = collect_rows(jobs.approx_claim_percentile(spark, data_dir))
    claims = sql_rows(
        data_dir, "SELECT policy_id, policy_type, claim_amount FROM claims"
    )
    assert_same_rows((row[:3] for row in rows), claims)

    pairs_by_type = defaultdict(list)
    for _, policy_type, amount, percentile in rows:
        assert (amount is None) == (percentile is None)
        if amount is not None:
            pairs_by_type[policy_type].append((amount, percentile))
    for pairs in pairs_by_type.values():
        values, percentiles = zip(*sorted(pairs))
        assert list(percentiles) == sorted(percentiles) and len(set(pairs)) == len(
            set(values)
        )
        for value, percentile in pairs:
            lower_bound = bisect_left(values, value) / len(values)
            upper_bound = bisect_right(values, value) / len(values)
            assert (
                max(lower_bound - 0.01, 0) <= percentile <= min(upper_bound + 0.01, 1)
            )


def test_profiles_support_arbitrary_columns(spark):
    df = make_df_from_columns(
        spark,
        **{
            "a.b `c`": [1.5, 1.5, None],
            "flag": [True, False, False],
            "claim_status": "xxy",
        },
    )
    assert collect_rows(columns.column_profile(df).orderBy("position")) == [
        (1, "a.b `c`", "double", 3, 1, 1),
        (2, "flag", "boolean", 3, 0, 2),
        (3, "claim_status", "string", 3, 0, 2),
    ]
    assert collect_rows(columns.numeric_profile(df)) == [
        ("a.b `c`", 2, *[1.5] * 6, 0.0)
    ]
    assert collect_rows(columns.top_values(df, count=1)) == [
        ("claim_status", 1, "x", 2)
    ]
    assert collect_rows(columns.top_values(df.drop("claim_status"))) == []


def test_profiles_support_nested_columns(spark):
    df = spark.range(6).selectExpr(
        "array(id % 2) AS list", "map('k', id % 3) AS tags", "struct(id) AS pair"
    )
    expected = [("list", 2), ("pair", 6), ("tags", 3)]
    assert (
        sorted(
            collect_rows(
                columns.column_profile(df).select("column_name", "distinct_count")
            )
        )
        == expected
    )
    assert (
        sorted(
            collect_rows(
                sketches.distinct_estimates(df).select("column_name", "approx_distinct")
            )
        )
        == expected
    )
    assert collect_rows(columns.numeric_profile(df)) == []


def test_amount_at_exactly_three_sigma_is_not_clipped(spark):
    # With 17 values at the mean and one on each side, those two are exactly three standard deviations from the mean.
    values = ["9000000000.10"] * 17 + ["9000000000.13", "9000000000.07"]
    claims = make_claims_df(spark, [make_claim(claim_amount=value) for value in values])
    [clipped] = extremes.clipped_averages(claims, passes=1).collect()
    assert (clipped.kept_count, clipped.stddev_claim) == (
        19,
        pytest.approx(0.01, rel=1e-12),
    )


def test_schema_report_includes_nullability(spark):
    df = spark.range(0).selectExpr("id", "CAST(NULL AS DECIMAL(12, 2)) AS `net.claim`")
    expected = [(1, "id", "bigint", False), (2, "net.claim", "decimal(12,2)", True)]
    assert collect_rows(columns.schema_report(df)) == expected
