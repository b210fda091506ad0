"""Test model accuracy on holdout claims and model behaviour with sparse training data."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from policyframe.models import (
    anomalies,
    jobs,
    linear,
    rating,
    rejection,
    segments,
    severity,
)
from policyframe.sources.tables import read_claims
from tests.building import make_claim, make_claims_df, make_df_from_columns
from tests.comparing import assert_same_rows, collect_rows, sql_rows

HOLDOUT_FILTER = "reported_at >= TIMESTAMP '2024-07-01'"

EDGE_CASE_CLAIMS = [
    dict.fromkeys(make_claim()),
    make_claim(policy_type="Never seen", premium=0, claim_amount=-1),
    make_claim(
        claim_amount="9999999999.99", premium=0.01, reported_at=datetime(9999, 12, 31)
    ),
]


@pytest.fixture(params=["tiny_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rejection_model_ranks_rejected_claims_above_approved_ones(spark, data_dir):
    scored = jobs.claim_rejection_model(spark, data_dir).toPandas()
    assert [(len(scored),)] == sql_rows(
        data_dir, f"SELECT count(*) FROM claims WHERE {HOLDOUT_FILTER}"
    )
    assert scored.reject_probability.between(0, 1).all()

    decided = scored[scored.claim_status.isin(["Approved", "Rejected"])]
    is_rejected = decided.claim_status == "Rejected"
    ranks = decided.reject_probability.rank()
    assert (ranks[is_rejected].mean() - (is_rejected.sum() + 1) / 2) / (
        ~is_rejected
    ).sum() >= 0.70
    assert decided.reject_probability.mean() == pytest.approx(
        is_rejected.mean(), abs=0.05
    )


def test_rejection_probabilities_are_calibrated(spark, sample_dir):
    bands = jobs.rejection_model_calibration(spark, sample_dir).collect()
    decided_sql = f"SELECT count(*) FROM claims WHERE {HOLDOUT_FILTER} AND claim_status IN ('Approved', 'Rejected')"
    assert [(sum(band.claim_count for band in bands),)] == sql_rows(
        sample_dir, decided_sql
    )
    for band_start, count, predicted, actual in bands:
        assert band_start <= predicted <= band_start + 0.1
        assert abs(predicted - actual) <= 4 * math.sqrt(
            predicted * (1 - predicted) / count
        )


def test_calibration_counts_decided_claims_and_includes_probability_one(spark):
    scored = make_df_from_columns(
        spark,
        claim_status=["Approved", "Rejected", "Rejected", None],
        reject_probability=[0.0, 0.25, 1.0, 0.1],
    )
    assert sorted(collect_rows(rejection.compute_calibration(scored, bands=2))) == [
        (0.0, 2, 0.125, 0.5),
        (0.5, 1, 1.0, 1.0),
    ]


def test_severity_model_outperforms_policy_type_median_baseline(spark, data_dir):
    training_sql = f"FROM claims WHERE claim_amount > 0 AND NOT {HOLDOUT_FILTER}"
    medians = dict(
        sql_rows(
            data_dir,
            f"SELECT policy_type, median(claim_amount::DOUBLE) {training_sql} GROUP BY 1",
        )
    )
    [(overall_median,)] = sql_rows(
        data_dir, f"SELECT median(claim_amount::DOUBLE) {training_sql}"
    )

    holdout = jobs.claim_severity_model(spark, data_dir)
    assert [(holdout.count(),)] == sql_rows(
        data_dir, f"SELECT count(*) FROM claims WHERE {HOLDOUT_FILTER}"
    )
    scored = holdout.where("claim_amount > 0").collect()
    model_error = sum(
        abs(math.log(row.predicted_amount / float(row.claim_amount))) for row in scored
    )
    baseline_error = sum(
        abs(
            math.log(
                medians.get(row.policy_type, overall_median) / float(row.claim_amount)
            )
        )
        for row in scored
    )
    assert model_error <= 0.96 * baseline_error


@pytest.mark.parametrize("job", [jobs.claim_rejection_model, jobs.claim_severity_model])
def test_holdout_claims_do_not_leak_into_training(spark, tiny_dir, tmp_path, job):
    holdout_claim = make_claim(
        policy_id=-1,
        claim_amount=2,
        claim_status="Rejected",
        reported_at=datetime(2024, 7, 1),
    )
    augmented = read_claims(spark, tiny_dir).unionByName(
        make_claims_df(spark, [holdout_claim] * 500)
    )
    augmented.write.parquet(str(tmp_path / "claims.parquet"))
    rescored = job(spark, str(tmp_path)).where("NOT policy_id <=> -1")
    assert_same_rows(collect_rows(rescored), collect_rows(job(spark, tiny_dir)))


def test_models_fit_each_policy_type_at_high_cardinality(at_scale):
    claims = at_scale.range(300_000).selectExpr(
        "string(id % 300) AS policy_type",
        "CAST(100 + 150 * (id % 300) AS DECIMAL(12, 2)) AS claim_amount",
        "if(id div 300 % 10 < 1 + 7 * (id % 2), 'Rejected', 'Approved') AS claim_status",
        "0 AS recovery_amount",
        "500 AS premium",
        "TIMESTAMP_NTZ '2024-01-15' AS reported_at",
    )
    distinct_claims = claims.drop("claim_status").distinct()
    scored = severity.score(
        rejection.score(distinct_claims, rejection.fit(claims)),
        severity.fit(claims, 2024),
    ).collect()
    assert len(scored) == 300
    for row in scored:
        assert row.predicted_amount == pytest.approx(float(row.claim_amount), rel=0.03)
        assert row.reject_probability == pytest.approx(
            0.8 if int(row.policy_type) % 2 else 0.1, abs=0.01
        )


def test_block_elimination_matches_closed_form_ridge_regression(spark):
    rng = np.random.default_rng(0)
    type_ids = rng.integers(4, size=200)
    sizes = rng.integers(-3, 4, size=200)
    targets = rng.normal(size=200)
    claims = make_df_from_columns(
        spark,
        policy_type=type_ids.astype(str),
        size=sizes,
        target=targets + type_ids * sizes,
    )
    model = linear.fit_linear(
        claims, claims.target, linear.GAUSSIAN, {"slope": claims["size"]}, ["slope"]
    )

    design = np.c_[
        np.ones(200), sizes, np.eye(4)[type_ids], np.eye(4)[type_ids] * sizes[:, None]
    ]
    penalty = np.diag([0.01, *[linear.PRIOR_CLAIMS] * 9])
    expected = design @ np.linalg.solve(
        design.T @ design + penalty, design.T @ (targets + type_ids * sizes)
    )
    assert sorted(model.add_score(claims, "score").toPandas().score) == pytest.approx(
        sorted(expected), abs=1e-4
    )


@pytest.mark.parametrize(
    "training",
    [
        [make_claim()],
        [make_claim(claim_status="Rejected", claim_amount=1)] * 3,
        [make_claim(), make_claim(claim_status="Rejected")],
    ],
    ids=["one claim", "one outcome", "equal inputs"],
)
def test_models_score_edge_cases_with_minimal_training_data(spark, training):
    training = make_claims_df(spark, training)
    edge_cases = make_claims_df(spark, EDGE_CASE_CLAIMS)
    scored = severity.score(
        rejection.score(edge_cases, rejection.fit(training)),
        severity.fit(training, 2024),
    ).collect()
    assert all(
        0 <= row.reject_probability <= 1 and 0 < row.predicted_amount < math.inf
        for row in scored
    )


def test_models_return_neutral_predictions_without_training_data(spark):
    empty_df = make_claims_df(spark, [])
    edge_cases = make_claims_df(spark, EDGE_CASE_CLAIMS)
    scored = severity.score(
        rejection.score(edge_cases, rejection.fit(empty_df)),
        severity.fit(empty_df, 2024),
    )
    assert collect_rows(scored.select("reject_probability", "predicted_amount")) == [
        (0.5, None)
    ] * len(EDGE_CASE_CLAIMS)


def assert_balanced(cells):
    for dimension in ("policy_type", "premium_band"):
        expected, actual = Counter(), Counter()
        for cell in cells:
            expected[cell[dimension]] += cell.claim_count * cell.expected_net_claim
            actual[cell[dimension]] += float(cell.total_net_claim)
        assert expected == pytest.approx(actual, rel=1e-9)
    assert all(cell.type_factor > 0 and cell.band_factor > 0 for cell in cells)
    assert all(
        cell.expected_net_claim == cell.type_factor * cell.band_factor for cell in cells
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_rate_factors_balance_every_type_and_band(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    cells = jobs.balanced_rate_factors(spark, data_dir).collect()
    assert_balanced(cells)
    experience_sql = """
        SELECT policy_type, 1 + len([1 FOR start IN [250, 500, 1000, 2000] IF premium >= start]),
               count(*), sum(claim_amount - recovery_amount)
        FROM claims WHERE policy_type IS NOT NULL AND premium > 0 AND claim_amount > recovery_amount GROUP BY ALL
    """
    assert sorted(cell[:4] for cell in cells) == sorted(
        sql_rows(data_dir, experience_sql)
    )


@pytest.mark.parametrize(
    "cells",
    [
        [("A", 100, 5), ("A", 300, 7), ("B", 700, 900), ("B", 1500, 1), ("C", 5000, 3)],
        [
            ("A", 100, 0.01),
            ("A", 300, 9e9),
            ("B", 300, 0.01),
            ("B", 700, 9e9),
            ("C", 700, 0.01),
            ("C", 1500, 5),
        ],
    ],
    ids=["unconnected bands", "extreme amounts"],
)
def test_rate_factors_balance_on_ill_conditioned_inputs(spark, cells):
    rows = [
        make_claim(policy_type=policy_type, premium=premium, claim_amount=amount)
        for policy_type, premium, amount in cells
    ]
    assert_balanced(rating.fit_rating_factors(make_claims_df(spark, rows)).collect())


def test_segmentation_converges_to_compact_clusters(spark, data_dir):
    segmented = (
        jobs.claim_segments(spark, data_dir).drop("policy_id").toPandas().astype(float)
    )
    valid_filter = "claim_amount > 0 AND premium > 0 AND recovery_amount BETWEEN 0 AND claim_amount"
    assert [(len(segmented),)] == sql_rows(
        data_dir, f"SELECT count(*) FROM claims WHERE {valid_filter}"
    )
    points = np.column_stack(
        [
            np.log(segmented.claim_amount),
            np.log(segmented.premium),
            segmented.recovery_amount / segmented.claim_amount,
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = segmented.segment.to_numpy(int) - 1
    assert set(labels) == set(range(5))

    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.9
    assert ((points - centroids[labels]) ** 2).sum() <= 0.42 * (points**2).sum()


@pytest.mark.parametrize(
    "amounts",
    [[100], [100, 200, 300], [100, 100.01, 100.02, 100.03, 9e9]],
    ids=["one", "three", "five, four close"],
)
def test_up_to_five_distinct_points_each_get_a_segment(spark, amounts):
    segmented = segments.segment_claims(
        make_claims_df(
            spark, [make_claim(claim_amount=amount) for amount in amounts * 3]
        )
    )
    assignments = sorted(set(collect_rows(segmented.select("claim_amount", "segment"))))
    assert [segment for _, segment in assignments] == list(range(1, len(amounts) + 1))


def test_segmentation_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(segments, "MOST_PASSES", 1)
    claims = make_claims_df(
        spark,
        [make_claim(claim_amount=amount) for amount in (100, 100.01, 100.02, 9e9)],
    )
    with pytest.raises(ArithmeticError, match="not settled"):
        segments.segment_claims(claims)


def test_anomaly_scores_decrease_smoothly_as_new_policy_type_grows(spark, sample_dir):
    sizes = range(20, 41)
    new_type_claims = [
        make_claim(policy_id=-size, policy_type=str(size), premium=90_000)
        for size in sizes
        for _ in range(size)
    ]
    claims = read_claims(spark, sample_dir).unionByName(
        make_claims_df(spark, new_type_claims)
    )
    scores = dict(
        collect_rows(
            anomalies.score_claims(claims)
            .where("policy_id < 0")
            .select("policy_id", "anomaly_score")
        )
    )
    assert all(
        0.9 * scores[-size] < scores[-size - 1] < scores[-size] for size in sizes[:-1]
    )
    assert scores[-29] < anomalies.ANOMALY_THRESHOLD


def test_anomaly_model_detects_injected_outliers_with_few_false_positives(
    spark, sample_dir
):
    injected = {
        "large_for_premium": make_claim(
            policy_id=-1, premium=800, claim_amount=900_000
        ),
        "small_for_premium": make_claim(
            policy_id=-2, policy_type="Rare", premium=800, claim_amount=0
        ),
        "unusual_premium": make_claim(
            policy_id=-3, premium=90_000, claim_amount=40_000
        ),
        "fails a rule": make_claim(
            policy_id=-4, premium=800, claim_amount=900_000, claim_status="Closed"
        ),
    }
    claims = read_claims(spark, sample_dir).unionByName(
        make_claims_df(spark, injected.values())
    )
    flagged = anomalies.find_anomalous_claims(claims).toPandas()

    detected = flagged[flagged.policy_id < 0].sort_values("policy_id", ascending=False)
    assert list(detected.main_reason) == list(injected)[:3]
    assert len(flagged) < 0.01 * claims.count()
    assert (
        flagged.anomaly_rank
        == flagged.anomaly_score.rank(method="min", ascending=False)
    ).all()


@pytest.mark.parametrize(
    "job", [jobs.balanced_rate_factors, jobs.claim_segments, jobs.claim_anomaly_model]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
