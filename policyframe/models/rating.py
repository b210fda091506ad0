"""Fit balanced multiplicative insurance rating factors using the method of marginal totals.

Given the band factors, each policy type's factor has a closed-form solution. Newton's method therefore
solves only for the five band factors, with one small aggregation per step regardless of the number of types.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import total
from policyframe.workspace import materialize

# Inclusive lower bounds of premium bands 2, 3, 4 and 5.
BAND_LIMITS = (250, 500, 1000, 2000)

_CONVERGENCE_TOLERANCE = 1e-11
_MAX_ITERATIONS = 100


def premium_band(limits: Sequence[int] = BAND_LIMITS) -> Column:
    """Return the claim's 1-based premium band."""
    return sum(((F.col("premium") >= limit).cast("int") for limit in limits), F.lit(1))


def fit_rating_factors(
    claims: DataFrame, limits: Sequence[int] = BAND_LIMITS
) -> DataFrame:
    """Return claims experience and expected net claim (type factor times band factor) per policy type and premium band.

    Expected and actual net claim totals match within each type and within each band. Only claims with
    a non-null policy type, a positive premium and a positive net amount are included.
    """
    bands = range(1, len(limits) + 2)
    band_conditions = [premium_band(limits) == band for band in bands]
    experience = materialize(
        claims.filter("policy_type IS NOT NULL AND premium > 0 AND net_claim > 0")
        .groupBy("policy_type")
        .agg(
            F.array(*map(F.count_if, band_conditions)).alias("counts"),
            F.array(
                *(
                    total(F.when(in_band, F.col("net_claim")))
                    for in_band in band_conditions
                )
            ).alias("nets"),
            F.sum("net_claim").cast("double").alias("type_net"),
        ),
        "rating-experience",
    )
    band_factors = _solve_band_factors(experience, len(bands)).tolist()
    band = F.col("band")
    return (
        experience.select("*", F.posexplode("counts").alias("band", "claim_count"))
        .filter("claim_count > 0")
        .select(
            "policy_type",
            (band + 1).alias("premium_band"),
            "claim_count",
            F.col("nets")[band].alias("total_net_claim"),
            _type_factor(band_factors).alias("type_factor"),
            F.lit(band_factors)[band].alias("band_factor"),
        )
        .withColumn("expected_net_claim", F.col("type_factor") * F.col("band_factor"))
    )


def _exposures(band_factors: list[float]) -> Column:
    """Multiply the policy type's claim count in each band by that band's factor."""
    return F.zip_with(
        "counts", F.lit(band_factors), lambda count, factor: count * factor
    )


def _type_factor(band_factors: list[float]) -> Column:
    """Return the factor that makes a policy type's expected and actual totals match, given the band factors."""
    return F.col("type_net") / F.aggregate(
        _exposures(band_factors), F.lit(0.0), lambda acc, x: acc + x
    )


def _solve_band_factors(experience: DataFrame, n_bands: int) -> np.ndarray:
    """Solve for the band factors. ``overlap`` couples bands via shared policy types; its rows sum to expected net claims."""
    expected_by_band = [
        F.col("exposures")[band] * F.col("type_factor") for band in range(n_bands)
    ]
    actual_sums = F.array(
        *(F.sum(F.col("nets")[band]).cast("double") for band in range(n_bands))
    )
    overlap_sums = F.array(
        *(
            F.sum(a * b / F.col("type_net"))
            for a in expected_by_band
            for b in expected_by_band
        )
    )

    factors = np.ones(n_bands)
    for _ in range(_MAX_ITERATIONS):
        factor_list = factors.tolist()
        rated = experience.withColumns(
            {
                "exposures": _exposures(factor_list),
                "type_factor": _type_factor(factor_list),
            }
        )
        sums = rated.agg(
            actual_sums.alias("actual"), overlap_sums.alias("overlap")
        ).first()
        actual = np.nan_to_num(np.array(sums.actual, float))
        overlap = np.nan_to_num(np.array(sums.overlap, float)).reshape(n_bands, n_bands)
        expected = overlap.sum(axis=1)
        if np.allclose(expected, actual, rtol=_CONVERGENCE_TOLERANCE, atol=0):
            return factors
        factors *= np.exp(_newton_step(actual, expected, overlap))
    raise ArithmeticError(
        f"The rate factors did not balance within {_MAX_ITERATIONS} steps."
    )


def _newton_step(
    actual: np.ndarray, expected: np.ndarray, overlap: np.ndarray
) -> np.ndarray:
    """Return the Newton update to the log band factors, damped to prevent overshooting."""
    scale = 1 / np.sqrt(np.where(expected > 0, expected, 1.0))
    hessian = (np.diag(expected) - overlap) * np.outer(scale, scale)
    # The factors are identifiable only up to a common scale; a small ridge term makes the solution unique.
    step = scale * np.linalg.solve(
        hessian + 1e-12 * np.eye(len(scale)), scale * (actual - expected)
    )
    step_range = np.ptp(step)
    return step * np.log1p(step_range) / step_range
