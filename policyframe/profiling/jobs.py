"""Profiling jobs that run on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from policyframe.profiling import amounts, columns, extremes, sketches
from policyframe.sinks.parquet import export
from policyframe.sources.tables import read_claims
from policyframe.workspace import new_folder


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min, max, approximate quartiles, mean and standard deviation per numeric claims column."""
    return columns.numeric_profile(read_claims(spark, data_dir))


def top_category_values(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the most frequent policy types, statuses and customer names."""
    return columns.top_values(read_claims(spark, data_dir), count)


def amount_profile_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics, including quartiles and the 99th percentile, per money column and policy type."""
    return amounts.amount_profile(read_claims(spark, data_dir))


def amount_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in each policy type's claim amount distribution."""
    return amounts.yearly_drift(read_claims(spark, data_dir))


def claim_amount_outliers(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Return claims more than ``deviations`` standard deviations from their policy type's mean."""
    return extremes.find_outliers(read_claims(spark, data_dir), deviations)


def clipped_type_averages(
    spark: SparkSession, data_dir: str, deviations: float = 3.0, passes: int = 5
) -> DataFrame:
    """The average claim per policy type without the extreme amounts, so keying errors do not distort it."""
    return extremes.clipped_averages(read_claims(spark, data_dir), deviations, passes)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each claims column without shuffling any claim rows."""
    return sketches.distinct_estimates(read_claims(spark, data_dir))


def approx_frequent_customers(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Return customers that account for more than ``1 / one_in`` of claims, with estimated counts."""
    return sketches.frequent_customers(read_claims(spark, data_dir), one_in)


def approx_customer_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per policy type and month, then merge them to estimate distinct customers per period."""
    path = f"{output_dir or new_folder(spark, 'sketches')}/customer_sketches"
    sketches_df = export(
        sketches.monthly_customer_sketches(read_claims(spark, data_dir)), path
    )
    return sketches.roll_up_customers(sketches_df)


def approx_claim_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each claim's percentile rank within its policy type."""
    claims = read_claims(spark, data_dir)
    return sketches.amount_percentiles(
        claims.select("policy_id", "policy_type", "claim_amount")
    )
