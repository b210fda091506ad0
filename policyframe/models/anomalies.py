"""Claims that pass every quality rule and are still unlike the other claims of their type.

Three things are learned per policy type: how premiums are spread, how large a claim is for its
premium (both on a logarithmic scale), and how often each share of a claim is recovered. A claim's
``anomaly_score`` is the logarithm of how much less likely it is than the type's most ordinary claim.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import ratio
from policyframe.functions.rules import ALLOWED_STATUSES, passes_all, row_rules
from policyframe.operators.joins import join_summary
from policyframe.operators.ties import count_ties, rank_ties
from policyframe.workspace import materialize

# Every type's norms are learned as if it also had this many claims like those of the whole book.
PRIOR_CLAIMS = 50

# A score of 7 means about a thousand times less likely than an ordinary claim.
ANOMALY_THRESHOLD = 7.0

# Keeps a type whose figures hardly vary from making a small difference look enormous.
_MIN_VARIANCE = 0.01

# Band 0 holds the claims without a recovery, and each further band a quarter of the claim.
_RECOVERY_BANDS = range(5)


def find_anomalous_claims(
    claims: DataFrame, least_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """All clean claims that reach ``least_score``, with an ``anomaly_rank`` of 1 for the most unusual."""
    unusual = score_claims(claims).filter(F.col("anomaly_score") >= least_score)
    stored = materialize(
        unusual.withColumn("book", F.lit("all types")), "unusual-claims"
    )
    ties = rank_ties(
        count_ties(stored, ["book"], "anomaly_score"), ["book"], "anomaly_score"
    )
    ranks = ties.select(
        "anomaly_score", (F.col("tie_rows_before") + 1).alias("anomaly_rank")
    )
    ranked = join_summary(
        stored, materialize(ranks, "anomaly-ranks"), ["anomaly_score"]
    )
    return ranked.select("anomaly_rank", *unusual.columns)


def score_claims(
    claims: DataFrame, allowed_statuses: Sequence[str] = ALLOWED_STATUSES
) -> DataFrame:
    """The clean claims with their ``typical_amount``, ``anomaly_score`` and its ``main_reason``."""
    clean = _with_features(claims.filter(passes_all(row_rules(allowed_statuses))))
    size, price = F.col("size"), F.col("price")
    typical_size = F.col("mean_size") + F.col("slope") * (price - F.col("mean_price"))
    odd_amount = _gaussian_surprisal(size - typical_size, F.col("unexplained_variance"))
    odd_premium = _gaussian_surprisal(
        price - F.col("mean_price"), F.col("price_variance")
    )
    odd_recovery = F.col("band_surprises")[F.col("band")]

    oddest = F.greatest(odd_amount, odd_premium, odd_recovery)
    reason = (
        F.when(
            odd_amount == oddest,
            F.when(size > typical_size, "large_for_premium").otherwise(
                "small_for_premium"
            ),
        )
        .when(odd_premium == oddest, "unusual_premium")
        .otherwise("unusual_recovery")
    )
    return join_summary(clean, _fit_baselines(clean), ["policy_type"]).select(
        *claims.columns,
        _fast_round(F.expm1(typical_size), 2).alias("typical_amount"),
        _fast_round(odd_amount + odd_premium + odd_recovery, 4).alias("anomaly_score"),
        reason.alias("main_reason"),
    )


def _with_features(clean: DataFrame) -> DataFrame:
    recovered_share = F.zeroifnull(
        ratio(F.col("recovery_amount"), F.col("claim_amount"))
    )
    band = F.ceil(recovered_share * _RECOVERY_BANDS[-1])
    return clean.withColumns(
        {"size": F.log1p("claim_amount"), "price": F.log("premium"), "band": band}
    )


def _fit_baselines(clean: DataFrame) -> DataFrame:
    """One row per type. Norms follow from plain sums, so those of the whole book cost no further pass."""
    size, price = F.col("size"), F.col("price")
    terms = {
        "claims": F.lit(1),
        "size": size,
        "price": price,
        "size_size": size * size,
        "size_price": size * price,
        "price_price": price * price,
        **{
            f"band_{band}": (F.col("band") == band).cast("int")
            for band in _RECOVERY_BANDS
        },
    }
    own = materialize(
        clean.groupBy("policy_type").agg(
            *(F.sum(terms[name]).alias(name) for name in terms)
        ),
        "sums",
    )
    book = own.agg(
        F.struct(*((F.sum(name) / F.sum("claims")).alias(name) for name in terms))
    ).scalar()
    with_prior = {
        name: F.col(name) + PRIOR_CLAIMS * F.col(f"book.{name}") for name in terms
    }
    blended = own.withColumn("book", book).withColumns(with_prior)

    mean = {name: F.col(name) / F.col("claims") for name in terms}
    price_variance = F.greatest(
        mean["price_price"] - mean["price"] ** 2, F.lit(_MIN_VARIANCE)
    )
    covariance = mean["size_price"] - mean["size"] * mean["price"]
    unexplained = mean["size_size"] - mean["size"] ** 2 - covariance**2 / price_variance
    # One more claim in every band keeps a share that was never seen from being impossible.
    in_band = [F.col(f"band_{band}") + 1 for band in _RECOVERY_BANDS]
    norms = blended.select(
        "policy_type",
        mean["size"].alias("mean_size"),
        mean["price"].alias("mean_price"),
        price_variance.alias("price_variance"),
        (covariance / price_variance).alias("slope"),
        F.greatest(unexplained, F.lit(_MIN_VARIANCE)).alias("unexplained_variance"),
        F.array(*(F.log(F.greatest(*in_band) / claims) for claims in in_band)).alias(
            "band_surprises"
        ),
    )
    return materialize(norms, "claim-norms")


def _gaussian_surprisal(deviation: Column, variance: Column) -> Column:
    """The logarithm of how much less likely ``deviation`` is than none, under a normal distribution."""
    return deviation * deviation / (2 * variance)


def _fast_round(value: Column, places: int) -> Column:
    """Like ``round``, which goes through decimals and is many times slower."""
    return F.rint(value * 10**places) / 10**places
