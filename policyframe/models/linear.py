"""Generalized linear models with separate coefficients for any number of lines of business.

Claims are scanned once and aggregated into weighted cells, and Newton's method iterates over the cells only. Each
step is one aggregation grouped by line. Line-specific unknowns are eliminated on the executors, so the driver solves
only for the few shared coefficients; the per-line deviations stay in a DataFrame.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.operators.joins import join_summary
from policyframe.sources.schemas import empty_table
from policyframe.workspace import materialize

# L2 regularization strength, roughly in equivalent claims. The shared intercept is almost unpenalized.
PRIOR_CLAIMS = 5.0
_INTERCEPT_PRIOR_CLAIMS = 0.01

REFERENCE_PREMIUM = 500.0
INTERCEPT = "level"

_TARGET_STEP = 2**-14
_MAX_ITERATIONS = 50
# Newton's method converges quadratically, so the error after a step of this size is far below the tolerance.
_CONVERGENCE_TOLERANCE = 0.02


@dataclass(frozen=True)
class Family:
    """A GLM family: the inverse link (``mean``), the ``variance`` function and its upper bound (``widest``)."""

    mean: Callable[[Column], Column]
    variance: Callable[[Column], Column]
    widest: float


GAUSSIAN = Family(lambda predictor: predictor, lambda mean: F.lit(1.0), widest=1.0)
BINOMIAL = Family(
    lambda predictor: 1 / (1 + F.exp(-predictor)),
    lambda mean: mean * (1 - mean),
    widest=0.25,
)


@dataclass(frozen=True)
class LinearModel:
    """Model coefficients keyed by term name; the ``INTERCEPT`` term is the constant 1.

    ``per_line`` has one row per ``line``; ``departures`` holds its deviation from ``shared`` for each of ``line_terms``.
    """

    terms: Mapping[str, Column]
    shared: Mapping[str, float]
    line_terms: Sequence[str]
    per_line: DataFrame

    def add_score(self, claims: DataFrame, output_col: str) -> DataFrame:
        """Add the linear predictor as ``output_col``. Unseen lines use only the shared coefficients."""
        with_line = claims.withColumn("_line", line_of_business())
        per_line = self.per_line.selectExpr(
            "line AS _line", "departures AS _departures"
        )
        joined = join_summary(with_line, per_line, ["_line"])
        return joined.withColumn(
            output_col, self.predictor(self.terms, "_departures")
        ).drop("_line", "_departures")

    def predictor(self, values: Mapping[str, Column], deviations_col: str) -> Column:
        """Build the linear predictor from term values and the per-line deviations array in ``deviations_col``."""
        slopes = {term: F.lit(slope) for term, slope in self.shared.items()}
        for i, term in enumerate(self.line_terms):
            slopes[term] += F.zeroifnull(F.col(deviations_col)[i])
        return sum(slope * values[term] for term, slope in slopes.items())


def fit_linear(
    claims: DataFrame,
    target: Column,
    family: Family,
    terms: Mapping[str, Column],
    line_terms: Sequence[str] = (),
) -> LinearModel | None:
    """Fit a generalized linear model of ``target``, or return None if there are no claims.

    Terms must be non-null and low-cardinality, since they are the grouping keys for the cells. Each line gets
    its own intercept, and its own slope for each term in ``line_terms``.
    """
    terms = {INTERCEPT: F.lit(1.0), **terms}
    cells = materialize(_aggregate_cells(claims, target, terms), "training-cells")
    if cells.isEmpty():
        return None
    empty_per_line = empty_table(
        claims.sparkSession, "line string, departures array<double>"
    )
    model = LinearModel(
        terms, dict.fromkeys(terms, 0.0), [INTERCEPT, *line_terms], empty_per_line
    )
    for _ in range(_MAX_ITERATIONS):
        model, max_delta = _newton_step(cells, family, model)
        if family is GAUSSIAN or max_delta < _CONVERGENCE_TOLERANCE:
            return model
    raise ArithmeticError(
        f"The coefficients have not settled after {_MAX_ITERATIONS} steps."
    )


def line_of_business() -> Column:
    """Derive the line of business by trimming and lowercasing ``policy_type``; null becomes an empty string."""
    return F.coalesce(F.lower(F.trim("policy_type")), F.lit(""))


def log_premium() -> Column:
    """Return the log premium relative to ``REFERENCE_PREMIUM``, so intercepts correspond to a typical premium."""
    return F.log(F.col("premium") / REFERENCE_PREMIUM)


def quantize(value: Column, step: float) -> Column:
    """Round ``value`` to a multiple of ``step`` to limit a term's cardinality."""
    return F.rint(value / step) * step


def split_by_time(claims: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split claims into train (before ``cutoff``) and test (on or after) sets. Rows with null ``reported_at`` are dropped."""
    before_cutoff = F.col("reported_at") < F.lit(cutoff).cast("timestamp_ntz")
    return claims.filter(before_cutoff), claims.filter(~before_cutoff)


def _aggregate_cells(
    claims: DataFrame, target: Column, terms: Mapping[str, Column]
) -> DataFrame:
    """Compute the claim count and mean target, grouped by line and term values."""
    keys = [
        line_of_business().alias("line"),
        *(term.cast("double").alias(name) for name, term in terms.items()),
    ]
    # Sum as fixed-point integers so the cells, and therefore the model, are independent of row order.
    target_sum = F.sum(F.rint(target / _TARGET_STEP).cast("long")) * _TARGET_STEP
    return claims.groupBy(*keys).agg(
        F.count("*").alias("weight"), (target_sum / F.count("*")).alias("label")
    )


def _newton_step(
    cells: DataFrame, family: Family, model: LinearModel
) -> tuple[LinearModel, float]:
    """Run one Newton step (exact for ``GAUSSIAN``); return the model and the approximate largest coefficient change."""
    n_local = len(model.line_terms)
    n_shared = len(model.shared)
    systems = _build_line_equations(cells, family, model)
    for pivot in range(n_local):
        systems = systems.withColumn("equations", _eliminate(F.col("equations"), pivot))
    systems = materialize(systems, "line-equations")

    indices = [
        (row, column)
        for row in range(n_local, n_local + n_shared)
        for column in range(n_local, n_local + n_shared + 1)
    ]
    local_delta_expr = f"max(array_max(transform(slice(equations, 1, {n_local}), row -> abs(row[{n_local + n_shared}]))))"
    *sums, max_local_delta = systems.selectExpr(
        *(f"sum(equations[{row}][{column}])" for row, column in indices),
        local_delta_expr,
    ).first()
    equations = np.reshape(sums, (n_shared, n_shared + 1))
    previous = np.array(list(model.shared.values()))
    prior = family.widest * np.array(
        [_INTERCEPT_PRIOR_CLAIMS, *[PRIOR_CLAIMS] * (n_shared - 1)]
    )
    deltas = np.linalg.solve(
        equations[:, :-1] + np.diag(prior), equations[:, -1] - prior * previous
    )

    def update_deviation(deviation: Column, index: Column) -> Column:
        row = F.col("equations")[index]
        return (
            deviation
            + row[n_local + n_shared]
            - sum(row[n_local + i] * delta for i, delta in enumerate(deltas.tolist()))
        )

    coefficients = dict(zip(model.shared, (previous + deltas).tolist(), strict=True))
    per_line = systems.select(
        "line", F.transform("departures", update_deviation).alias("departures")
    )
    return replace(model, shared=coefficients, per_line=per_line), max(
        max_local_delta, *np.abs(deltas)
    )


def _build_line_equations(
    cells: DataFrame, family: Family, model: LinearModel
) -> DataFrame:
    """Build each line's augmented Newton matrix: line-specific unknowns, shared unknowns, then the right-hand side."""
    mean = family.mean(
        model.predictor({term: F.col(term) for term in model.shared}, "departures")
    )
    fitted = join_summary(cells, model.per_line, ["line"]).withColumns(
        {
            "curvature": F.col("weight") * family.variance(mean),
            "residual": F.col("weight") * (F.col("label") - mean),
        }
    )
    unknowns = [*model.line_terms, *model.shared]
    prior = family.widest * PRIOR_CLAIMS
    matrix = [
        [
            *(f"sum(curvature * {x_i} * {x_j})" for x_j in unknowns),
            f"sum(residual * {x_i})",
        ]
        for x_i in unknowns
    ]
    deviations = [
        f"zeroifnull(max(departures[{i}]))" for i in range(len(model.line_terms))
    ]
    for i, deviation in enumerate(deviations):
        matrix[i][i] += f" + {prior}"
        matrix[i][-1] += f" - {prior} * {deviation}"
    rows = [F.expr(f"array({', '.join(row)})") for row in (deviations, *matrix)]
    return fitted.groupBy("line").agg(
        rows[0].alias("departures"), F.array(*rows[1:]).alias("equations")
    )


def _eliminate(equations: Column, pivot: int) -> Column:
    """Apply one Gauss-Jordan elimination step, zeroing the ``pivot`` column in all but the pivot row."""
    pivot_row = F.transform(
        equations[pivot], lambda entry: entry / equations[pivot][pivot]
    )

    def reduce_row(row: Column, index: Column) -> Column:
        reduced_row = F.zip_with(
            row, pivot_row, lambda entry, pivot_entry: entry - row[pivot] * pivot_entry
        )
        return F.when(index == pivot, pivot_row).otherwise(reduced_row)

    return F.transform(equations, reduce_row)
