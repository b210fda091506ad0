"""The fixed scales that claims are graded on, and the forms in which callers hand in rules of their own."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Context, Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
)

Grade = str | float


@dataclass(frozen=True)
class Scale:
    """Grades one column. Each step is (comparison, limit, grade), and the first step that holds wins."""

    source: str
    steps: Sequence[tuple[Callable[[Column, int], Column], int, Grade]]
    otherwise: Grade
    if_null: Grade

    def column(self) -> Column:
        """The grade as a native expression, which is never null."""
        value = F.col(self.source)
        graded = F.when(value.isNull(), self.if_null)
        for compare, limit, grade in self.steps:
            graded = graded.when(compare(value, limit), grade)
        return graded.otherwise(self.otherwise)


@dataclass(frozen=True)
class PythonRule:
    """A caller's function of one claim, for scores that a ``Scale`` cannot express.

    It gets the ``inputs`` columns as arguments: None for null, and ``Decimal`` for money.
    What it returns is converted to ``result_type``, and None is null. A number with more decimal
    places than the type has is rounded, halves away from zero.
    """

    function: Callable[..., Any]
    inputs: Sequence[str]
    result_type: DataType | str

    def column(self) -> Column:
        """The function's result. Only the input columns travel to Python, in Arrow batches."""
        declared = (
            DataType.fromDDL(self.result_type)
            if isinstance(self.result_type, str)
            else self.result_type
        )
        function = self.function
        convert = _get_type_converter(declared)
        arrow_type = to_arrow_type(declared)

        # Both are nested, so that they are shipped by value and executors need not have the library installed.
        def python_values(values: pa.Array) -> list:
            if not pa.types.is_decimal(values.type):
                return values.to_pylist()
            # Going through text is several times faster than Arrow's own conversion, and as exact.
            texts = values.cast(pa.string()).to_numpy(zero_copy_only=False)
            return [None if text is None else Decimal(text) for text in texts]

        def score_batch(*batch: pa.Array) -> pa.Array:
            results = map(function, *map(python_values, batch))
            return pa.array(
                [None if result is None else convert(result) for result in results],
                arrow_type,
            )

        return F.arrow_udf(score_batch, declared)(*self.inputs)


@dataclass(frozen=True)
class SparkRule:
    """A ``udf``, ``pandas_udf`` or ``arrow_udf`` as it is, or any other function from columns to a column."""

    function: Callable[..., Column]
    inputs: Sequence[str]

    def column(self) -> Column:
        """The function applied to the ``inputs`` columns."""
        return self.function(*map(F.col, self.inputs))


ScoringRule = Scale | PythonRule | SparkRule | Column


def score_column(rule: ScoringRule) -> Column:
    """The score that a rule of any form gives."""
    return rule if isinstance(rule, Column) else rule.column()


def _get_type_converter(declared: DataType) -> Callable[[Any], Any]:
    """A function that turns what a rule returns into the Python value that Arrow expects for the type."""
    rounding = Context(prec=38, rounding=ROUND_HALF_UP)
    if isinstance(declared, DecimalType):
        last_place = Decimal(1).scaleb(-declared.scale)
        return lambda value: rounding.quantize(Decimal(str(value)), last_place)
    if isinstance(declared, IntegralType):
        return lambda value: int(
            value
            if isinstance(value, int)
            else rounding.to_integral_value(Decimal(str(value)))
        )
    plain = {FractionalType: float, StringType: str, BooleanType: bool}
    return next(
        (convert for kind, convert in plain.items() if isinstance(declared, kind)),
        lambda value: value,
    )


# The limits and grades of the three standard scales.
CLAIM_CATEGORY = Scale(
    "claim_amount",
    steps=[(operator.lt, 500, "Low"), (operator.lt, 2000, "Medium")],
    otherwise="High",
    if_null="Unknown",
)
RISK_SCORE = Scale(
    "net_claim",
    steps=[(operator.le, 0, 0.0), (operator.lt, 500, 1.0), (operator.lt, 1500, 2.5)],
    otherwise=5.0,
    if_null=0.0,
)
HIGH_RISK_THRESHOLD = 3000
POLICY_STATUS = Scale(
    "net_claim",
    steps=[
        (operator.gt, HIGH_RISK_THRESHOLD, "High Risk"),
        (operator.gt, 1000, "Medium Risk"),
    ],
    otherwise="Low Risk",
    if_null="Pending",
)

STANDARD_SCALES = {
    "claim_category": CLAIM_CATEGORY,
    "risk_score": RISK_SCORE,
    "policy_status": POLICY_STATUS,
}


def is_high_risk() -> Column:
    """Whether the claim's ``policy_status`` is High Risk."""
    return F.col("net_claim") > HIGH_RISK_THRESHOLD
