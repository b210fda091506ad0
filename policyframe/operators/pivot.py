"""Dynamic pivot that infers its columns from the data and can be unpivoted losslessly."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import widen_precision
from policyframe.functions.names import column, make_unique_names

# Column names cannot distinguish all labels, so each column also stores its original label as metadata.
LABEL_METADATA = "pivot_label"


def pivot_sums(
    df: DataFrame, index_col: str, label_col: str, amount_col: str
) -> DataFrame:
    """Group by ``index_col``, pivot on ``label_col`` and sum ``amount_col``, filling empty cells with 0.

    Null and empty labels become the columns ``null`` and ``empty``, and colliding names are numbered.
    Raises ValueError if the number of labels exceeds ``spark.sql.pivotMaxValues``.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    df = df.withColumn(label_col, F.col(label_col).cast("string"))
    labels = [
        value
        for (value,) in df.select(label_col)
        .distinct()
        .orderBy(label_col)
        .take(limit + 1)
    ]
    if len(labels) > limit:
        raise ValueError(
            f"{label_col} has more than {limit} values, too many to give each a column."
        )

    names = make_unique_names(
        ("null" if value is None else value or "empty" for value in labels),
        taken=[index_col],
    )
    pivoted_df = (
        df.groupBy(index_col)
        .pivot(label_col, labels)
        .agg(F.sum(amount_col))
        .toDF(index_col, *names)
    )
    value_cols = [
        widen_precision(F.coalesce(column(name), F.lit(0))).alias(
            name, metadata={LABEL_METADATA: json.dumps(value)}
        )
        for name, value in zip(names, labels, strict=True)
    ]
    return pivoted_df.select(index_col, *value_cols)


def unpivot_sums(pivoted_df: DataFrame, label_col: str, amount_col: str) -> DataFrame:
    """Unpivot the output of ``pivot_sums`` to one row per cell, restoring the original labels."""
    index_field, *value_fields = pivoted_df.schema.fields
    cells = [
        F.struct(
            F.lit(json.loads(field.metadata[LABEL_METADATA]))
            .cast("string")
            .alias(label_col),
            column(field.name).alias(amount_col),
        )
        for field in value_fields
    ]
    empty_array = F.array().cast(
        f"array<struct<{label_col}: string, {amount_col}: decimal(38, 2)>>"
    )
    return pivoted_df.select(
        index_field.name, F.inline(F.array(*cells) if cells else empty_array)
    )
