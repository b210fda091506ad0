"""Pipeline entry point: loads the claims once and runs the enabled sections."""

import sys
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Self, TextIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from policyframe.plans.sections import Step, plan_steps
from policyframe.plans.settings import DEFAULT_SETTINGS, Settings
from policyframe.session import map_concurrently
from policyframe.sinks.console import format_table, preview
from policyframe.sources.tables import TableSource, load_claims
from policyframe.workspace import Scratch, materialize


@dataclass(frozen=True)
class Result:
    """The output of one step: the full DataFrame, its preview text and the cheapest way to count its rows."""

    section: str
    rows: DataFrame
    preview: str
    count: Callable[[], int]


@dataclass(frozen=True)
class Run:
    """The results of a run, keyed by name in section order.

    Results depend on the run's intermediate tables and cached claims, so they are valid until it is closed.
    """

    spark: SparkSession
    results: dict[str, Result]
    resources: ExitStack

    def __getitem__(self, name: str) -> DataFrame:
        return self.results[name].rows

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        """Release the cache and intermediate tables, including any staged database copy. Exports are kept."""
        self.resources.close()

    def summary(self) -> DataFrame:
        """Return one row per result with its position, section and row count."""
        results = self.results.values()
        counts = map_concurrently(self.spark, lambda result: result.count(), results)
        summary = {
            "position": pa.array(range(1, len(results) + 1), pa.int32()),
            "section": pa.array([result.section for result in results], pa.string()),
            "result_name": pa.array(list(self.results), pa.string()),
            "row_count": pa.array(counts, pa.int64()),
        }
        return self.spark.createDataFrame(pa.table(summary))


def run_claims(
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    console: TextIO | None = None,
) -> Run:
    """Load the claims once, run the steps enabled in ``settings``, and print a preview of each result.

    The steps are independent, so they run concurrently. Previews are written to ``console``
    (standard error by default); the basic section starts with a preview of the input claims.
    """
    scratch = Scratch()
    with ExitStack() as resources, scratch.collecting():
        resources.callback(scratch.release)
        claims = load_claims(source, settings.tables.claims)
        spark = claims.sparkSession
        steps = plan_steps(claims, source, settings)
        if settings.cache_claims:
            resources.callback(claims.persist().unpersist)

        results = map_concurrently(
            spark, lambda step: _execute_step(step, settings.preview_rows), steps
        )
        previews = [result.preview for result in results]
        if any(step.section == "basic" for step in steps):
            previews.insert(0, preview("basic: claims", claims, settings.preview_rows))
        print(*previews, sep="\n", file=console or sys.stderr)
        return Run(
            spark,
            {step.name: result for step, result in zip(steps, results, strict=True)},
            resources.pop_all(),
        )


def _execute_step(step: Step, preview_rows: int) -> Result:
    title = f"{step.section}: {step.name}"
    if step.brief:
        # A preview computes the entire result, so materialize it to avoid recomputing it later.
        df = materialize(step.build(), step.name)
        rows = df.coalesce(1).sortWithinPartitions(*df.columns).collect()
        preview_content = rows if step.is_preview else rows[:preview_rows]
        return Result(
            step.section,
            df,
            format_table(title, df.columns, preview_content),
            lambda: len(rows),
        )
    df = step.build()
    preview_content = preview(
        title, step.arrange(df) if step.arrange else df, preview_rows
    )
    return Result(step.section, df, preview_content, step.count or df.count)
