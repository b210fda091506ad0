"""Jobs that run the full pipeline or individual sections on a directory of Parquet tables.

All jobs call ``run_claims`` and print their previews to standard error.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from policyframe.functions.counts import with_bigint_count
from policyframe.plans.run import Run, run_claims
from policyframe.plans.settings import DEFAULT_SETTINGS, Settings
from policyframe.sinks.commits import CommitLog
from policyframe.sources.tables import ParquetFolder

PROFILE_SIDE_RESULTS = ("numeric_summary", "top_category_values")


def claims_full_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the full pipeline, from load to export, and return the row count of each result."""
    with run_claims(
        ParquetFolder(spark, data_dir), replace(settings, export=True)
    ) as run:
        return run.summary()


def quality_check_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the failure count of each quality check, and print samples of violations and invalid claims."""
    return _run_sections(spark, data_dir, settings, "quality")["quality_check_report"]


def column_profile_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the data type, null count and distinct count of each claims column.

    Also registers the temporary views ``numeric_summary`` and ``top_category_values``. If ``settings.output_dir``
    is set, each run appends both, as the next ``commit``, to Parquet tables of the same names in that directory.
    """
    run = _run_sections(spark, data_dir, settings, "profile")
    for name in PROFILE_SIDE_RESULTS:
        run[name].createOrReplaceTempView(name)
        if settings.output_dir:
            commit_log = CommitLog(
                spark, f"{settings.output_dir}/{name}", run[name].schema
            )
            commit_log.write(commit_log.latest() + 1, run[name])
    return run["column_profile_report"]


def join_section_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    wide_counts: bool = False,
) -> DataFrame:
    """Return the row counts of the five joins, and print a preview of each.

    A ``row_count`` that overflows a bigint raises an error; set ``wide_counts`` to return decimals instead.
    """
    count_settings = replace(settings, fast_mode=False)
    counts_df = _run_sections(
        spark, data_dir, count_settings, "joins", "join_variants"
    )["join_section_counts"]
    return counts_df if wide_counts else with_bigint_count(counts_df, "row_count")


def rates_handlers_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run in joins-only mode and return every claim joined to its rate factors and handlers."""
    join_settings = replace(settings, sections=frozenset({"joins"}), joins_only=True)
    return run_claims(ParquetFolder(spark, data_dir), join_settings)[
        "rates_handlers_join"
    ]


def enriched_claims_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join claims to rates, handlers and statuses, export the result as ``joined``, and read it back."""
    return _run_sections(
        spark, data_dir, replace(settings, export=True), "joins", "full_join"
    )["enriched_claims_export"]


def _run_sections(
    spark: SparkSession, data_dir: str, settings: Settings, *sections: str
) -> Run:
    return run_claims(
        ParquetFolder(spark, data_dir),
        replace(settings, sections=frozenset(sections), joins_only=False),
    )
