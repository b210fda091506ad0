"""Step definitions for each pipeline section, and step selection based on the settings."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from policyframe.enrichment import audit, joins, ledger
from policyframe.enrichment.lookups import (
    conform_handlers,
    conform_rates,
    conform_statuses,
)
from policyframe.operators.sizes import repartition_if_small
from policyframe.plans.settings import Settings
from policyframe.profiling import columns
from policyframe.quality import checks, duplicates
from policyframe.reports import ranking, scoring, totals
from policyframe.session import map_concurrently, shared_between_threads
from policyframe.sinks.parquet import export
from policyframe.sources.schemas import require_columns
from policyframe.sources.tables import TableSource
from policyframe.workspace import materialize, new_folder

Builder = Callable[[], DataFrame]


@dataclass(frozen=True)
class Step:
    """A pipeline step that builds one result. ``arrange`` optionally transforms the result for its preview.

    ``brief`` marks a result that is small regardless of input size. ``is_preview`` marks one that is already limited
    to the configured preview size, so it is printed in full. ``count`` returns the row count without computing the rows.
    """

    section: str
    name: str
    build: Builder
    brief: bool = False
    is_preview: bool = False
    arrange: Callable[[DataFrame], DataFrame] | None = None
    count: Callable[[], int] | None = None


class SharedAggregates:
    """Claim aggregates shared across steps. Each is computed once, on first use."""

    def __init__(self, claims: DataFrame) -> None:
        self.row_count = shared_between_threads(claims.count)
        self.ties = shared_between_threads(
            lambda: materialize(ranking.count_amount_ties(claims), "amount-ties")
        )
        self.type_figures = shared_between_threads(
            lambda: materialize(totals.type_figures(claims), "type-figures")
        )


def plan_steps(
    claims: DataFrame, source: TableSource, settings: Settings
) -> list[Step]:
    """Return the steps to run. Required columns and join keys are validated here, before any step starts."""
    steps, aggregates = [], SharedAggregates(claims)
    if not settings.joins_only:
        claim_steps = (
            _build_report_steps(claims, aggregates, settings)
            + _build_quality_steps(claims, settings)
            + _build_profile_steps(claims, settings)
        )
        steps += [step for step in claim_steps if step.section in settings.sections]
    if "joins" not in settings.sections:
        return steps

    require_columns(claims, [settings.handler_key, *settings.status_keys], "claims")
    rates = conform_rates(source.read(settings.tables.rates))
    handlers = conform_handlers(
        source.read(settings.tables.handlers), settings.handler_key
    )
    steps += _build_join_steps(claims, aggregates, rates, handlers, settings)
    return steps + _build_export_steps(claims, rates, handlers, source, settings)


def _build_report_steps(
    claims: DataFrame, aggregates: SharedAggregates, settings: Settings
) -> list[Step]:
    def build_type_totals() -> DataFrame:
        return totals.type_totals(
            totals.publish_view(claims), aggregates.type_figures()
        )

    def build_window_report() -> DataFrame:
        return ranking.window_report(claims, aggregates.ties())

    def select_top_ranked(report_df: DataFrame) -> DataFrame:
        return report_df.filter(F.col("rank") <= settings.preview_rows).orderBy(
            F.desc("partition_total"), "row_num"
        )

    def build_risk_scores() -> DataFrame:
        return scoring.risk_scores(claims, settings.extra_scores)

    return [
        Step("basic", "policy_type_totals", build_type_totals),
        Step(
            "window",
            "claim_window_report",
            build_window_report,
            arrange=select_top_ranked,
            count=aggregates.row_count,
        ),
        Step(
            "scoring",
            "claim_risk_scoring",
            build_risk_scores,
            count=aggregates.row_count,
        ),
    ]


def _build_quality_steps(claims: DataFrame, settings: Settings) -> list[Step]:
    allowed_statuses = settings.allowed_statuses

    @shared_between_threads
    def get_duplicate_ids() -> DataFrame:
        return materialize(duplicates.find_duplicate_ids(claims), "repeated-ids")

    def build_report() -> DataFrame:
        return checks.build_failure_report(
            claims, allowed_statuses, get_duplicate_ids()
        )

    def build_samples() -> DataFrame:
        return checks.sample_violations(
            claims, allowed_statuses, settings.preview_rows, get_duplicate_ids()
        )

    return [
        Step("quality", "quality_check_report", build_report, brief=True),
        Step(
            "quality",
            "quality_issue_samples",
            build_samples,
            brief=True,
            is_preview=True,
        ),
        Step(
            "quality",
            "invalid_claim_rows",
            lambda: checks.find_invalid_claims(claims, allowed_statuses),
        ),
    ]


def _build_profile_steps(claims: DataFrame, settings: Settings) -> list[Step]:
    def materialize_value_counts(name: str) -> tuple[str, DataFrame]:
        return name, materialize(columns.value_counts(claims, name), "value-counts")

    @shared_between_threads
    def get_category_counts() -> dict[str, DataFrame]:
        column_names = [
            name for name in columns.CATEGORY_COLUMNS if name in claims.columns
        ]
        return dict(
            map_concurrently(
                claims.sparkSession, materialize_value_counts, column_names
            )
        )

    def build_top_values() -> DataFrame:
        return columns.top_values(
            claims, settings.top_values, counted=get_category_counts()
        )

    return [
        Step(
            "profile",
            "column_profile_report",
            lambda: columns.column_profile(claims, get_category_counts()),
            brief=True,
        ),
        Step(
            "profile",
            "numeric_summary",
            lambda: columns.numeric_profile(claims),
            brief=True,
        ),
        Step("profile", "top_category_values", build_top_values, brief=True),
    ]


def _build_join_steps(
    claims: DataFrame,
    aggregates: SharedAggregates,
    rates: DataFrame,
    handlers: DataFrame,
    settings: Settings,
) -> list[Step]:
    join_args = (claims, rates, handlers, settings.handler_key)

    @shared_between_threads
    def get_join_sizes() -> Row:
        return audit.compute_lookup_join_sizes(*join_args).first()

    def make_step(name: str, size_column: str, build: Builder) -> Step:
        return Step("joins", name, build, count=lambda: get_join_sizes()[size_column])

    main_join = make_step(
        "rates_handlers_join",
        "rates_handlers",
        lambda: joins.with_rates_and_handlers(*join_args),
    )
    if settings.joins_only:
        steps = [main_join]
    elif "join_variants" in settings.sections:
        get_type_stats = aggregates.type_figures
        steps = [
            make_step(
                "claims_with_rates_inner",
                "inner_rates",
                lambda: joins.with_rates(claims, rates, "inner"),
            ),
            make_step(
                "claims_with_rates_left",
                "left_rates",
                lambda: joins.with_rates(claims, rates, "left"),
            ),
            main_join,
            Step(
                "joins",
                "matching_claim_groups",
                lambda: joins.count_self_join_matches(claims, aggregates.ties()),
            ),
            make_step(
                "claims_with_type_summary",
                "type_summary",
                lambda: joins.with_type_summary(claims, get_type_stats()),
            ),
        ]
    else:
        return []
    if not settings.fast_mode:
        steps.append(
            Step(
                "joins",
                "join_section_counts",
                lambda: audit.compute_join_sizes(*join_args, aggregates.ties()),
                brief=True,
            )
        )
    return steps


def _build_export_steps(
    claims: DataFrame,
    rates: DataFrame,
    handlers: DataFrame,
    source: TableSource,
    settings: Settings,
) -> list[Step]:
    """Build the export steps, which write only if export is enabled. A joins-only run exports just the full join."""
    include_full_join = "full_join" in settings.sections and (
        settings.export or not settings.joins_only
    )
    include_pivot = "pivot" in settings.sections and not settings.joins_only
    if not include_full_join and not include_pivot:
        return []
    statuses = conform_statuses(
        source.read(settings.tables.statuses), settings.status_keys
    )
    output_dir = settings.output_dir or new_folder(claims.sparkSession, "export")

    def export_if_enabled(df: DataFrame, subdir: str) -> DataFrame:
        return (
            export(df, f"{output_dir}/{subdir}", files=settings.export_files)
            if settings.export
            else df
        )

    def build_enriched_claims() -> DataFrame:
        join_keys = settings.handler_key, settings.status_keys
        return export_if_enabled(
            joins.enrich(
                repartition_if_small(claims), rates, handlers, statuses, *join_keys
            ),
            "joined",
        )

    def build_pivot_export() -> DataFrame:
        return ledger.unpivot_statuses(
            export_if_enabled(
                ledger.status_pivot(statuses, settings.status_keys[0]), "pivot"
            )
        )

    steps = (
        [Step("export", "enriched_claims_export", build_enriched_claims)]
        if include_full_join
        else []
    )
    if include_pivot:
        require_columns(statuses, ledger.PIVOT_COLUMNS, "status")
        steps.append(
            Step(
                "export",
                "status_pivot_export",
                build_pivot_export,
                arrange=ledger.status_pivot,
            )
        )
    return steps
