"""Pipeline and data source settings, and parsing them from environment variables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from policyframe.functions.rules import ALLOWED_STATUSES, parse_list
from policyframe.functions.scoring import ScoringRule
from policyframe.sources.database import SPLIT_COLUMNS, Database, sql_server_url

# Maps each section to the environment variable that enables it. The last three also require "joins".
SECTION_SWITCHES = {
    "basic": "RUN_BASIC",
    "window": "RUN_WINDOW",
    "scoring": "RUN_UDF",
    "quality": "RUN_QUALITY",
    "profile": "RUN_PROFILE",
    "joins": "RUN_JOINS",
    "join_variants": "RUN_JOIN_DEMOS",
    "full_join": "RUN_JOINS",
    "pivot": "RUN_PIVOT",
}

# Values that enable a boolean flag.
TRUTHY_VALUES = ("1", "true", "yes", "y", "on")


@dataclass(frozen=True)
class TableNames:
    """Names of the four source tables."""

    claims: str = "claims"
    rates: str = "policy_rates"
    handlers: str = "claim_handlers"
    statuses: str = "claim_statuses"


# Default table names in the claims database.
DATABASE_TABLES = TableNames(
    "dbo.Claims", "dbo.PolicyRates", "dbo.ClaimHandlers", "dbo.ClaimStatus"
)


@dataclass(frozen=True)
class Settings:
    """Configuration for one run. By default every section runs and nothing is exported."""

    sections: frozenset[str] = frozenset(SECTION_SWITCHES)
    joins_only: bool = False
    fast_mode: bool = True
    tables: TableNames = TableNames()
    handler_key: str = "policy_type"
    status_keys: tuple[str, ...] = ("claim_status",)
    allowed_statuses: tuple[str, ...] = ALLOWED_STATUSES
    extra_scores: Mapping[str, ScoringRule] = field(default_factory=dict)
    preview_rows: int = 5
    top_values: int = 10
    cache_claims: bool = False
    export: bool = False
    output_dir: str | None = None
    export_files: int | None = None

    def __post_init__(self) -> None:
        unknown = set(self.sections) - set(SECTION_SWITCHES)
        if unknown:
            raise ValueError(
                f"Unknown sections {sorted(unknown)}; choose from {list(SECTION_SWITCHES)}."
            )


DEFAULT_SETTINGS = Settings()


class Environment:
    """Parses settings from a mapping of string variables, such as ``os.environ``."""

    def __init__(self, variables: Mapping[str, str]) -> None:
        self._variables = variables

    def settings(self, tables: TableNames = DEFAULT_SETTINGS.tables) -> Settings:
        """Build the run settings. ``RUN_ALL_SEQUENCE`` overrides the section flags and joins-only mode."""
        run_all = self.switch("RUN_ALL_SEQUENCE", True)
        return Settings(
            sections=frozenset(
                name
                for name, key in SECTION_SWITCHES.items()
                if run_all or self.switch(key, True)
            ),
            joins_only=not run_all
            and self.switch("RUN_MULTIPLE_JOIN_ONLY", Settings.joins_only),
            fast_mode=self.switch("FAST_MODE", Settings.fast_mode),
            tables=TableNames(
                claims=self.text("CLAIMS_TABLE", tables.claims),
                rates=self.text("POLICY_RATES_TABLE", tables.rates),
                handlers=self.text("CLAIM_HANDLER_TABLE", tables.handlers),
                statuses=self.text("CLAIM_STATUS_TABLE", tables.statuses),
            ),
            handler_key=self.text("CLAIM_HANDLER_JOIN_KEY", Settings.handler_key),
            status_keys=self.entries("CLAIM_STATUS_JOIN_KEY", ())
            or Settings.status_keys,
            allowed_statuses=self.entries(
                "ALLOWED_CLAIM_STATUSES", Settings.allowed_statuses
            ),
            preview_rows=self.count("PREVIEW_ROWS", Settings.preview_rows),
            top_values=self.count("PROFILE_TOP_N", Settings.top_values),
            cache_claims=self.switch("CACHE_CLAIMS", Settings.cache_claims),
            export=self.switch("EXPORT_OUTPUTS", Settings.export),
            output_dir=self.text("OUTPUT_DIR", "") or None,
            export_files=self.count("EXPORT_FILES", 0) or None,
        )

    def database(self, spark: SparkSession) -> Database:
        """Build the database source from ``JDBC_URL``, falling back to the ``SQL_SERVER_`` variables."""
        jdbc_properties = {
            key: self._variables.get(f"JDBC_{key.upper()}")
            for key in ("user", "password", "driver")
        }
        url = self.text("JDBC_URL", "") or sql_server_url(
            host=self.text("SQL_SERVER_HOST", "localhost"),
            port=self.count("SQL_SERVER_PORT", 1433),
            instance=self.text("SQL_SERVER_INSTANCE", "SQLEXPRESS"),
            database=self.text("SQL_SERVER_DB", "InsuranceDB"),
            integrated_security=not jdbc_properties["user"],
            trust_certificate=self.switch("SQL_SERVER_TRUST_CERTIFICATE", False),
            login_seconds=self.count("SQL_SERVER_CONNECT_TIMEOUT", 5),
        )
        return Database(
            spark,
            url,
            properties={key: value for key, value in jdbc_properties.items() if value},
            split_columns=self.entries("JDBC_SPLIT_COLUMNS", SPLIT_COLUMNS),
            rows_per_part=self.count("JDBC_ROWS_PER_PART", 0) or Database.rows_per_part,
            max_connections=self.count("JDBC_MAX_CONNECTIONS", 0)
            or Database.max_connections,
        )

    def text(self, key: str, default: str) -> str:
        """Return a variable with leading and trailing whitespace stripped."""
        return self._variables.get(key, default).strip()

    def switch(self, key: str, default: bool) -> bool:
        """Parse a variable as a case-insensitive boolean flag."""
        return (
            self.text(key, "").lower() in TRUTHY_VALUES
            if key in self._variables
            else default
        )

    def count(self, key: str, default: int) -> int:
        """Parse a variable as a non-negative integer, returning ``default`` if it is missing or invalid."""
        digits = self.text(key, "").removeprefix("+")
        return int(digits) if digits.isdecimal() else default

    def entries(self, key: str, default: tuple[str, ...]) -> tuple[str, ...]:
        """Parse a variable as a comma-separated list."""
        return parse_list(self._variables[key]) if key in self._variables else default
