"""Builders for small test tables. All names, amounts and malformed lines are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from policyframe.sources.schemas import CHANGES_SCHEMA, CLAIMS_SCHEMA
from policyframe.sources.tables import prepare_claims

SCHEMAS = {
    "claims": to_arrow_schema(CLAIMS_SCHEMA),
    "claim_changes": to_arrow_schema(CHANGES_SCHEMA),
    "policy_rates": pa.schema(
        {"policy_type": pa.string(), "rate": pa.decimal128(6, 4)}
    ),
    "claim_handlers": pa.schema(
        {"policy_type": pa.string(), "handler_name": pa.string()}
    ),
    "policy_handlers": pa.schema(
        {"policy_id": pa.int64(), "handler_name": pa.string()}
    ),
    "claim_statuses": pa.schema(
        {
            "status": pa.string(),
            "policy_type": pa.string(),
            "claim_amount": pa.decimal128(12, 2),
            "status_desc": pa.string(),
        }
    ),
    "claim_extract": pa.schema({"line_id": pa.int64(), "raw_line": pa.string()}),
}

# This timestamp falls in a daylight saving gap, so it does not exist in the test session's time zone.
START = datetime(2023, 3, 12, 2, 30)
HOT_POLICY_ID = 4_000_000_000
TICK = timedelta(microseconds=1)


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def make_claim(**overrides: object) -> dict:
    """Build a claim from defaults that pass every validation rule, then apply the overrides."""
    return {
        "policy_id": 1,
        "policy_type": "Auto",
        "customer_name": "Ada Quill",
        "claim_amount": 100,
        "recovery_amount": 0,
        "premium": 50,
        "claim_status": "Approved",
        "reported_at": START,
    } | overrides


def make_change(
    change_id: int, change_type: str = "update", **overrides: object
) -> dict:
    """Build a change log record for the default claim from ``make_claim``."""
    return (
        make_claim(
            change_id=change_id, change_type=change_type, changed_at=day(change_id)
        )
        | overrides
    )


def make_arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    schema = SCHEMAS[table_name]
    rows = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    columns = {
        field.name: [_coerce_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    }
    return pa.table(columns, schema=schema)


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), _spark_schema(table_name)
    )


def make_claims_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return prepare_claims(make_df(spark, "claims", rows))


def make_df_from_columns(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def add_file(data_dir: Path, table_name: str, rows: Iterable[Mapping | tuple]) -> None:
    """Append a Parquet part file to a table in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, tables: Mapping[str, list], files: int = 1) -> str:
    for table_name, rows in tables.items():
        for file_index in range(files):
            add_file(data_dir, table_name, rows[file_index::files])
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate tables with nulls, a hot policy key, a heavily duplicated row, boundary values and similar strings."""
    rng = random.Random(seed)

    def choice_or_null(*values: object) -> object:
        return None if rng.random() < 0.05 else rng.choice(values)

    boundaries = [
        limit + delta
        for limit in (0, 500, 1000, 1500, 2000, 3000)
        for delta in (-0.01, 0, 0.01)
    ]
    types = (
        ["Auto"] * 6
        + ["Home"] * 3
        + ["auto", "Auto ", "", "Café/Bar", "__HIVE_DEFAULT_PARTITION__"]
    )
    statuses = ["Approved", "Pending", "Rejected"] * 4 + [
        "Closed",
        "approved",
        "Pending ",
        "",
    ]
    names = [
        "Ada Quill",
        " ada  QUILL ",
        "Émile Voss",
        "émile Voss",
        "Émile Voss",
        "Bo Yarrow",
    ]
    names += ["UNKNOWN", " Unknown ", "", "  ", "\U0001d4b5ed", "Ｚed"]

    def random_claim() -> dict:
        policy_id = choice_or_null(
            HOT_POLICY_ID, rng.randrange(1, 60), rng.randrange(60, 400)
        )
        return {
            "policy_id": policy_id,
            "policy_type": choice_or_null(*types),
            "customer_name": (
                choice_or_null(*names)
                if policy_id is None or policy_id % 3
                else f"Firm {policy_id // 9}"
            ),
            "claim_amount": choice_or_null(
                500, rng.choice(boundaries), round(rng.lognormvariate(7, 1.5), 2)
            ),
            "recovery_amount": choice_or_null(
                0, 0, 0, 0, 0.01, -5, 500, round(rng.uniform(0, 300), 2)
            ),
            "premium": choice_or_null(
                0, -1, 249.99, 250, 500, 1000, 2000, round(rng.uniform(1, 3000), 2)
            ),
            "claim_status": choice_or_null(*statuses),
            "reported_at": choice_or_null(
                day(5 * rng.randrange(130)) + rng.choice([-1, 0, 0, 1]) * TICK
            ),
        }

    claims = [random_claim() for _ in range(600)]
    claims += [
        make_claim(
            policy_id=HOT_POLICY_ID,
            claim_status="Pending",
            claim_amount=3500,
            reported_at=day(200),
        )
    ] * 300
    claims += [
        dict.fromkeys(make_claim()),
        make_claim(policy_type="No amounts", claim_amount=None),
        make_claim(
            policy_type="Single",
            claim_amount="9999999999.99",
            recovery_amount="-9999999999.99",
        ),
        make_claim(
            policy_type="Unfitted", recovery_amount=None, customer_name="Long " * 800
        ),
        *[make_claim(policy_type="Constant", claim_amount="0.10", policy_id=-5)] * 13,
    ]
    rng.shuffle(claims)

    hot_key = {"policy_id": HOT_POLICY_ID, "reported_at": day(200)}
    changes = []
    for change_id in rng.sample(range(10_000), 450):
        target = rng.choice(
            [
                hot_key,
                rng.choice(claims[:150]),
                rng.choice([*claims[:150], random_claim()]),
            ]
        )
        key = {column: target[column] for column in hot_key}
        change_type = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        row = key if change_type == "delete" else random_claim() | key
        net = Decimal(str(row.get("claim_amount") or 0)) - Decimal(
            str(row.get("recovery_amount") or 0)
        )
        delay = (
            timedelta(days=rng.choice([0, 1, 30, 45])) + rng.choice([-1, 0, 1]) * TICK
        )
        change_fields = {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": (key["reported_at"] or START) + delay,
            "booked_net": choice_or_null(
                *(
                    net + Decimal(delta)
                    for delta in ("0", "0.0001", "-0.0001", "0.0002", "-100")
                )
            ),
        }
        changes += [row | change_fields] * rng.choice([1, 1, 1, 2])
    rng.shuffle(changes)

    handlers = ["Ira Stone", "IRA STONE", "Jo Marsh", "Kit Vale"]
    return {
        "claims": claims,
        "claim_changes": changes,
        "policy_rates": [
            ("Auto", 1.5),
            ("Auto", 1.25),
            ("Auto", 1.25),
            ("Home", 0),
            ("", None),
            (None, 2),
        ],
        "claim_handlers": [
            ("Auto", handlers[0]),
            ("Auto", handlers[0]),
            ("Auto", handlers[2]),
            ("Home", None),
            (None, "X"),
        ],
        "policy_handlers": [
            (
                choice_or_null(HOT_POLICY_ID, 7, rng.randrange(1, 90)),
                choice_or_null(*handlers),
            )
            for _ in range(45)
        ],
        "claim_statuses": [
            (
                choice_or_null(*statuses, "null", "policy_type", "a.b `c`"),
                choice_or_null(*types),
                choice_or_null(-3, 10.5),
                choice_or_null("Text"),
            )
            for _ in range(40)
        ],
        "claim_extract": list(enumerate(line for line, _ in EXTRACT_LINES * 2)),
    }


def make_extreme_value_tables(seed: int = 11) -> dict[str, list]:
    """Generate tables with IDs, amounts and timestamps at the limits of their data types."""
    rng = random.Random(seed)
    amounts = ["9999999999.99", "-9999999999.99", "9999999999.98", "0.01", "0", None]
    timestamps = [
        datetime.min,
        datetime(1582, 10, 10),
        datetime(1970, 1, 1) - TICK,
        datetime(2024, 7, 1),
        datetime.max,
    ]
    values_by_column = {
        "policy_id": [-(2**63), 2**63 - 1, 2**63 - 2, 0, None],
        "policy_type": ["Auto", "\x00", "..", "%2F", "x" * 3000, None],
        "customer_name": [
            "\N{KELVIN SIGN}im",
            "kim",
            "UN\N{KELVIN SIGN}NOWN",
            "unknown\n",
            "\t",
            None,
        ],
        "claim_amount": amounts,
        "recovery_amount": amounts,
        "premium": amounts,
        "claim_status": ["Approved", "Pending", "Rejected", "`", None],
        "reported_at": [*timestamps, None],
    }

    def random_record(*columns: str) -> dict:
        return {
            column: rng.choice(values_by_column[column])
            for column in columns or values_by_column
        }

    def random_change_fields(change_id: int) -> dict:
        change_type = rng.choice(["insert", "update", "delete", ""])
        booked_net = rng.choice(["99999999999.9999", None])
        return {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": rng.choice(timestamps),
            "booked_net": booked_net,
        }

    def random_rows(count: int, *columns: str) -> list[tuple]:
        return [tuple(random_record(*columns).values()) for _ in range(count)]

    change_ids = [*range(-(2**63), -(2**63) + 12), *range(2**63 - 12, 2**63)]
    return {
        "claims": [random_record() for _ in range(300)],
        "claim_changes": [
            random_record() | random_change_fields(change_id)
            for change_id in change_ids
        ],
        "policy_rates": [("Auto", "99.9999"), ("..", "-99.9999"), ("%2F", "0.0001")],
        "claim_handlers": random_rows(6, "policy_type", "customer_name"),
        "policy_handlers": random_rows(8, "policy_id", "customer_name"),
        "claim_statuses": random_rows(
            10, "claim_status", "policy_type", "claim_amount", "customer_name"
        ),
        "claim_extract": [
            (
                2**63 - 1,
                "999999999999999999|a|b|-9999999999.99|9999999999.99|0|c|0001-01-01 00:00:00",
            )
        ],
    }


EXTRACT_LINES = [
    ("7|Auto|Ada|10.5|-0.25|3|Approved|2023-03-12 02:30:00.000001", "loaded"),
    ("  007 | Auto\t|   | 9999999999.99 | -0 | 1 |  | 2024-02-29 23:59:59 ", "loaded"),
    ("|||||||", "loaded"),
    (" policy_id ", "header"),
    (
        "policy_id|policy_type|customer_name|claim_amount|recovery_amount|premium|claim_status|reported_at",
        "header",
    ),
    ("", "field_count"),
    ("7|Auto|Ada|1|1|1|Approved|2023-01-01 00:00:00|", "field_count"),
    ("P-7|Auto|Ada|N/A|1|1|Approved|never", "bad_id"),
    ("1234567890123456789|Auto|Ada|1|1|1|Approved|", "bad_id"),
    ("٧|Auto|Ada|1|1|1|Approved|", "bad_id"),
    ("7\n|Auto|Ada|1|1|1|Approved|", "bad_id"),
    ("7|Auto|Ada|12,50|1|1|Approved|never", "bad_amount"),
    ("7|Auto|Ada|1|1.005|1|Approved|", "bad_amount"),
    ("7|Auto|Ada|1|1|12345678901|Approved|", "bad_amount"),
    ("7|Auto|Ada|1.2E+03||.5|Approved|", "bad_amount"),
    ("7|Auto|Ada|1|1|1|Approved|2023-02-29 10:00:00", "bad_time"),
    ("7|Auto|Ada|1|1|1|Approved|2023-01-01 24:00:00", "bad_time"),
    ("7|Auto|Ada|1|1|1|Approved|2023-01-01 23:59:60", "bad_time"),
    ("7|Auto|Ada|1|1|1|Approved|2023-01-01T10:00:00", "bad_time"),
    ("7|Auto|Ada|1|1|1|Approved|2023-01-01 10:00:00.1234567", "bad_time"),
    ("7|Auto|Ada|1|1|1|Approved|0000-01-01 10:00:00", "bad_time"),
]


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is None or not pa.types.is_decimal(data_type):
        return value
    return round(Decimal(str(value)), data_type.scale)


def _spark_schema(table_name: str) -> object:
    return {"claims": CLAIMS_SCHEMA, "claim_changes": CHANGES_SCHEMA}.get(table_name)
