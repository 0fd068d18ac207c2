"""Builders for small input tables. All values are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tranchebook.sources import schemas
from tranchebook.sources.tables import Inputs

REPORT_DATE = date(2026, 1, 30)

PORTFOLIOS = [
    {"portfolio_code": code, "profile": profile, "portfolio_name": name}
    for code, profile, name in [
        ("PF0", "strategy", "IG"),
        ("PF1", "strategy", "IG"),
        ("PF2", "strategy", "HY"),
        ("PF3", "strategy", "Idle"),
        ("PF6", "accounts", "Account 6"),
        ("PF7", "accounts", "Fund 7/8: 50% é"),
        ("PF8", "accounts", "Fund 7/8: 50% é"),
        ("PF9", "accounts", "Idle account"),
    ]
]

SCALE = {
    "AAA": "AAA",
    "Aa2": "AA",
    "A": "A",
    "BBB": "BBB",
    "Baa1": "BBB",
    "BB": "BB",
    "B": "B",
    "CCC": "CCC",
    "NR": "NR",
    "WR": "NR",
}

_CONFIGURATION = {
    "portfolios": PORTFOLIOS,
    "rating_scale": [
        {"rating": key, "tranche_rating": value} for key, value in SCALE.items()
    ],
}
_SCHEMAS = schemas.TABLES | {
    "security_requests": schemas.columns(
        cusip=schemas.TEXT, desk=schemas.TEXT, remark=schemas.TEXT
    )
}


def utc_timestamp(
    day: int, hour: int = 0, minute: int = 0, second: int = 0
) -> datetime:
    """Return a UTC timestamp in January 2026."""
    return datetime(2026, 1, day, hour, minute, second, tzinfo=UTC)


def make_rows(columns: str, *values: tuple, **constants: object) -> list[dict]:
    """Build rows from tuples of the space-separated ``columns``, adding ``constants`` to each."""
    return [constants | dict(zip(columns.split(), row, strict=True)) for row in values]


def reply(
    response_id: int, payload: str | None, endpoint: str = "positions", **fields
) -> dict:
    """Build a successful feed response for the report date; ``fields`` override the defaults."""
    defaults = {
        "request_date": REPORT_DATE,
        "fetched_at": utc_timestamp(30),
        "http_status": 200,
    }
    return (
        defaults
        | {"response_id": response_id, "endpoint": endpoint, "payload": payload}
        | fields
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``. Missing columns are null."""
    schema = _SCHEMAS[name]
    money_columns = [field.name for field in schema if field.dataType == schemas.MONEY]
    decimal_rows = [
        row
        | {
            column: Decimal(str(row[column]))
            for column in money_columns
            if row.get(column) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(decimal_rows, to_arrow_schema(schema))


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), _SCHEMAS[name])


def inputs(spark: SparkSession, **tables: list[dict]) -> Inputs:
    """Build ``Inputs`` from the test configuration and the given tables."""
    dataframes = {
        name: make_dataframe(spark, name, rows)
        for name, rows in (_CONFIGURATION | tables).items()
    }
    return Inputs(spark, **dataframes)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except for the test configuration."""
    for name in _SCHEMAS:
        append_table_file(data_dir, name, (_CONFIGURATION | tables).get(name, []))
    return str(data_dir)


def append_table_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to the table ``name`` in ``data_dir``."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )
