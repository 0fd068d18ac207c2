"""Parse delivered workbooks and CSV files into typed tables.

Each file is loaded as one row (name, kind, format, date, bytes). Executors decode each file
independently into cell text, and Spark expressions cast the cells to their column types.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tranchebook.errors import raise_if_not_empty
from tranchebook.functions.dates import parse_text_date, parse_serial_date
from tranchebook.functions.numbers import parse_number
from tranchebook.operators.joins import lookup
from tranchebook.operators.ordered import RunningAggregate, with_running_aggregates
from tranchebook.scratch import stage
from tranchebook.sources import decoding, schemas
from tranchebook.sources.tables import repartition_for_decoding

# Serialize the decoder with each task so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(decoding)

# Values that spreadsheets and their exports use for null, matched against the whole cell.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class FileLayout:
    """The read configuration for one kind of delivered file.

    Attributes:
        kind: The ``file_kind`` this layout applies to.
        sheet: The workbook sheet that holds the data, with the headers in row 1.
        schema: The schema of the resulting table.
        headers: The source header of each schema column. Their order in the file does not matter.
        formats: The accepted values of ``file_format``.
        strip_headers: Whether to strip surrounding whitespace from headers before matching.
        ordered: Whether row order across a date's files is significant.
    """

    kind: str
    sheet: str
    schema: StructType
    headers: tuple[str, ...]
    formats: tuple[str, ...] = ("xlsx",)
    strip_headers: bool = False
    ordered: bool = False


# Headers are spelled as in the delivered files and listed in each table's schema order.
HOLDINGS_FILE_LAYOUT = FileLayout(
    kind="holdings",
    sheet="Holdings",
    schema=schemas.HOLDINGS,
    headers=(
        "Portfolio Code",
        "CUSIP",
        "Current Face",
        "BASEMarket Value",
        "BASEOriginal Cost",
        "Issuer Name",
        "Coupon Rate",
        "Security Description",
        "Maturity Date",
        "Spread",
        "Factor",
        "Yield",
        "Investment Type",
    ),
    strip_headers=True,
)

TRANSACTION_FILE_LAYOUT = FileLayout(
    kind="transactions",
    sheet="Transactions",
    schema=schemas.BOOKING,
    headers=(
        "Portfolio",
        "Security ID",
        "Tran Type",
        "Security Description",
        "Coupon Rate",
        "Trade Date",
        "Settle Date",
        "Maturity Date",
        "Quantity",
        "Price",
        "Cost Proceeds",
    ),
    ordered=True,
)

ATTRIBUTE_FILE_LAYOUT = FileLayout(
    kind="attributes",
    sheet="Sheet1",
    schema=schemas.ATTRIBUTES,
    headers=(
        "Row Labels",
        "Manager",
        "Issuer Name",
        "SP Rating",
        "Moody Rating",
        "Fitch Rating",
        "KBRA Rating",
        "DBRS Rating",
        "WAL",
        "Implied DM",
        "Vintage",
        "Collateral Type",
        "Market Price",
        "Par Sub",
        "Issue Date",
        "Next Payment Date",
        "Non-Call Date",
    ),
    formats=("csv", "xlsx"),
)

LAYOUT_BY_TABLE = {
    "bond_holdings": HOLDINGS_FILE_LAYOUT,
    "bond_transactions": TRANSACTION_FILE_LAYOUT,
    "bond_attributes": ATTRIBUTE_FILE_LAYOUT,
}
LAYOUTS = tuple(LAYOUT_BY_TABLE.values())

_DECODED_SCHEMA = schemas.columns(
    file_name=schemas.TEXT,
    file_kind=schemas.TEXT,
    file_date=schemas.DATE,
    reason=schemas.TEXT,
    missing_columns=schemas.TEXT,
    row_count=schemas.LONG,
    row_no=schemas.LONG,
    record_no=schemas.LONG,
    uses_1904=schemas.BOOLEAN,
    texts=ArrayType(schemas.TEXT),
    is_number=ArrayType(schemas.BOOLEAN),
)
_LINEAGE_COLUMNS = ("file_name", "row_no", "file_date")


def scan_files(
    spark: SparkSession,
    path: str,
    layout: FileLayout,
    fail_on_invalid_dates: bool = False,
) -> DataFrame:
    """Read a file or a folder of files as a typed table, failing if any file is rejected.

    Use this to feed a report directly, where a missing file would silently lower the totals.
    """
    decoded_df = stage(
        decode_files(read_inbound_files(spark, path, layout.kind), [layout])
    )
    raise_if_not_empty(
        get_rejected_files(decoded_df).drop("file_date"), "unusable files"
    )
    if fail_on_invalid_dates:
        raise_if_not_empty(
            find_unparseable_dates(decoded_df, layout).drop("file_date"),
            "unreadable dates",
        )
    return build_table_rows(decoded_df, layout).drop(*_LINEAGE_COLUMNS)


def read_inbound_files(
    spark: SparkSession, path: str, file_kind: str, file_date: date | None = None
) -> DataFrame:
    """Read the files in a folder, or those matching a glob, as ``inbound_files`` rows."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.col("path").alias("file_name"),
            F.lit(file_kind).alias("file_kind"),
            F.lower(F.substring_index("path", ".", -1)).alias("file_format"),
            F.lit(file_date).cast(schemas.DATE).alias("file_date"),
            "content",
        )
    )


def decode_files(
    files_df: DataFrame,
    layouts: Sequence[FileLayout] = LAYOUTS,
    receipts_only: bool = False,
) -> DataFrame:
    """Return the data rows of every valid file, plus one receipt per file, valid or rejected.

    The other functions in this module take this result as input. Decoding is expensive, so stage
    the result before using it more than once.
    """
    specs = {
        (layout.kind, fmt): decoding.DecodeSpec(
            layout.sheet, layout.headers, layout.strip_headers
        )
        for layout in layouts
        for fmt in layout.formats
    }
    arrow_schema = to_arrow_schema(_DECODED_SCHEMA)
    decode = partial(
        decoding.decode_batches,
        wanted=specs,
        schema=arrow_schema,
        receipts_only=receipts_only,
    )
    repartitioned_df = repartition_for_decoding(
        files_df.select(schemas.INBOUND_FILES.names), "file_name"
    )
    return repartitioned_df.mapInArrow(decode, _DECODED_SCHEMA)


def receipts(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file, with its data row count or rejection reason."""
    return decoded_df.where(F.col("row_no").isNull()).select(
        "file_name", "file_kind", "file_date", "reason", "missing_columns", "row_count"
    )


def get_rejected_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files rejected as ``unreadable``, ``missing_sheet`` or ``missing_column``."""
    return receipts(decoded_df).where(F.col("reason").isNotNull()).drop("row_count")


def parse_typed_rows(
    decoded_df: DataFrame, layout: FileLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Return a layout's typed data rows with lineage columns. Unparseable values become null."""
    typed_cols = [
        _parse_decoded_cell(i, f.dataType).alias(f.name)
        for i, f in enumerate(layout.schema)
    ]
    return _filter_data_rows(decoded_df, layout).select(
        *_LINEAGE_COLUMNS, *keep, *typed_cols
    )


def build_table_rows(decoded_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Apply :func:`parse_typed_rows`, adding a per-date ``source_order`` for ordered layouts.

    Rows are numbered by file name and then by row. Only the per-file row counts are sorted: each
    row's position in its file is offset by the number of rows in earlier files.
    """
    if not layout.ordered:
        return parse_typed_rows(decoded_df, layout)
    counts_df = receipts(decoded_df).where(F.col("file_kind") == layout.kind)
    running_total = RunningAggregate(F.sum, F.col("row_count"))
    offsets_df = with_running_aggregates(
        counts_df, ["file_date"], ["file_name"], through=running_total
    ).select(
        "file_date",
        "file_name",
        (F.col("through") - F.col("row_count")).alias("rows_before"),
    )
    numbered_df = lookup(decoded_df, offsets_df, ["file_date", "file_name"]).withColumn(
        "source_order", F.col("rows_before") + F.col("record_no")
    )
    return parse_typed_rows(numbered_df, layout, keep=["source_order"])


def find_unparseable_dates(decoded_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return one row per cell in a date column that is neither a valid date nor a null token."""
    date_cells = [
        F.struct(
            F.lit(header).alias("header"),
            F.when(
                _parse_decoded_cell(i, schemas.DATE).isNull(),
                _parse_decoded_cell(i, schemas.TEXT),
            ).alias("value"),
        )
        for i, (header, field) in enumerate(zip(layout.headers, layout.schema))
        if field.dataType == schemas.DATE
    ]
    exploded_df = _filter_data_rows(decoded_df, layout).select(
        *_LINEAGE_COLUMNS, F.inline(F.array(*date_cells))
    )
    return exploded_df.where(F.col("value").isNotNull())


def parse_cell(text: Column, data_type: DataType) -> Column:
    """Parse a cell or CSV field as ``data_type``. Null tokens and invalid values become null."""
    if data_type == schemas.TEXT:
        return F.when(~text.isin(*NULL_TOKENS), text)
    if data_type == schemas.DATE:
        return parse_text_date(text)
    return parse_number(text, data_type)


def _filter_data_rows(decoded_df: DataFrame, layout: FileLayout) -> DataFrame:
    return decoded_df.where(
        (F.col("file_kind") == layout.kind) & F.col("row_no").isNotNull()
    )


def _parse_decoded_cell(col_index: int, data_type: DataType) -> Column:
    """Parse a decoded cell as ``data_type``. Numeric cells in date columns are serial dates."""
    text = F.col("texts")[col_index]
    if data_type != schemas.DATE:
        return parse_cell(text, data_type)
    serial_date = parse_serial_date(parse_number(text), F.col("uses_1904"))
    return F.when(F.col("is_number")[col_index], serial_date).otherwise(
        parse_cell(text, data_type)
    )
