"""Tests for inbound file ingestion. All files, including the corrupt ones, are synthetic."""

import io
import random
import zipfile
from datetime import date
from decimal import Decimal
from functools import reduce
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables, damaged
from tests.builders import make_arrow_table, make_dataframe
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.workbooks import (
    MONTH_END,
    RawCell,
    nullify_unsupported_values,
    build_csv,
    make_inbound_file,
    build_cell_grid,
    build_workbook,
)
from tranchebook.errors import DataQualityError, MissingColumnError
from tranchebook.jobs import intake, queries
from tranchebook.sources import decoding, deliveries, schemas
from tranchebook.sources.csv_files import REQUEST_FILE_LAYOUT, scan_csv
from tranchebook.sources.deliveries import (
    ATTRIBUTE_FILE_LAYOUT,
    HOLDINGS_FILE_LAYOUT,
    TRANSACTION_FILE_LAYOUT,
    FileLayout,
)
from tranchebook.streaming.queries import stream_file_intake

NOTES_LAYOUT = FileLayout(
    "notes",
    "Notes",
    schemas.columns(label=schemas.TEXT, amount=schemas.MONEY, due=schemas.DATE),
    ("Label", "Amount", "Due"),
    formats=("xlsx", "csv"),
)
HEADER = list(NOTES_LAYOUT.headers)


def _decode_files(spark, *files: dict):
    return deliveries.decode_files(
        make_dataframe(spark, "inbound_files", list(files)),
        [NOTES_LAYOUT, *deliveries.LAYOUTS],
    )


def _parse_notes(spark, file_name: str, content: bytes) -> list[tuple]:
    parsed_df = deliveries.parse_typed_rows(
        _decode_files(spark, make_inbound_file(file_name, "notes", content)),
        NOTES_LAYOUT,
    )
    return to_sorted_tuples(parsed_df.drop("file_name", "file_date"))


@pytest.mark.parametrize(
    ("table", "layout", "file_format", "options"),
    [
        ("bond_holdings", HOLDINGS_FILE_LAYOUT, "xlsx", {"uses_1904": True}),
        ("bond_transactions", TRANSACTION_FILE_LAYOUT, "xlsx", {"inline": True}),
        ("bond_attributes", ATTRIBUTE_FILE_LAYOUT, "xlsx", {}),
        ("bond_attributes", ATTRIBUTE_FILE_LAYOUT, "csv", {}),
    ],
)
def test_table_round_trips_through_file_ingestion(
    spark, output_dir, table, layout, file_format, options
):
    rows = nullify_unsupported_values(generate_edge_case_tables(seed=2)[table])
    files = []
    for name, file_rows in {
        "B": rows[:40],
        "a": [],
        "é": rows[40:41],
        "\U0001f600": rows[41:],
    }.items():
        cells = build_cell_grid(layout, file_rows)
        sheets = {"Cover": [["Month end"]], layout.sheet: cells}
        content = (
            build_csv(cells)
            if file_format == "csv"
            else build_workbook(sheets, **options)
        )
        files.append(make_inbound_file(f"{name}.{file_format}", layout.kind, content))
    files_df = make_dataframe(spark, "inbound_files", files[::-1])
    ingested_df = intake.ingest_files(files_df, layout, file_format, output_dir)
    expected = [
        row | {"source_order": source_order}
        for source_order, row in enumerate(rows, start=1)
    ]
    assert_same_rows(
        ingested_df.select(schemas.TABLES[table].names),
        make_arrow_table(table, expected),
    )


def test_parses_xlsx_cell_types(spark):
    rich_text_cell = RawCell(
        't="inlineStr"><is><r><t>a_x000D_</t></r><r><t>b</t></r><rPh><t>c</t></rPh></is>'
    )
    rows = [
        HEADER,
        [rich_text_cell, RawCell("><f>1+1</f><v>2.00005</v>"), 45331.75],
        [],
        [RawCell("><v>20240131.0</v>"), " 1e3 ", "02/09/2024"],
        [
            RawCell('t="str"><f>A1</f><v> N/A</v>'),
            RawCell('t="e"><v>#DIV/0!</v>'),
            "45331",
        ],
        ["N/A", RawCell('t="b"><v>1</v>'), RawCell('t="d"><v>2024-02-09T18:00:00</v>')],
        [None, None, None, "only an ignored cell"],
    ]
    due_date = date(2024, 2, 9)
    assert _parse_notes(spark, "a.xlsx", build_workbook({"Notes": rows})) == [
        (2, "a\rb", Decimal("2.0001"), due_date),
        (4, "20240131.0", 1000, due_date),
        (5, " N/A", None, None),
        (6, None, None, due_date),
        (7, None, None, None),
    ]


def test_duplicate_header_uses_leftmost_column(spark):
    rows = [["Label", *[None] * 25, *HEADER], ["left", *[None] * 25, "right", 1]]
    assert _parse_notes(spark, "a.xlsx", build_workbook({"Notes": rows})) == [
        (2, "left", 1, None)
    ]


def test_csv_quoting_and_ragged_records(spark):
    long_label = "x" * 200_000
    text = f'Label,Amount,Due\n"a,""b""\r\nc\\",1\n\n 007 ,"NULL",2024-02-09,more\r\n{long_label}'
    assert _parse_notes(spark, "a.csv", text.encode()) == [
        (2, 'a,"b"\r\nc\\', 1, None),
        (3, " 007 ", None, date(2024, 2, 9)),
        (4, long_label, None, None),
    ]


def test_large_file_read_is_all_or_nothing(spark):
    content = build_csv([HEADER, *[[f"note {i}"] for i in range(25_000)]])
    assert [row[:2] for row in _parse_notes(spark, "a.csv", content)] == [
        (i + 2, f"note {i}") for i in range(25_000)
    ]
    assert _parse_notes(spark, "a.csv", content + b"\xff") == []


def test_invalid_files_are_rejected_with_reason_and_no_rows(spark):
    sheets = {"Cover": [], "Notes": [HEADER, ["kept"]]}
    padded_headers = [[f" {header}\xa0" for header in HOLDINGS_FILE_LAYOUT.headers]]
    cases = {
        "cut off.xlsx": (build_workbook(sheets)[:-30], "unreadable", None),
        "empty.xlsx": (b"", "unreadable", None),
        "broken cover.xlsx": (
            build_workbook(sheets, parts={"xl/0.xml": "<a>"}),
            "unreadable",
            None,
        ),
        "broken data.xlsx": (
            build_workbook(sheets, parts={"xl/1.xml": "<a>"}),
            "unreadable",
            None,
        ),
        "lost sheet.xlsx": (
            build_workbook(sheets, parts={"xl/0.xml": None}),
            "unreadable",
            None,
        ),
        "lost texts.xlsx": (
            build_workbook(sheets, parts={"xl/strings.xml": None}),
            "unreadable",
            None,
        ),
        "other format.xls": (build_workbook(sheets), "unreadable", None),
        "empty.csv": (b"", "unreadable", None),
        "latin.csv": ("Label,Amount,Due\né".encode("latin-1"), "unreadable", None),
        "misnamed.xlsx": (build_workbook({"notes": [HEADER]}), "missing_sheet", None),
        "late.xlsx": (
            build_workbook({"Notes": [[], HEADER]}),
            "missing_column",
            "Amount, Due, Label",
        ),
        "padded.csv": (b"label,Amount,Due \n1,2,3", "missing_column", "Due, Label"),
    }
    decoded_df = _decode_files(
        spark,
        *[
            make_inbound_file(name, "notes", content)
            for name, (content, *_) in cases.items()
        ],
        make_inbound_file("sound.xlsx", "notes", build_workbook(sheets)),
        make_inbound_file(
            "padded holdings.xlsx",
            "holdings",
            build_workbook({"Holdings": padded_headers}),
        ),
    )
    rejected_df = deliveries.get_rejected_files(decoded_df).select(
        "file_name", "reason", "missing_columns"
    )
    assert to_sorted_tuples(rejected_df) == sorted(
        (name, *expected) for name, (_, *expected) in cases.items()
    )
    assert to_sorted_tuples(
        deliveries.parse_typed_rows(decoded_df, NOTES_LAYOUT).select("file_name")
    ) == [("sound.xlsx",)]


def test_randomly_corrupted_files_do_not_fail_batch(spark):
    rng = random.Random(1)
    sheets = {"Notes": [HEADER, ["a", 1, MONTH_END]]}
    valid_workbook = build_workbook(sheets)
    with zipfile.ZipFile(io.BytesIO(valid_workbook)) as archive:
        members = {name: archive.read(name).decode() for name in archive.namelist()}
    contents = [damaged(rng, valid_workbook, bytes(range(256))) for _ in range(3_000)]
    for name in rng.choices(list(members), k=3_000):
        contents.append(
            build_workbook(
                sheets, parts={name: damaged(rng, members[name], '<>/"9-A ')}
            )
        )
    row_number_overflow_xml = members["xl/0.xml"].replace('r="2"', f'r="{10**30}"')
    contents.append(build_workbook(sheets, parts={"xl/0.xml": row_number_overflow_xml}))

    files = [
        make_inbound_file(f"{n}.xlsx", "notes", content)
        for n, content in enumerate(contents)
    ]
    decoded_df = _decode_files(spark, *files)
    counts_df = deliveries.receipts(decoded_df).select(F.count("*"), F.sum("row_count"))
    assert to_sorted_tuples(counts_df) == [
        (
            len(files),
            len(
                to_sorted_tuples(deliveries.parse_typed_rows(decoded_df, NOTES_LAYOUT))
            ),
        )
    ]


def test_invalid_dates_raise_or_are_recorded_until_corrected(spark, output_dir):
    def ingest_notes(due_date: str, file_date: date, **options):
        content = build_csv([HEADER, ["a", 1, due_date], ["b", 1, "N/A"]])
        files_df = make_dataframe(
            spark,
            "inbound_files",
            [make_inbound_file("a.csv", "notes", content, file_date)],
        )
        return intake.ingest_files(files_df, NOTES_LAYOUT, "csv", output_dir, **options)

    def read_date_rejects() -> list[tuple]:
        rejected_df = spark.read.parquet(f"{output_dir}/notes_csv_intake/date_rejects")
        return to_sorted_tuples(
            rejected_df.select("file_date", "row_no", "header", "value")
        )

    november = date(2024, 11, 29)
    with pytest.raises(DataQualityError, match="TBA"):
        ingest_notes("TBA", november, stop_on_bad_dates=True)
    ingest_notes("TBA", november)
    ingest_notes("soon", MONTH_END)
    assert read_date_rejects() == [
        (november, 2, "Due", "TBA"),
        (MONTH_END, 2, "Due", "soon"),
    ]
    assert ingest_notes("2025-01-01", MONTH_END).count() == 2
    assert read_date_rejects() == [(november, 2, "Due", "TBA")]


def test_reads_inbound_files_from_directory(spark, tmp_path):
    (tmp_path / "a.XLSX").write_bytes(
        build_workbook({"Notes": [HEADER, ["from a workbook"]]})
    )
    (tmp_path / "b.csv").write_bytes(build_csv([HEADER, ["from a CSV file"]]))
    files_df = deliveries.read_inbound_files(spark, str(tmp_path), "notes", MONTH_END)
    parsed_df = deliveries.parse_typed_rows(
        deliveries.decode_files(files_df, [NOTES_LAYOUT]), NOTES_LAYOUT
    )
    assert to_sorted_tuples(parsed_df.select("label")) == [
        ("from a CSV file",),
        ("from a workbook",),
    ]


def test_scan_csv_resolves_columns_by_header(spark, tmp_path):
    cells = [["Desk no.", "Cusips"], ['say "a"\nor \\', "012345678"], [" x ", "N/A"]]
    (tmp_path / "requests.csv").write_bytes(build_csv(cells))
    requests_df = scan_csv(spark, str(tmp_path), REQUEST_FILE_LAYOUT)
    assert requests_df.columns == ["cusip", "Desk no."]
    assert to_sorted_tuples(requests_df) == [
        (None, " x "),
        ("012345678", 'say "a"\nor \\'),
    ]
    with pytest.raises(MissingColumnError, match="Label, Amount, Due"):
        scan_csv(spark, str(tmp_path), NOTES_LAYOUT)


def test_batch_and_streaming_ingestion_match_on_sample_files(spark, medium_dir):
    readers = {
        queries.read_holdings_workbooks: "'holdings' AS file_kind, cusip",
        queries.read_transaction_workbooks: "'transactions', cusip",
        queries.read_attribute_csvs: "'attributes', attribute_cusip",
        queries.read_attribute_workbooks: "'attributes', attribute_cusip",
    }
    tables = [
        read(spark, medium_dir).selectExpr("file_date", *projection.split(", "))
        for read, projection in readers.items()
    ]
    batch_df = reduce(DataFrame.union, tables)
    group_keys = ["file_date", "file_kind"]
    streamed_df = stream_file_intake(spark, medium_dir)
    batch_counts_df = batch_df.groupBy(group_keys).agg(
        F.count("*"), F.count_distinct("cusip")
    )
    assert to_sorted_tuples(
        streamed_df.select(*group_keys, "row_count", "securities")
    ) == to_sorted_tuples(batch_counts_df)
    reject_counts_df = (
        queries.input_file_rejects(spark, medium_dir).groupBy(group_keys).count()
    )
    assert to_sorted_tuples(
        streamed_df.filter("rejected > 0").select(*group_keys, "rejected")
    ) == to_sorted_tuples(reject_counts_df)


def test_escaped_characters_are_decoded_in_strings_and_formulas(spark):
    formula = RawCell('t="str"><f>A1</f><v>c_x000D__x2013_</v>')
    cells = ["a_x2013__x005F_x0041_", "b_xD83D__xDE00__xD83D_", formula]
    content = build_workbook({"Notes": [HEADER, *[[cell] for cell in cells]]})
    labels = [label for _, label, *_ in _parse_notes(spark, "escapes.xlsx", content)]
    assert labels == ["a–_x0041_", "b😀\N{REPLACEMENT CHARACTER}", "c\r–"]


def test_rejects_workbook_with_negative_shared_string_index(spark):
    content = build_workbook({"Notes": [HEADER, [RawCell('t="s"><v>-1</v>')]]})
    rejected_df = deliveries.get_rejected_files(
        _decode_files(spark, make_inbound_file("odd.xlsx", "notes", content))
    )
    assert to_sorted_tuples(rejected_df.select("reason")) == [("unreadable",)]


def test_bare_carriage_return_does_not_terminate_record(spark):
    assert _parse_notes(spark, "odd.csv", b"Label,Amount,Due\r\na\rb,1\n") == [
        (2, "a\rb", 1, None)
    ]


@pytest.mark.parametrize(("ending", "row_count"), [(b"", 25_000), (b"\xff", 0)])
def test_large_file_is_parsed_once_without_partial_output(
    monkeypatch, ending, row_count
):
    monkeypatch.setattr(
        decoding, "_read_csv", parser_spy := Mock(wraps=decoding._read_csv)
    )
    content = "\n".join(["Label", *map(str, range(25_000))]).encode() + ending
    file_batch = pa.record_batch(
        {"file_kind": ["notes"], "file_format": ["csv"], "content": [content]}
    )
    decode_specs = {
        ("notes", "csv"): decoding.DecodeSpec("Notes", ["Label"], strip_headers=False)
    }
    schema = pa.schema({"row_count": pa.int64(), "texts": pa.list_(pa.string())})
    decoded = pa.Table.from_batches(
        decoding.decode_batches([file_batch], decode_specs, schema)
    )
    file_summary, *rows = decoded.to_pylist()
    assert (parser_spy.call_count, file_summary["row_count"]) == (1, row_count)
    assert [row["texts"] for row in rows] == [[str(i)] for i in range(row_count)]
