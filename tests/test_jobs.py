"""Tests for batch job outputs, including after reruns and interruptions."""

import csv
import json
import math
from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    REPORT_DATE,
    append_table_file,
    make_dataframe,
    inputs,
    reply,
    make_rows,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    run_sql,
    run_reference_query,
    to_sorted_tuples,
)
from tests.workbooks import (
    nullify_unsupported_values,
    build_csv,
    make_inbound_file,
    build_cell_grid,
    build_workbook,
)
from tranchebook import __main__ as command_line
from tranchebook.config import ACCOUNTS, LEGACY, STRATEGY, Portfolios
from tranchebook.errors import DataQualityError
from tranchebook.jobs import backfill, exports, extracts, queries, reports, runner
from tranchebook.jobs.reports import FailurePolicy
from tranchebook.plans import shared
from tranchebook.plans.book import Book
from tranchebook.plans.extracts import requested_attributes
from tranchebook.plans.report import stacked_report
from tranchebook.plans.template import Template
from tranchebook.quality.queries import (
    missing_attribute_requests,
    transaction_quarantine,
)
from tranchebook.scratch import stage
from tranchebook.sinks.output import JobOutput, build_partition_path, partition
from tranchebook.sinks.publishing import Publisher
from tranchebook.sources.csv_files import REQUEST_FILE_LAYOUT, scan_csv
from tranchebook.sources.deliveries import (
    ATTRIBUTE_FILE_LAYOUT,
    HOLDINGS_FILE_LAYOUT,
    TRANSACTION_FILE_LAYOUT,
    scan_files,
)
from tranchebook.sources.tables import Inputs
from tranchebook.statements import render_statement

ACCOUNT_RULES = {
    "scope": "profile = 'accounts'",
    "lot_column": "investment_type",
    "position_attributes": "manager, wal, tranche_rating",
}
DETAIL_STATEMENTS = {
    "master": "security_master",
    "positions": "enriched_positions",
    "ledger": "transaction_ledger",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("inputs"), **generate_edge_case_tables(seed=3)
    )


def _read_csv_records(folder: str) -> list[list[str]]:
    """Return the header followed by the data rows of every CSV part file in an export."""
    parts = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts[0][:1] + [record for part in parts for record in part[1:]]


def _fail(*_, **__):
    raise InterruptedError


def test_interrupted_run_preserves_previous_report(
    spark, data_dir, output_dir, monkeypatch
):
    book = Book.open(spark, data_dir, ACCOUNTS)
    filtered_book = Book(book.inputs, ACCOUNTS, book.portfolios.without("PF6"))
    read_published = partial(
        reports.read_published, spark, output_dir, "accounts_report", REPORT_DATE
    )

    def interrupt_after_details(target_book: Book) -> None:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(reports, "stacked_report", _fail)
            reports.publish_report(target_book, REPORT_DATE, output_dir)

    def assert_published(**overrides: str) -> None:
        for table, name in (DETAIL_STATEMENTS | {"report": "accounts_report"}).items():
            assert_same_rows(
                read_published(table),
                run_reference_query(name, data_dir, **ACCOUNT_RULES | overrides),
            )

    interrupt_after_details(book)
    with pytest.raises(FileNotFoundError):
        read_published("ledger")
    outputs = reports.publish_report(book, REPORT_DATE, output_dir)
    assert outputs["report"].path.endswith(
        "/report/date_stamp=20260130/view=All Portfolios"
    )
    interrupt_after_details(filtered_book)
    assert_published()
    reports.publish_report(filtered_book, REPORT_DATE, output_dir)
    assert_published(scope="profile = 'accounts' AND portfolio_code <> 'PF6'")


def test_report_scans_each_input_once(spark, data_dir):
    book = Book.open(spark, data_dir).staged()
    tables = (
        book.master,
        book.positions,
        book.ledger,
        reports.issue_date_rejects(book),
    )
    assert not [file for df in tables for file in df.inputFiles() if data_dir in file]


def test_data_quality_errors_are_recorded_or_fail_before_writing(spark, output_dir):
    attributes = make_rows(
        "attribute_cusip issue_date",
        ("held", "TBA"),
        ("held", "20240131.0"),
        ("unheld", "TBA"),
    )
    lots = [{"portfolio_code": "PF0", "cusip": "held"}] * 2
    book = Book(
        inputs(
            spark, bond_holdings=lots, bond_attributes=attributes, bond_transactions=[]
        )
    )
    for policy, error_pattern in (
        (FailurePolicy(bad_dates=True), "TBA"),
        (FailurePolicy(conflicts=True), "conflicts"),
    ):
        with pytest.raises(DataQualityError, match=error_pattern):
            reports.publish_report(book, REPORT_DATE, output_dir, stop_on=policy)
    assert not Path(output_dir).exists()
    reports.publish_report(book, REPORT_DATE, output_dir)
    rejects_df = reports.read_published(
        spark, output_dir, "strategy_report", REPORT_DATE, "issue_date_rejects"
    )
    assert to_sorted_tuples(rejects_df) == [("held", "TBA")]


def test_empty_rerun_clears_only_its_date_partition(spark, data_dir, output_dir):
    book = Book.open(spark, data_dir)
    for day in (date(2026, 1, 29), REPORT_DATE):
        reports.store_details(book, day, output_dir)
    reports.store_details(
        Book(book.inputs, portfolios=Portfolios({})), REPORT_DATE, output_dir
    )
    publisher = Publisher(spark, output_dir, "strategy_report")
    for day, expected_count in (
        (date(2026, 1, 29), book.ledger.count()),
        (REPORT_DATE, 0),
    ):
        run = publisher.current(build_partition_path(reports.DETAILS, day)).run
        assert (
            spark.read.parquet(run.path(build_partition_path("ledger", day))).count()
            == expected_count
        )


def test_rerun_with_corrected_scope_matches_fresh_run(spark, data_dir):
    scopes = {
        date(2026, 1, 29): "profile = 'strategy'",
        REPORT_DATE: "profile = 'strategy' AND portfolio_code <> 'PF1'",
    }
    amount_exprs = {"ledger": "quantity", "master": "0", "positions": "market_value"}
    expected = []
    for day, scope in scopes.items():
        for table, amount_expr in amount_exprs.items():
            subquery = render_statement(DETAIL_STATEMENTS[table], scope=scope)
            sql = f"SELECT count(*), count(DISTINCT cusip), sum({amount_expr}) FROM ({subquery})"
            expected.append((day, table, *to_sorted_tuples(run_sql(sql, data_dir))[0]))
    assert to_sorted_tuples(queries.replace_detail_tables(spark, data_dir)) == expected


def test_account_reports_are_scoped_to_their_portfolio_codes(
    spark, data_dir, output_dir
):
    summary_df = queries.per_account_reports(spark, data_dir, output_dir)
    (root,) = Path(output_dir).glob(
        "accounts_report/runs/*/report_per_portfolio/*=20260130"
    )
    expected_summary = []
    for name in Book.open(spark, data_dir, ACCOUNTS).portfolios.names:
        expected = run_reference_query(
            "accounts_report", data_dir, scope=f"portfolio_name = '{name}'"
        )
        partition_dir = partition("portfolio_name", name)
        assert_same_rows(spark.read.parquet(f"{root}/{partition_dir}"), expected)
        for section_no in range(1, 13):
            section_rows = [
                row for row in expected.to_pylist() if row["section_no"] == section_no
            ]
            data_rows = [row for row in section_rows if not row["is_placeholder"]]
            face_by_cusip = {
                row["cusip"]: row["face_value"] or row["current_face"] or 0
                for row in data_rows
            }
            metrics = (
                len(data_rows),
                len(face_by_cusip.keys() - {None}),
                sum(face_by_cusip.values()),
            )
            expected_summary.append(
                (name, section_no, *metrics, len(section_rows) > len(data_rows))
            )
    assert to_sorted_tuples(summary_df) == expected_summary


def test_manifest_records_row_count_for_each_job_output(spark, data_dir, output_dir):
    manifest = queries.run_jobs_by_name(spark, data_dir, output_dir).collect()
    rules = {STRATEGY: {}, ACCOUNTS: ACCOUNT_RULES, LEGACY: {"trim_ratings": "true"}}
    expected = {
        (profile.name, output): run_reference_query(name, data_dir, **settings).num_rows
        for profile, settings in rules.items()
        for output, name in (DETAIL_STATEMENTS | {"report": profile.name}).items()
    }
    expected["attribute_extract", "extract"] = run_reference_query(
        "attribute_extract", data_dir
    ).num_rows
    assert {
        (row.job_name, row.output_name): row.row_count for row in manifest
    } == expected
    assert {row.date_stamp for row in manifest} == {"20260130"}
    assert (
        len({row.output_path for row in manifest if Path(row.output_path).is_dir()})
        == 13
    )


@pytest.fixture
def staged(monkeypatch) -> list:
    """Capture every DataFrame the reports stage to scratch storage during the test."""
    staged_dfs = []

    def stage_spy(df):
        staged_dfs.append(df)
        return stage(df)

    monkeypatch.setattr(shared, "stage", stage_spy)
    return staged_dfs


def test_batched_reports_share_staged_data_without_changing_results(
    spark, data_dir, output_dir, staged
):
    rules = {STRATEGY: {}, ACCOUNTS: ACCOUNT_RULES, LEGACY: {"trim_ratings": "true"}}
    runner.run_jobs(
        spark, [profile.name for profile in rules], data_dir, output_dir, "2026/01/30"
    )

    # The three reports use two distinct scopes and two distinct sets of rating rules.
    scanned_files = [
        Path(file) for df in staged for file in df.inputFiles() if data_dir in file
    ]
    scan_counts = Counter(file.parent.stem for file in scanned_files)
    assert scan_counts == {
        "bond_holdings": 2,
        "bond_transactions": 2,
        "bond_attributes": 2,
    }
    assert sum("settle_dates" in df.columns for df in staged) == 1
    for profile, settings in rules.items():
        read_published = partial(
            reports.read_published, spark, output_dir, profile.name, REPORT_DATE
        )
        for table, name in (DETAIL_STATEMENTS | {"report": profile.name}).items():
            assert_same_rows(
                read_published(table), run_reference_query(name, data_dir, **settings)
            )
        rejects_df = reports.issue_date_rejects(Book.open(spark, data_dir, profile))
        assert_same_rows(read_published("issue_date_rejects"), rejects_df)


def test_single_report_stages_only_its_inputs(spark, data_dir, output_dir, staged):
    runner.run_jobs(spark, [LEGACY.name] * 2, data_dir, output_dir, "2026/01/30")
    assert len(staged) == 3


def test_shared_totals_respect_view_and_exclude_feed_report(spark, data_dir, tmp_path):
    def run_reports(*names: str) -> list:
        report_dir = str(tmp_path / names[0])
        runner.run_jobs(
            spark, names, data_dir, report_dir, "2026/01/30", runner.ReportOptions("IG")
        )
        read_published = partial(
            reports.read_published,
            spark,
            report_dir,
            report_date=REPORT_DATE,
            view="IG",
        )
        return [read_published(name) for name in names]

    strategy_df, legacy_df, feed_df = run_reports(
        STRATEGY.name, LEGACY.name, extracts.FEED_REPORT.name
    )
    assert_same_rows(
        strategy_df, run_reference_query("strategy_report", data_dir, view="'IG'")
    )
    assert_same_rows(
        legacy_df, run_reference_query("legacy_report", data_dir, view="'IG'")
    )
    assert_same_rows(feed_df, *run_reports(extracts.FEED_REPORT.name))


@pytest.mark.parametrize(
    ("names", "date_text"),
    [
        (["legacy_report", "nightly"], "2026/01/30"),
        (["legacy_report"], "30/01/2026"),
        ([], None),
    ],
)
def test_invalid_arguments_are_rejected_before_writing(
    spark, data_dir, output_dir, names, date_text
):
    with pytest.raises(ValueError):
        runner.run_jobs(spark, names, data_dir, output_dir, date_text)
    assert not Path(output_dir).exists()


def test_cli_runs_jobs_from_files(spark, tmp_path, output_dir, monkeypatch, capsys):
    lot = {
        "portfolio_code": "PF0",
        "cusip": "012345678",
        "current_face": 100,
        "market_value": 99,
    }
    lots = [lot, lot, lot | {"portfolio_code": "PF2"}]
    attribute = {
        "attribute_cusip": "012345678",
        "sp_rating": "N/A",
        "moody_rating": "Aa2",
    }
    files = {
        "holdings.xlsx": build_workbook(
            {"Lots": build_cell_grid(HOLDINGS_FILE_LAYOUT, lots)}
        ),
        "transactions.xlsx": build_workbook(
            {"Transactions": build_cell_grid(TRANSACTION_FILE_LAYOUT, [lot])}
        ),
        "attributes.csv": build_csv(
            build_cell_grid(ATTRIBUTE_FILE_LAYOUT, [attribute])
        ),
        "requests.csv": build_csv([["Cusips", "Desk no."], ["012345678", "7"]]),
        "replies.json": b'{"positions": [{"securityId": "012345678", "wal": 2.5}]}',
        "template.json": json.dumps(queries.BRIEF_TEMPLATE).encode(),
    }
    args = [
        "strategy_report",
        "attribute_extract",
        "-d",
        "2026/01/30",
        "-o",
        output_dir,
    ]
    args += ["-i", write_tables(tmp_path / "configuration")]
    args += ["--holdings-sheet", "Lots", "--view", "IG", "--measure", "proceeds"]
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
        args += [f"--{Path(name).stem}", str(tmp_path / name)]
    monkeypatch.setattr(command_line, "build_session", lambda: spark)

    command_line.main(args)
    manifest = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    paths = {entry["output_name"]: entry["output_path"] for entry in manifest}
    holdings_df = spark.read.parquet(paths["report"]).filter("cusip IS NOT NULL")
    assert to_sorted_tuples(holdings_df.select("title", "current_face")) == [
        ("CLO/ABS Debt - AA", 200)
    ]
    assert [record[-2:] for record in _read_csv_records(paths["holdings_aa"])] == [
        ["Current Face", "Market Value"],
        ["200.0000", "198.0000"],
    ]
    assert [record[:4] for record in _read_csv_records(paths["extract"])] == [
        ["cusip", "Desk no.", "security_id", "wal"],
        ["012345678", "7", "012345678", "2.5"],
    ]

    # Truncate the workbook to simulate a corrupt file.
    (tmp_path / "holdings.xlsx").write_bytes(files["holdings.xlsx"][:100])
    with pytest.raises(SystemExit):
        command_line.main(args)
    assert "unusable files" in capsys.readouterr().err


def test_all_views_report_matches_single_view_reports(spark, data_dir, output_dir):
    published_df = queries.all_views_report(spark, data_dir, output_dir)
    for view in ("All Portfolios", "HY", "IG", "Idle"):
        expected = run_reference_query("strategy_report", data_dir, view=f"'{view}'")
        assert_same_rows(
            published_df.filter(F.col("view") == view).drop("view"), expected
        )
    assert published_df.count() == 4 * expected.num_rows


def test_full_report_is_exported_with_default_labels(spark, data_dir, output_dir):
    summary_df = queries.report_csv_export(spark, data_dir, output_dir)
    counts_sql = f"SELECT section_no, title, count(*) FROM ({render_statement('strategy_report')}) GROUP BY ALL"
    assert to_sorted_tuples(summary_df.drop("section")) == to_sorted_tuples(
        run_sql(counts_sql, data_dir)
    )
    (export_dir,) = Path(output_dir).glob("strategy_report/paydowns_export/*/*")
    assert ", ".join(_read_csv_records(export_dir)[0]) == (
        "Type, Cusip, Security Description, Settle Date, Issuer, Tranche Rating, Face Value"
    )


def test_unmanaged_directory_is_never_overwritten(spark, tmp_path):
    unmanaged_file = tmp_path / "job" / "table" / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        JobOutput(spark, str(tmp_path), "job").replace("table", spark.range(1))
    with pytest.raises(ValueError):
        JobOutput(spark, str(tmp_path), "other").replace("../job", spark.range(1))
    assert unmanaged_file.read_text() == "keep me"


def test_extract_preserves_text_and_quarantines_malformed_responses(spark, output_dir):
    remarks = [
        ' padded, "quoted" ',
        "two\nlines",
        "two\r\nlines",
        "lone\rend",
        "back\\",
        "#note",
    ]
    requests = [{"cusip": "012345678", "remark": remark} for remark in remarks] + [
        {"cusip": "new"}
    ]
    record = {"securityId": "012345678", "portfolioManager": "Straße", "sp": " A"}
    responses = [reply(1, json.dumps({"positions": [record, record]})), reply(2, "{")]
    job_inputs = inputs(spark, security_requests=requests, feed_responses=responses)
    for _ in range(2):
        _, output = extracts.extract_attributes(job_inputs, REPORT_DATE, output_dir)

    header, *records = _read_csv_records(output.path)
    column_indices = [
        header.index(name)
        for name in ("cusip", "remark", "manager", "sp_rating", "par_sub")
    ]
    assert sorted([record[i] for i in column_indices] for record in records) == [
        *[["012345678", remark, "STRASSE", " A", "0.0"] for remark in sorted(remarks)],
        ["new", "", "UNKNOWN", "NR", ""],
    ]
    assert output.rows.count() == len(requests)
    rejects_df = spark.read.parquet(f"{output_dir}/attribute_extract/rejected_replies")
    assert to_sorted_tuples(rejects_df.select("payload", "reason")) == [
        ("{", "bad_json")
    ]


def test_request_columns_colliding_with_feed_columns_are_rejected(spark):
    requests_df = make_dataframe(spark, "security_requests", []).withColumn(
        "WAL", F.lit(1)
    )
    with pytest.raises(ValueError, match="WAL"):
        requested_attributes(requests_df, make_dataframe(spark, "feed_positions", []))


def test_section_is_exported_in_line_order_with_template_labels(
    spark, data_dir, output_dir
):
    lines_df = queries.template_section_export(spark, data_dir, output_dir).orderBy(
        "line_no"
    )
    export_dir = f"{output_dir}/strategy_report/sales_export/date_stamp=20260130/view=All Portfolios"
    strings_df = lines_df.select(
        [F.col(name).cast("string") for name in lines_df.columns[1:]]
    ).fillna("")
    expected_rows = [list(row) for row in strings_df.collect()]
    assert _read_csv_records(export_dir) == [
        list(queries.SALE_TEMPLATE),
        *expected_rows,
    ]


def test_manager_section_uses_profile_heading(spark, data_dir, output_dir):
    book = Book.open(spark, data_dir, LEGACY)
    lines_df = exports.export_section(
        book, "managers", ["CLO/ABS Debt"], REPORT_DATE, output_dir
    )
    assert to_sorted_tuples(lines_df) == to_sorted_tuples(
        run_reference_query("manager_list", data_dir).select(["line_no", "manager"])
    )


@pytest.mark.parametrize(
    ("section", "labels"),
    [
        ("swaps", ["Cusip", "Face Value"]),
        ("sales", ["Face Value"]),
        ("holdings_bb", ["Cusip", "Current Face"]),
        ("sales", ["Cusip", "CUSIP", "Face Value"]),
    ],
)
def test_invalid_templates_are_rejected(section, labels):
    with pytest.raises(ValueError):
        Template(STRATEGY, section, labels)


def test_request_list_round_trips_through_csv(spark, small_dir, output_dir):
    requests_df = missing_attribute_requests(spark, small_dir, output_dir)
    reloaded_df = scan_csv(
        spark, f"{output_dir}/attribute_requests/requests", REQUEST_FILE_LAYOUT
    )
    assert_same_rows(reloaded_df.select("cusip"), requests_df.select("cusip"))


def test_each_validated_transaction_is_either_clean_or_quarantined(
    spark, data_dir, output_dir
):
    quarantined_df = transaction_quarantine(spark, data_dir, output_dir).select(
        "source_order"
    )
    clean_df = spark.read.parquet(f"{output_dir}/transaction_screening/clean").select(
        "source_order"
    )
    expected = run_reference_query("transaction_ledger", data_dir, scope="true").select(
        ["source_order"]
    )
    assert_same_rows(clean_df.union(quarantined_df), expected)


def test_backfill_isolates_dates_and_resumes_after_interruption(
    spark, tmp_path, output_dir, monkeypatch
):
    files, expected = [], {}
    for seed, day in enumerate(
        [date(2024, 9, 30), date(2024, 10, 31), date(2024, 12, 31)]
    ):
        tables = {
            name: nullify_unsupported_values(rows)
            for name, rows in generate_edge_case_tables(seed).items()
        }
        transactions = sorted(
            tables["bond_transactions"], key=lambda row: row["source_order"]
        )
        file_specs = [
            (HOLDINGS_FILE_LAYOUT, tables["bond_holdings"]),
            (TRANSACTION_FILE_LAYOUT, transactions[:300]),
            (TRANSACTION_FILE_LAYOUT, transactions[300:]),
            (ATTRIBUTE_FILE_LAYOUT, tables["bond_attributes"][:8]),
        ]
        for i, (layout, rows) in enumerate(file_specs):
            content = build_workbook({layout.sheet: build_cell_grid(layout, rows)})
            files.append(
                make_inbound_file(f"{day}-{i}.xlsx", layout.kind, content, day)
            )
        content = build_csv(
            build_cell_grid(ATTRIBUTE_FILE_LAYOUT, tables["bond_attributes"][8:])
        )
        files.append(make_inbound_file(f"{day}.csv", "attributes", content, day))
        expected[day] = run_reference_query(
            "strategy_report", write_tables(tmp_path / str(day), **tables)
        )
    # The only input for November is a simulated corrupt file.
    files.append(
        make_inbound_file("damaged.xlsx", "holdings", b"PK", date(2024, 11, 29))
    )
    expected[date(2024, 11, 29)] = run_reference_query(
        "strategy_report", write_tables(tmp_path / "nothing")
    )
    job_inputs = Inputs(
        spark, write_tables(tmp_path / "delivered", inbound_files=files)
    )

    side_effects = iter([stacked_report, _fail])

    def fail_on_second_batch(book, editions):
        return next(side_effects)(book, editions=editions)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "stacked_report", fail_on_second_batch)
        backfill.backfill_reports(job_inputs, output_dir, dates_per_pass=2)
    completed_files = set(
        Path(output_dir).glob("*/runs/*/*/date_stamp=20241031/**/*.parquet")
    )

    published_df = backfill.backfill_reports(job_inputs, output_dir, dates_per_pass=2)
    for day, report in expected.items():
        assert_same_rows(
            published_df.filter(F.col("file_date") == day).drop("file_date"), report
        )
    assert completed_files == set(
        Path(output_dir).glob("*/runs/*/*/date_stamp=20241031/**/*.parquet")
    )
    read_published = partial(
        reports.read_published, spark, output_dir, "strategy_report_backfill"
    )
    quarantined_df = read_published(date(2024, 11, 29), "quarantine")
    assert to_sorted_tuples(quarantined_df.select("file_name", "reason")) == [
        ("damaged.xlsx", "unreadable")
    ]
    master_df = read_published(date(2024, 12, 31), "master")
    assert_same_rows(
        master_df, run_reference_query("security_master", str(tmp_path / "2024-12-31"))
    )


def test_backfill_uses_only_inbound_files_and_rebuilds_changed_dates(
    spark, tmp_path, output_dir
):
    def make_holdings_file(name: str, cusip: str, day: date) -> dict:
        rows = build_cell_grid(
            HOLDINGS_FILE_LAYOUT, [{"portfolio_code": "PF0", "cusip": cusip}]
        )
        return make_inbound_file(
            name, "holdings", build_workbook({"Holdings": rows}), day
        )

    def backfill_holdings() -> list[tuple]:
        lines_df = queries.report_backfill_from_files(spark, data_dir, output_dir)
        return to_sorted_tuples(lines_df.select("file_date", "cusip").dropna())

    day1 = date(2024, 10, 31)
    day2 = date(2024, 11, 29)
    files = [
        make_holdings_file("1.xlsx", "a", day1),
        make_holdings_file("2.xlsx", "b", day2),
    ]
    table_holdings = [{"portfolio_code": "PF0", "cusip": "direct"}]
    data_dir = write_tables(
        tmp_path / "input", inbound_files=files, bond_holdings=table_holdings
    )
    queries.strategy_report(spark, data_dir, output_dir, day2)
    assert backfill_holdings() == [(day1, "a"), (day2, "b")]
    append_table_file(
        data_dir, "inbound_files", [make_holdings_file("late.xlsx", "c", day2)]
    )
    assert backfill_holdings() == [(day1, "a"), (day2, "b"), (day2, "c")]
    partition_dirs = Path(output_dir).glob(
        "strategy_report_backfill/runs/*/report/date_stamp=*"
    )
    assert sorted(path.name[-4:] for path in partition_dirs) == ["1031", "1129", "1129"]


def test_template_renders_every_section_in_line_order(spark, data_dir, output_dir):
    cells_df = queries.templated_report(spark, data_dir, output_dir, view="HY")
    cusips = to_sorted_tuples(
        cells_df.filter("label = 'Cusip'").select("section_no", "line_no", "text_value")
    )
    (run_dir,) = Path(output_dir).glob("templated_report/runs/*")
    _, *contents = _read_csv_records(*run_dir.glob("contents/*/*"))
    assert contents[2] == ["3", "sales", "Sale Transactions"] and len(contents) == 12
    for section_no, name, _ in contents[1:]:
        header, *records = _read_csv_records(*run_dir.glob(f"{name}_export/*/view=HY"))
        expected = [
            cusip or "" for section, _, cusip in cusips if section == int(section_no)
        ]
        assert header == list(queries.BRIEF_TEMPLATE[name])
        assert [record[header.index("Cusip")] for record in records] == expected

    proceeds = run_reference_query("trade_proceeds", data_dir).to_pylist()
    hy_buy_proceeds = {
        r["proceeds"]
        for r in proceeds
        if (r["side"], r["portfolio_view"]) == ("BUY", "HY")
    }
    amounts_df = cells_df.filter("section_no = 4 AND label = 'Market Value'").select(
        "amount_value"
    )
    assert (
        set()
        < {amount for (amount,) in to_sorted_tuples(amounts_df)} - {0}
        <= hy_buy_proceeds
    )


@pytest.mark.parametrize(
    "change",
    [{"holdings_nr": None}, {"sales": ["Cusip", "Face Value"]}, {"swaps": ["Cusip"]}],
)
def test_incomplete_report_template_is_rejected(spark, data_dir, output_dir, change):
    modified_template = queries.BRIEF_TEMPLATE | change
    template = {name: labels for name, labels in modified_template.items() if labels}
    with pytest.raises(ValueError):
        queries.templated_report(spark, data_dir, output_dir, template=template)
    assert not Path(output_dir).exists()


def test_exported_extract_can_be_ingested_as_attribute_file(spark, output_dir):
    remarks = [
        ' padded, "quoted" ',
        "two\r\nlines",
        "lone\rend",
        "back\\",
        "#😀",
        "N/A",
        "",
    ]
    record = {
        "securityId": "012345678",
        "wal": "1e999",
        "dm": 1e-7,
        "nextCallDate": "0999-01-02",
    }
    job_inputs = inputs(
        spark,
        security_requests=[
            {"cusip": "012345678", "remark": remark} for remark in remarks
        ],
        feed_responses=[reply(1, json.dumps({"positions": [record]}))],
    )
    output = extracts.export_attribute_file(job_inputs, REPORT_DATE, output_dir)
    assert _read_csv_records(output.path)[0][:5] == [
        "Cusips",
        "desk",
        "remark",
        "securityId",
        "WAL",
    ]
    assert to_sorted_tuples(output.rows.select("remark")) == [(None,)] * 2 + sorted(
        zip(remarks[:5])
    )
    values_df = output.rows.select("wal", "implied_dm", "non_call_date").distinct()
    assert to_sorted_tuples(values_df) == [(math.inf, 1e-7, date(999, 1, 2))]
    ingested_df = scan_files(spark, output.path, ATTRIBUTE_FILE_LAYOUT)
    assert to_sorted_tuples(ingested_df.select("attribute_cusip")) == [
        ("012345678",)
    ] * len(remarks)

    inputs_without_requests = job_inputs.replacing(
        security_requests=make_dataframe(spark, "security_requests", [])
    )
    assert (
        extracts.export_attribute_file(
            inputs_without_requests, REPORT_DATE, output_dir
        ).path
        == output.path
    )
    assert scan_files(spark, output.path, ATTRIBUTE_FILE_LAYOUT).isEmpty()
