"""Builders for the XLSX and CSV files used in ingestion tests."""

import csv
import io
import math
import zipfile
from datetime import date
from string import ascii_uppercase
from xml.sax.saxutils import escape

from tranchebook.sources.deliveries import FileLayout

MONTH_END = date(2024, 12, 31)

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


class RawCell(str):
    """Raw cell XML starting at the attributes, such as ``t="e"><v>#REF!</v>``."""


def build_workbook(
    sheets: dict[str, list[list]],
    *,
    uses_1904: bool = False,
    inline: bool = False,
    parts: dict[str, str | None] | None = None,
) -> bytes:
    """Build an XLSX file, omitting ``None`` cells. ``parts`` replaces or drops archive members."""
    shared_strings = []

    def render_cell(value: object) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, date):
            value = (
                value - (date(1904, 1, 1) if uses_1904 else date(1899, 12, 30))
            ).days
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline:
            return f't="inlineStr"><is>{text}</is>'
        shared_strings.append(f"<si>{text}</si>")
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def render_row(row_number: int, values: list) -> str:
        cells = [
            f'<c r="{letter}{row_number}" {render_cell(value)}</c>'
            for letter, value in zip([*ascii_uppercase, "AA", "AB", "AC"], values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    members, sheets_xml = {}, ""
    rels_xml = f'<Relationship Id="s" Type="{_RELATIONSHIPS_URI}/sharedStrings" Target="/xl/strings.xml"/>'
    for index, (name, rows) in enumerate(sheets.items()):
        rows_xml = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
        members[f"xl/{index}.xml"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name="{name}" sheetId="{index + 1}" r:id="w{index}"/>'
        rels_xml += f'<Relationship Id="w{index}" Type="{_RELATIONSHIPS_URI}/worksheet" Target="{index}.xml"/>'
    members["xl/strings.xml"] = (
        f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    )
    members["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships {_PACKAGE_XMLNS}>{rels_xml}</Relationships>"
    )
    members["xl/workbook.xml"] = (
        f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_URI}"><workbookPr date1904="{int(uses_1904)}"/>'
        f"<sheets>{sheets_xml}</sheets></workbook>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in (members | (parts or {})).items():
            if text is not None:
                archive.writestr(name, text)
    return buffer.getvalue()


def build_csv(rows: list[list]) -> bytes:
    """Build a CSV file with a UTF-8 byte order mark and CRLF line endings."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode("utf-8-sig")


def build_cell_grid(layout: FileLayout, rows: list[dict]) -> list[list]:
    """Build header and data rows in reverse column order, plus a column the reader should ignore."""
    cells = [[row.get(name) for name in layout.schema.names] for row in rows]
    return [["Remark", *reversed(values)] for values in [layout.headers, *cells]]


def make_inbound_file(
    name: str, kind: str, content: bytes, file_date: date = MONTH_END
) -> dict:
    """Build a row for the ``inbound_files`` table."""
    metadata = {
        "file_name": name,
        "file_kind": kind,
        "file_format": name.rpartition(".")[2],
    }
    return metadata | {"file_date": file_date, "content": content}


def nullify_unsupported_values(rows: list[dict]) -> list[dict]:
    """Omit values that files cannot represent (null tokens, NaN, infinity) so they become null."""

    def is_supported(value: object) -> bool:
        return (
            math.isfinite(value)
            if isinstance(value, float)
            else value not in ("", "NaN")
        )

    return [
        {name: value for name, value in row.items() if is_supported(value)}
        for row in rows
    ]
