"""Decode raw file bytes into cell text, the part of ingestion that Spark has no reader for.

This runs in Python workers, one file at a time, and depends on nothing else in the package. Null
tokens, types and dates are handled by Spark expressions; see ``tranchebook.sources.deliveries``.
"""

import codecs
import csv
import io
import pickle
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa

_ROWS_PER_BATCH = 10_000
_MAX_ROW_NUMBER = 2**32 - 1
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")

# The CSV parser would end a record at a bare carriage return, so it is replaced with a placeholder
# that cannot occur in valid text.
_BARE_CR = re.compile(r"\r(?!\n)")
_CR_PLACEHOLDER = "\ud800"

# Exceptions raised when reading corrupt archives, XML or text.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    expat.ExpatError,
    ElementTree.ParseError,
    csv.Error,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class DecodeSpec(NamedTuple):
    """The sheet and columns to extract from files of one kind and format."""

    sheet: str
    headers: Sequence[str]
    strip_headers: bool


class Row(NamedTuple):
    """A decoded row: its number, cell text by column index, and the indexes of numeric cells."""

    number: int
    texts: dict[int, str | None]
    numeric: set[int]
    uses_1904: bool = False


class RejectedFileError(Exception):
    """Raised when a file is unreadable or lacks a required sheet or column."""

    def __init__(self, reason: str, missing_columns: str | None = None):
        super().__init__(reason)
        self.fields = {"reason": reason, "missing_columns": missing_columns}


class _CompressedRowBuffer:
    """A row buffer that preserves insertion order and compresses each full batch."""

    def __init__(self) -> None:
        self._packed, self._latest = [], []

    def append(self, row: Row) -> None:
        self._latest.append(row)
        if len(self._latest) == _ROWS_PER_BATCH:
            serialized = pickle.dumps(list(map(tuple, self._latest)))
            self._packed.append(zlib.compress(serialized, level=1))
            self._latest = []

    def __iter__(self) -> Iterator[Row]:
        for compressed in self._packed:
            yield from map(Row._make, pickle.loads(zlib.decompress(compressed)))
        yield from self._latest


def decode_batches(
    batches: Iterable[pa.RecordBatch],
    wanted: Mapping[tuple[str, str], DecodeSpec],
    schema: pa.Schema,
    receipts_only: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Decode batches of files into batches of data rows, plus one receipt row per file."""
    pending = []
    for batch in batches:
        for index in range(batch.num_rows):
            (file,) = batch.slice(index, 1).to_pylist()
            spec = wanted.get((file["file_kind"], file["file_format"]))
            for record in _decode_file(file, spec, receipts_only):
                pending.append(record)
                if len(pending) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(pending, schema)
                    pending = []
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)


def _decode_file(
    file: dict, wanted: DecodeSpec | None, receipts_only: bool
) -> Iterator[dict]:
    """Yield a file's receipt, followed by its data rows.

    The file is parsed in full, once, before anything is yielded, so a corrupt file produces no data
    rows. Rows are buffered in compressed form, using about as much memory as the file itself.
    """
    rows = _read(file.pop("content"), file["file_format"], wanted)
    row_buffer, row_count = _CompressedRowBuffer(), 0
    try:
        header = next(rows, None)
        for row in rows:
            row_count += 1
            if not receipts_only:
                row_buffer.append(row)
        col_indexes = _find_columns(
            header.texts if header and header.number == 1 else {}, wanted
        )
    except RejectedFileError as error:
        yield file | error.fields | {"row_count": 0}
        return
    yield file | {"row_count": row_count}
    for record_no, row in enumerate(row_buffer, start=1):
        yield file | {
            "row_no": row.number,
            "record_no": record_no,
            "uses_1904": row.uses_1904,
            "texts": [row.texts.get(col_index) for col_index in col_indexes],
            "is_number": [col_index in row.numeric for col_index in col_indexes],
        }


def _read(content: bytes, file_format: str, wanted: DecodeSpec | None) -> Iterator[Row]:
    if wanted is None:
        raise RejectedFileError("unreadable")
    try:
        if file_format == "csv":
            yield from _read_csv(content)
        else:
            yield from _read_workbook(content, wanted.sheet)
    except _CORRUPT_FILE_ERRORS as error:
        raise RejectedFileError("unreadable") from error


def _find_columns(header: Mapping[int, str | None], wanted: DecodeSpec) -> list[int]:
    """Return the column index of each required header, using the leftmost of any duplicates."""
    index_by_header = {}
    for col_index, text in sorted(header.items()):
        if text is not None:
            index_by_header.setdefault(
                text.strip() if wanted.strip_headers else text, col_index
            )
    if missing := sorted(set(wanted.headers) - set(index_by_header)):
        raise RejectedFileError("missing_column", ", ".join(missing))
    return [index_by_header[name] for name in wanted.headers]


def _read_csv(content: bytes) -> Iterator[Row]:
    if content in (b"", codecs.BOM_UTF8):
        raise RejectedFileError("unreadable")
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="\n")
    records = csv.reader(_BARE_CR.sub(_CR_PLACEHOLDER, line) for line in lines)
    for row_no, fields in enumerate(filter(None, records), start=1):
        texts = [field.replace(_CR_PLACEHOLDER, "\r") for field in fields]
        yield Row(row_no, dict(enumerate(texts)), set())


def _read_workbook(content: bytes, sheet_name: str) -> Iterator[Row]:
    """Yield the rows of one sheet, after checking that the other XML parts are well-formed."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        relationships = ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        )
        part_paths = {
            rel.attrib["Id"]: _resolve_part_path(rel) for rel in relationships
        }
        sheet_paths = {
            sheet.get("name"): archive.getinfo(
                part_paths[_get_relationship_id(sheet)]
            ).filename
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        }
        sheet_path = sheet_paths.get(sheet_name)
        for name in archive.namelist():
            if name != sheet_path and name.endswith((".xml", ".rels")):
                expat.ParserCreate().ParseFile(archive.open(name))
        if sheet_path is None:
            raise RejectedFileError("missing_sheet")
        shared_strings = [
            _read_rich_text(item)
            for rel in relationships
            if rel.get("Type", "").endswith("/sharedStrings")
            for item in _iter_elements(archive, _resolve_part_path(rel), "si")
        ]
        uses_1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in workbook.iterfind("{*}workbookPr")
        )
        yield from _iter_sheet_rows(
            _iter_elements(archive, sheet_path, "row"), shared_strings, uses_1904
        )


def _resolve_part_path(rel: ElementTree.Element) -> str:
    return posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip("/")


def _get_relationship_id(sheet: ElementTree.Element) -> str | None:
    return next((value for name, value in sheet.items() if name.endswith("}id")), None)


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the ``tag`` elements of an XML part without building the whole tree."""
    suffix = "}" + tag
    for _, element in ElementTree.iterparse(archive.open(part)):
        if element.tag.endswith(suffix):
            yield element
            element.clear()


def _iter_sheet_rows(
    elements: Iterable[ElementTree.Element],
    shared_strings: Sequence[str],
    uses_1904: bool,
) -> Iterator[Row]:
    """Yield the rows that have cells. A row or cell without an address follows the previous one."""
    row_no = 0
    for element in elements:
        previous_row_no = row_no
        row_no = int(element.get("r", row_no + 1))
        if not previous_row_no < row_no <= _MAX_ROW_NUMBER:
            raise RejectedFileError("unreadable")
        namespace = element.tag.removesuffix("row")
        row = Row(row_no, {}, set(), uses_1904)
        col_index = -1
        for cell in element.findall(namespace + "c"):
            address = cell.get("r")
            col_index = _parse_column_index(address) if address else col_index + 1
            cell_type = cell.get("t", "n")
            row.texts[col_index] = _read_cell_text(
                cell, cell_type, namespace, shared_strings
            )
            if cell_type == "n":
                row.numeric.add(col_index)
        if row.texts:
            yield row


def _parse_column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _read_cell_text(
    cell: ElementTree.Element, kind: str, namespace: str, shared_strings: Sequence[str]
) -> str | None:
    """Return a cell's text, raw number or cached formula result; None for errors and booleans."""
    if kind == "inlineStr":
        inline = cell.find(namespace + "is")
        return None if inline is None else _read_rich_text(inline)
    raw_value = cell.findtext(namespace + "v")
    if not raw_value or kind in ("e", "b"):
        return None
    if kind == "s":
        if int(raw_value) < 0:
            raise RejectedFileError("unreadable")
        return shared_strings[int(raw_value)]
    if kind == "str":
        return _unescape_text(raw_value)
    return raw_value.partition("T")[0] if kind == "d" else raw_value


def _read_rich_text(item: ElementTree.Element) -> str:
    """Return the text of a string item, joining its formatted runs and skipping phonetic hints."""
    namespace = item.tag[: item.tag.index("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    return _unescape_text("".join([run.findtext(namespace + "t", "") for run in runs]))


def _unescape_text(text: str) -> str:
    """Decode ``_xHHHH_`` escapes as UTF-16 code units. Unpaired surrogates become U+FFFD."""
    if "_x" not in text:
        return text
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )
