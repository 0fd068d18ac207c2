"""Read CSV files of any size with Spark's native reader, matching columns by header name."""

from pyspark.sql import DataFrame, SparkSession

from tranchebook.errors import MissingColumnError
from tranchebook.sources import schemas
from tranchebook.sources.deliveries import FileLayout, parse_cell

REQUEST_HEADER = "Cusips"
REQUEST_FILE_LAYOUT = FileLayout(
    "requests", "Sheet1", schemas.REQUESTS, (REQUEST_HEADER,), ("csv",)
)


def scan_csv(
    spark: SparkSession, path: str, layout: FileLayout, *, multiline: bool = True
) -> DataFrame:
    """Read CSV files, returning the layout's typed columns followed by any others as strings.

    Schema inference is disabled, so identifiers keep their leading zeros. All files must have the
    same header, and a mismatch fails the job; for mixed or potentially malformed files, use
    :func:`tranchebook.sources.deliveries.decode_files` instead. If no field contains a line break,
    pass ``multiline=False`` so that Spark can split large files.
    """
    raw = spark.read.csv(
        path, header=True, escape='"', multiLine=multiline, enforceSchema=False
    )
    headers = [name.strip() if layout.strip_headers else name for name in raw.columns]
    if missing := [header for header in layout.headers if header not in headers]:
        raise MissingColumnError(f"{path} lacks the columns {', '.join(missing)}")
    # Headers may contain dots and backticks, so reference columns by position.
    raw = raw.toDF(*[f"field_{index}" for index in range(len(headers))])
    layout_columns = [
        parse_cell(raw[headers.index(header)], field.dataType).alias(field.name)
        for header, field in zip(layout.headers, layout.schema)
    ]
    extra_columns = [
        parse_cell(raw[index], schemas.TEXT).alias(header)
        for index, header in enumerate(headers)
        if header not in layout.headers
    ]
    return raw.select(*layout_columns, *extra_columns)
