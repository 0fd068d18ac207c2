"""Read and overwrite tables in a job's dedicated output directory."""

import re
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tranchebook.functions.dates import date_stamp
from tranchebook.scratch import new_scratch_path
from tranchebook.sinks import filesystem

DATE_STAMP = "date_stamp"

_OWNER_MARKER_FILE = "_TRANCHEBOOK"
_SUCCESS_MARKER_FILE = "_SUCCESS"

# A job writes its tables concurrently, and only one writer may create the ownership marker.
_MARKER_LOCK = threading.Lock()

# Escape quotes by doubling and keep whitespace, as spreadsheets expect; Spark defaults to neither.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class StoredOutput:
    """The path of a job output and a DataFrame that reads from it."""

    path: str
    rows: DataFrame


def partition(column: str, value: object) -> str:
    """Return the ``column=value`` partition directory name, using Spark's escaping rules."""
    escaped = re.sub(
        r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""",
        lambda match: f"%{ord(match[0]):02X}",
        str(value),
    )
    return f"{column}={escaped}"


def build_partition_path(table: str, report_date: date, view: str | None = None) -> str:
    """Return the relative path of a table's partition for a report date and optional view."""
    date_path = f"{table}/{partition(DATE_STAMP, date_stamp(report_date))}"
    return date_path if view is None else f"{date_path}/{partition('view', view)}"


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).limit(0).select(null_columns)


class JobOutput:
    """The directory ``<output_dir>/<job>``, with tables addressed by relative name.

    Reruns replace tables using Spark's overwrite mode. To avoid overwriting unrelated data, an
    ownership marker is written when the directory is created, and a non-empty directory without
    the marker is rejected. If ``output_dir`` is not given, a new scratch directory is used.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str):
        self.spark = spark
        self.root = (
            f"{output_dir or new_scratch_path(spark)}/{_validate_relative_path(job)}"
        )

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self.root}/{_validate_relative_path(name)}"

    def writable_path(self, name: str) -> str:
        """Return :meth:`path` after verifying or claiming ownership of the job directory."""
        marker = f"{self.root}/{_OWNER_MARKER_FILE}"
        with _MARKER_LOCK:
            if not filesystem.exists(self.spark, marker):
                if filesystem.list_names(self.spark, self.root):
                    raise FileExistsError(
                        f"{self.root} holds files that are not a job's output"
                    )
                filesystem.touch(self.spark, marker)
        return self.path(name)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table's ``schema`` columns, or return an empty DataFrame if it does not exist."""
        if not filesystem.exists(self.spark, self.path(name)):
            return create_empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema).parquet(self.path(name)).select(schema.names)
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an entire table, even if ``df`` is empty, and read it back."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.writable_path(name))
        return self.read(name, df.schema)

    def replace_unmarked(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite an entire table, deferring the success marker to :meth:`mark_complete`."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.partitionBy(*partition_by).parquet(self.writable_path(name))

    def replace_csv(
        self, name: str, df: DataFrame, rows_per_file: int | None = None
    ) -> StoredOutput:
        """Overwrite a CSV export and read it back with all columns as strings.

        Every file includes the header, and file names sort in row order.
        """
        path = self.writable_path(name)
        writer = df.write.mode("overwrite").option(
            "maxRecordsPerFile", rows_per_file or 0
        )
        writer.options(**_CSV_DIALECT).csv(path)
        string_schema = StructType(
            [StructField(column, StringType()) for column in df.columns]
        )
        reader = self.spark.read.schema(string_schema).options(
            **_CSV_DIALECT, multiLine=True
        )
        return StoredOutput(path, reader.csv(path))

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(self.writable_path(name))

    def replace_values(
        self, name: str, df: DataFrame, column: str, values: Sequence
    ) -> None:
        """Overwrite the partition for each of ``values``, truncating those absent from ``df``.

        ``df`` must contain no other values in ``column``.
        """
        existing_dirs = set(filesystem.list_names(self.spark, self.path(name)))
        existing_values = [
            value for value in values if partition(column, value) in existing_dirs
        ]
        incoming_values = (
            {row[0] for row in df.select(column).distinct().collect()}
            if existing_values
            else set()
        )
        self.replace_partitions(name, df, [column])
        for value in existing_values:
            if value not in incoming_values:
                self.replace(
                    f"{name}/{partition(column, value)}", df.drop(column).limit(0)
                )

    def mark_complete(self, name: str) -> None:
        """Write the success marker for a fully written table or partition."""
        filesystem.touch(
            self.spark, f"{self.writable_path(name)}/{_SUCCESS_MARKER_FILE}"
        )

    def is_complete(self, name: str) -> bool:
        """Return whether a table or partition has a success marker."""
        return filesystem.exists(
            self.spark, f"{self.path(name)}/{_SUCCESS_MARKER_FILE}"
        )


def _validate_relative_path(name: str) -> str:
    if {"", ".", ".."} & set(name.split("/")):
        raise ValueError(f"{name!r} does not name a folder below the output folder")
    return name
