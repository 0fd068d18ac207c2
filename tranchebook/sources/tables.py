"""Batch and streaming readers for the input tables."""

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from tranchebook.config import Portfolios
from tranchebook.errors import DataQualityError
from tranchebook.functions.ratings import STANDARD_SCALE, TRANCHES, RatingScale
from tranchebook.sources.schemas import TABLES, conform

# Configuration tables are inlined as literals in query plans, so larger ones are rejected.
MAX_CONFIGURATION_ROWS = 10_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of files, and validate its schema."""
    return conform(spark.read.parquet(f"{folder}/{name}.parquet"), name)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1_000
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a file stream with the declared schema.

    If files already exist, their schema is validated first.
    """
    try:
        read_table(spark, folder, name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # Use a glob pattern so the path can be either a single file or a folder.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def repartition_for_decoding(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition before expensive decoding, to one task per core or input split, whichever is more.

    Filtering a large table, for example to one date, may leave all rows in a single partition.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, df.rdd.getNumPartitions()), partition_key)


class Inputs:
    """The input tables of one run, each loaded lazily on first access.

    Tables are read from ``folder``. Pass a DataFrame under a table's name to override that table,
    for example to run a report on catalog tables or freshly parsed workbooks.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self._folder = folder
        self._tables = {name: conform(df, name) for name, df in tables.items()}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._folder is None:
                raise KeyError(
                    f"Neither an input folder nor a DataFrame was given for {name}"
                )
            self._tables[name] = read_table(self.spark, self._folder, name)
        return self._tables[name]

    def replacing(self, **tables: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self._folder, **{**self._tables, **tables})

    def portfolios(self, profile: str | None = None) -> Portfolios:
        """Return the portfolios with the given ``profile``, or all configured ones by default."""
        rows = [row for row in self._portfolio_rows if profile in (None, row.profile)]
        return Portfolios({row.portfolio_code: row.portfolio_name for row in rows})

    @cached_property
    def rating_scale(self) -> RatingScale:
        """The rating-to-tranche mapping, or the standard scale if no folder or table is given."""
        if self._folder is None and "rating_scale" not in self._tables:
            return STANDARD_SCALE
        scale = {
            row.rating: row.tranche_rating
            for row in self._configuration("rating_scale")
        }
        if unknown := set(scale.values()) - set(TRANCHES):
            raise DataQualityError(
                f"rating_scale names unknown tranches: {sorted(unknown)}"
            )
        return scale

    @cached_property
    def _portfolio_rows(self) -> list[Row]:
        return self._configuration("portfolios")

    def _configuration(self, name: str) -> list[Row]:
        """Collect, validate and sort the rows of a configuration table keyed by its first column."""
        rows = self[name].select(TABLES[name].names).take(MAX_CONFIGURATION_ROWS + 1)
        if len(rows) > MAX_CONFIGURATION_ROWS:
            raise DataQualityError(
                f"{name} has more than {MAX_CONFIGURATION_ROWS} rows"
            )
        if any(None in tuple(row) for row in rows) or len(
            {row[0] for row in rows}
        ) < len(rows):
            raise DataQualityError(f"{name} has null values or repeated keys")
        return sorted(rows)
