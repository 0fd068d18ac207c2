"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
_SYLLABLES = "ka lo mi ne ru sa ti vo é ß".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00\x1f \xa0  😀 İ ẞ",
    "a  b \n\n c ",
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row row_no count order use host failed kept secrets notices n_words n_tokens draw bucket "
    "tile component log_weight owner start end ROOT"
).split()


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate random pseudo-words, deterministic for a given ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_documents(
    texts: Iterable[str | None], first_id: int = 0, **constants: object
) -> list[dict]:
    """Build one row per text, with sequential IDs starting at ``first_id``."""
    return [
        constants | {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(texts, first_id)
    ]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns to expose name collisions."""
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA)).repartition(3)
    extra_columns = {
        name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "dotted.name")
    }
    return docs.withColumns({"n_chars": F.length("text").cast("long"), **extra_columns})


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    """Collect all rows into a dictionary keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in collect_rows(df)}
