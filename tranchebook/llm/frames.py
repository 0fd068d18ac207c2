"""Document DataFrame helpers shared by the text operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.scratch import stage

# Maximum number of ids to broadcast (a hash table of tens of megabytes on each executor).
MAX_BROADCAST_IDS = 1_000_000

# The Bloom filter has a similar size. Above MAX_SIEVED_IDS, most other ids would be false positives.
SIEVE_WORDS = 1 << 20
MAX_SIEVED_IDS = 32 * SIEVE_WORDS

ROW_COLUMN = "row"

_SEARCH_BINS = 4096


def pack_row() -> Column:
    """Pack all input columns into one struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias(ROW_COLUMN)


def unpack_row(
    rows: DataFrame, extra_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the :func:`pack_row` struct and append ``extra_cols``, replacing same-named columns."""
    extra_cols = extra_cols or {}
    original_cols = [
        name
        for name in rows.schema[ROW_COLUMN].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *[F.col(ROW_COLUMN)[name].alias(name) for name in original_cols],
        *[column.alias(name) for name, column in extra_cols.items()],
    )


class IdFilter:
    """An exact membership filter built from the ``doc_id``s of a materialized DataFrame.

    Small id sets are broadcast to avoid shuffling the texts. Larger sets use a shuffle join, with
    rows prefiltered by a fixed-size Bloom filter as long as that filter stays selective.
    """

    def __init__(self, staged_df: DataFrame):
        ids = staged_df.select("doc_id")
        self.size = ids.count()
        self._ids = F.broadcast(ids) if self.size <= MAX_BROADCAST_IDS else ids
        self._sieve = (
            BloomFilter(ids)
            if MAX_BROADCAST_IDS < self.size <= MAX_SIEVED_IDS
            else None
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``doc_id`` is in the set."""
        return self._join(
            self._sieve.split(rows)[0] if self._sieve else rows, "left_semi"
        )

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``doc_id`` is not in the set. ``rows`` may be scanned twice."""
        if not self._sieve:
            return self._join(rows, "left_anti")
        candidates, unmatched = self._sieve.split(rows)
        return unmatched.union(self._join(candidates, "left_anti"))

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self._ids, "doc_id", how).select(rows["*"])


class BloomFilter:
    """A Bloom filter of ``doc_id``s: a broadcast table of at most ``SIEVE_WORDS`` 64-bit words.

    Each id sets two bits in one word. The false positive rate is about 1% at three ids per word,
    and 40% at 32 ids per word.
    """

    def __init__(self, ids: DataFrame):
        id_hash = F.xxhash64(F.col("doc_id").cast(ids.schema["doc_id"].dataType))
        one = F.lit(1).cast("long")
        first_bit, second_bit = [
            F.call_function(
                "shiftleft",
                one,
                F.shiftright(id_hash, shift).bitwiseAND(63).cast("int"),
            )
            for shift in (52, 58)
        ]
        self._word = F.pmod(id_hash, SIEVE_WORDS).alias("word")
        self._bits = first_bit.bitwiseOR(second_bit)
        words = ids.groupBy(self._word).agg(F.bit_or(self._bits).alias("set_bits"))
        self._words = F.broadcast(stage(words))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        hashed = rows.select(pack_row(), self._word, self._bits.alias("bits"))
        joined = hashed.join(self._words, "word", "left")
        is_candidate = (
            F.col("bits").bitwiseAND(F.col("set_bits")).eqNullSafe(F.col("bits"))
        )
        return unpack_row(joined.filter(is_candidate)), unpack_row(
            joined.filter(~is_candidate)
        )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the text that sorts last. Keep all rows with null ids."""
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = IdFilter(stage(counts.filter(F.col("count") > 1)))
    if not duplicate_ids.size:
        return docs
    sort_key = F.struct("text", F.xxhash64(F.to_json(F.struct("*"))))
    deduplicated = (
        duplicate_ids.keep(docs)
        .select("doc_id", pack_row(), sort_key.alias("order"))
        .groupBy("doc_id")
        .agg(F.max_by(ROW_COLUMN, "order").alias(ROW_COLUMN))
    )
    return duplicate_ids.drop(docs).unionByName(unpack_row(deduplicated))


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """Return the exact ``k``-th largest value of a column with at least ``k`` finite values.

    Avoids sorting the rows: each pass builds a histogram and narrows to the bin holding the value.
    """
    value = F.col(column)
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        bins = (
            rows.filter(value.between(low, high))
            .groupBy(F.floor((value - low) / (high - low) * _SEARCH_BINS))
            .agg(F.count("*"), F.min(value), F.max(value))
        )
        for _, count, low, high in sorted(bins.collect(), reverse=True):
            if k <= count:
                break
            k -= count
    return low
