"""Skew-tolerant joins and row selection."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.scratch import stage

# Keys with more rows than this on the right side of a join are salted across several tasks.
MAX_ROWS_PER_KEY = 20_000

Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys`` using null-safe equality.

    Adaptive query execution (AQE) can split a skewed partition only if both sides come directly
    from a shuffle. A plain join to a table that was just aggregated by the same key reuses that
    partitioning, so it cannot be split. The null-safe comparison forces a new shuffle on both
    sides. Spark still broadcasts ``table`` if it is small enough.

    Consecutive lookups on the same keys would share a partitioning again, so combine their tables
    with a plain join and look up once. Drop null keys from ``table`` if they must not match.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def plain_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Apply a standard equi-join, which reuses the partitioning of freshly aggregated inputs."""
    return rows.join(table, keys, how)


class SkewedKeys:
    """The skewed values of ``keys`` in a table, detected once and reused across joins.

    AQE cannot split the right side of a left join. For the skewed keys only, that side is
    therefore salted, and the few matching left rows are replicated for every salt value.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        num_salts = F.ceil(F.count("*") / MAX_ROWS_PER_KEY).alias("_salts")
        skewed_keys = table.groupBy(*keys).agg(num_salts).filter(F.col("_salts") > 1)
        self._keys = list(keys)
        self._crowded = None if skewed_keys.isEmpty() else stage(skewed_keys)

    def distinct(self, table: DataFrame) -> DataFrame:
        """Deduplicate ``table``, which must be derived row by row from the table checked for skew.

        If no key is skewed, this reuses the shuffle and sort that a plain join on the same keys
        needs anyway. ``DataFrame.distinct`` would add another shuffle.
        """
        if self._crowded is not None:
            return table.distinct()
        window = Window.partitionBy(*self._keys).orderBy(*table.columns)
        # Adding 0 normalises -0.0 to 0.0, as `DataFrame.distinct` does.
        doubles = {
            name: F.col(name) + 0.0 for name, dtype in table.dtypes if dtype == "double"
        }
        return (
            table.withColumn(
                "_is_first", F.row_number().over(window) == F.rank().over(window)
            )
            .filter("_is_first")
            .drop("_is_first")
            .withColumns(doubles)
        )

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        plain: Join = lookup,
    ) -> DataFrame:
        """Apply a left or inner join using ``plain``, salting any skewed keys.

        ``keys`` must include the columns checked for skew. In a left join, every row with a skewed
        key must have a match in ``table``.
        """
        if self._crowded is None:
            return plain(rows, table, list(keys), how)

        def join_skewed_keys(df: DataFrame, join_type: str) -> DataFrame:
            return lookup(df, self._crowded, self._keys, join_type)

        all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        row_salt = F.pmod(F.xxhash64(*table.columns), "_salts")
        replicated = (
            join_skewed_keys(rows, "inner")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        salted = (
            join_skewed_keys(table, "inner")
            .withColumn("_salt", row_salt)
            .drop("_salts")
        )
        unsalted_result = plain(
            join_skewed_keys(rows, "left_anti"),
            join_skewed_keys(table, "left_anti"),
            list(keys),
            how,
        )
        salted_result = plain(replicated, salted, [*keys, "_salt"], "inner")
        return unsalted_result.unionByName(salted_result.drop("_salt"))


def with_group_total(
    rows: DataFrame, keys: Sequence[str], amount: str, name: str
) -> DataFrame:
    """Add the group sum of ``amount`` to each row, without a window over the whole group.

    ``rows`` is read twice, so checkpoint it first if it is expensive to compute.
    """
    return lookup(rows, rows.groupBy(*keys).agg(F.sum(amount).alias(name)), keys)


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the ``order`` columns, with nulls sorting first.

    This uses an aggregate rather than a window, so each task shuffles only one row per key and
    streams are supported. Spark cannot prune columns through it, so select them beforehand.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order))
    return rows.groupBy(*keys).agg(latest.alias("last")).select(*keys, "last.*")


def as_of_join(
    rows: DataFrame, history: DataFrame, key: str, row_date: str, history_date: str
) -> DataFrame:
    """Join each row to the latest ``history`` row with the same key and a strictly earlier date.

    ``history`` must have one row per key and date. Matching runs once per distinct key and date,
    so a window holds at most two rows per calendar day regardless of key skew.
    """
    value_columns = [name for name in history.columns if name != key]
    versions = history.select(
        key, F.col(history_date).alias(row_date), F.struct(*value_columns).alias("own")
    )
    lookup_keys = rows.select(key, row_date).dropna().distinct()
    window = Window.partitionBy(key).orderBy(row_date, F.col("own").isNotNull())
    matches = (
        lookup_keys.unionByName(versions, allowMissingColumns=True)
        .withColumn("match", F.last("own", ignorenulls=True).over(window))
        .filter(F.col("own").isNull())
        .select(key, row_date, "match.*")
    )
    return lookup(rows, matches, [key, row_date])
