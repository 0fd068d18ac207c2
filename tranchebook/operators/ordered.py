"""Line numbers, ranks and running aggregates over groups of any size.

A window function sorts each group in a single task. These operators instead range-partition large
groups into evenly sized slices, process the slices in parallel, and carry one summary row forward
per slice. Spark samples the data to choose range boundaries, so the slices are checkpointed to keep
them stable across downstream steps and retries after executor loss.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tranchebook.operators.joins import lookup
from tranchebook.scratch import checkpoint, stage

# Groups with more rows than this are split into slices.
MAX_UNCUT_ROWS = 50_000

SLICE = "_slice"

Order = Sequence[Column | str]

# A function with the same signature as `with_running_aggregates`.
Accumulate = Callable[..., DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``F.sum``, ``F.min`` or ``F.max`` of ``value``. An empty sum is 0."""

    fold: Callable[[Column | str], Column]
    value: Column

    def over(self, window: WindowSpec) -> Column:
        """Aggregate from the start of the window up to and including the current row."""
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        result = self.fold(self.value).over(frame)
        return F.coalesce(result, F.lit(0)) if self.fold is F.sum else result

    def resumed(
        self, carry: Column, window: WindowSpec, result_type: DataType
    ) -> Column:
        """Combine :meth:`over` with ``carry``, the aggregate of the rows before the window."""
        if self.fold is not F.sum:
            return {F.min: F.least, F.max: F.greatest}[self.fold](
                carry, self.over(window)
            )
        if isinstance(result_type, DecimalType):
            # At full precision, Spark would drop the last digit when adding.
            result_type = DecimalType(result_type.precision - 1, result_type.scale)
        return F.coalesce(carry, F.lit(0)).cast(result_type) + self.over(window).cast(
            result_type
        )


class Rank(RunningAggregate):
    """A row's rank: 1 plus the number of rows that sort strictly before it."""

    def __init__(self) -> None:
        super().__init__(F.sum, F.lit(1))

    def over(self, window: WindowSpec) -> Column:
        """Return the rank within the window."""
        return F.rank().over(window).cast("long")


def ascending_nulls_last(*names: str) -> list[Column]:
    """Return the sort order for report lines: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def number_lines(
    rows: DataFrame, section_keys: Sequence[str], order: Order, name: str = "line_no"
) -> DataFrame:
    """Number the rows of each section from 1 and return them sorted, in a single shuffle.

    One offset is broadcast per slice and section, so the number of sections must be bounded. Use
    :func:`with_running_aggregates` when the number of groups grows with the data.
    """
    if not section_keys:
        single_section = rows.withColumn("_section", F.lit(1))
        return number_lines(single_section, ["_section"], order, name).drop("_section")
    sorted_df = checkpoint(
        rows.repartitionByRange(*section_keys, *order)
        .sortWithinPartitions(*section_keys, *order)
        .withColumns(
            {SLICE: F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )
    preceding_count = F.coalesce(
        F.sum("lines").over(_build_preceding_slices_window(section_keys)), F.lit(0)
    )
    offsets = (
        sorted_df.groupBy(*section_keys, SLICE)
        .agg(F.count("*").alias("lines"), F.min("_place").alias("first_place"))
        .select(
            *section_keys,
            SLICE,
            (preceding_count - F.col("first_place") + 1).alias("_offset"),
        )
    )
    return (
        lookup(sorted_df, F.broadcast(offsets), [*section_keys, SLICE])
        .withColumn(name, F.col("_place") + F.col("_offset"))
        .drop(SLICE, "_place", "_offset")
    )


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Order, **columns: RunningAggregate
) -> DataFrame:
    """Add each of ``columns`` as a running aggregate per group, including the current row.

    ``rows`` is read more than once.
    """
    return apply_by_group_size(
        rows, keys, lambda df, accumulate: accumulate(df, keys, order, **columns)
    )


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Accumulate], DataFrame],
) -> DataFrame:
    """Apply a per-group ``transform``, choosing the running aggregate strategy by group size.

    Small groups are shuffled once and use plain windows, however many passes the transform makes.
    Only large groups incur the cost of slicing. ``rows`` is read more than once.
    """
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    large_groups = stage(group_sizes.filter(F.col("_rows") > MAX_UNCUT_ROWS))
    if large_groups.isEmpty():
        return transform(rows.repartition(*keys), _accumulate_in_windows)
    small_group_rows = lookup(rows, large_groups, keys, "left_anti").repartition(*keys)
    return transform(small_group_rows, _accumulate_in_windows).unionByName(
        transform(lookup(rows, large_groups, keys, "left_semi"), _accumulate_in_slices)
    )


def with_slice_id(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add each row's slice id. Slices follow the sort order, and tied rows share a slice."""
    partitioned = rows.repartitionByRange(*keys, *order)
    return checkpoint(partitioned.withColumn(SLICE, F.spark_partition_id()))


def build_slice_window(keys: Sequence[str], order: Order) -> WindowSpec:
    """Build an ordered window partitioned by group and slice."""
    return Window.partitionBy(*keys, SLICE).orderBy(*order)


def _accumulate_in_windows(
    rows: DataFrame, keys: Sequence[str], order: Order, **columns: RunningAggregate
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns({name: agg.over(window) for name, agg in columns.items()})


def _accumulate_in_slices(
    rows: DataFrame, keys: Sequence[str], order: Order, **columns: RunningAggregate
) -> DataFrame:
    """Compute running aggregates per slice, carrying forward the group's preceding slices.

    Only the first group in a slice can have started in an earlier one, so at most one carry row
    per slice is broadcast, regardless of the number of groups.
    """
    sliced = with_slice_id(rows, keys, order)
    preceding = _build_preceding_slices_window(keys)
    carry = F.struct(
        *[columns[name].fold(name).over(preceding).alias(name) for name in columns]
    )
    carry_df = (
        sliced.groupBy(*keys, SLICE)
        .agg(*[agg.fold(agg.value).alias(name) for name, agg in columns.items()])
        .select(
            *keys,
            SLICE,
            carry.alias("_carry"),
            F.count("*").over(preceding).alias("_earlier"),
        )
        .filter(F.col("_earlier") > 0)
        .drop("_earlier")
    )
    carry_schema = carry_df.schema["_carry"].dataType
    window = build_slice_window(keys, order)
    running_columns = {
        name: agg.resumed(F.col("_carry")[name], window, carry_schema[name].dataType)
        for name, agg in columns.items()
    }
    joined = lookup(sliced, F.broadcast(carry_df), [*keys, SLICE])
    return joined.withColumns(running_columns).drop(SLICE, "_carry")


def _build_preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    """Build a window over a group's preceding slices, given one summary row per slice."""
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
