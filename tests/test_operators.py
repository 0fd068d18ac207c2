"""Tests comparing the generic operators with brute-force reference implementations."""

import math
import random
from datetime import date
from decimal import Decimal
from itertools import combinations, pairwise, product
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import sort_rows, to_sorted_tuples
from tranchebook.operators import components, joins, neighbours, ordered
from tranchebook.operators.joins import as_of_join, get_latest_rows, lookup
from tranchebook.operators.neighbours import find_nearest_neighbours
from tranchebook.operators.spelling import find_one_edit_pairs


@pytest.fixture
def skewed(spark, monkeypatch):
    """Build 6,000 rows: a third each with a hot key, a null key, and keys too rare to split."""
    monkeypatch.setattr(ordered, "MAX_UNCUT_ROWS", 100)
    row_id = F.col("id")
    return spark.range(6_000).select(
        row_id,
        F.when(row_id % 3 == 0, "busy")
        .when(row_id % 3 == 1, F.hex(row_id % 500))
        .alias("key"),
        F.pmod(F.xxhash64(row_id), F.lit(900)).alias("tied"),
        F.when(row_id % 7 > 0, row_id * F.lit(Decimal("0.0000000001"))).alias("amount"),
    )


def test_hot_key_is_split_into_multiple_slices(skewed):
    slices_df = (
        ordered.with_slice_id(skewed, ["key"], ["id"])
        .filter("key = 'busy'")
        .select(ordered.SLICE)
    )
    assert slices_df.distinct().count() > 1


def test_line_numbers_match_window_row_number_and_are_sorted(skewed):
    order_by = [F.desc("tied"), "id"]
    sections_df = skewed.withColumn("section", F.nullif(F.col("id") % 3, F.lit(0)))
    expected = F.row_number().over(Window.partitionBy("section").orderBy(*order_by))
    numbered_df = ordered.number_lines(sections_df, ["section"], order_by)
    assert to_sorted_tuples(numbered_df) == to_sorted_tuples(
        sections_df.withColumn("line_no", expected)
    )
    assert [row.line_no for row in numbered_df.collect()] == list(range(1, 2_001)) * 3


def test_ranks_match_window_rank(skewed):
    expected = F.rank().over(Window.partitionBy("key").orderBy("tied"))
    ranked_df = ordered.with_running_aggregates(
        skewed, ["key"], ["tied"], rank=ordered.Rank()
    )
    assert to_sorted_tuples(ranked_df) == to_sorted_tuples(
        skewed.withColumn("rank", expected)
    )


def test_running_totals_match_window_sum_without_precision_loss(skewed):
    amount = F.col("amount").cast("decimal(36,10)")
    expected = F.sum(F.coalesce(amount, F.lit(0))).over(
        Window.partitionBy("key").orderBy("id")
    )
    result_df = ordered.with_running_aggregates(
        skewed, ["key"], ["id"], so_far=ordered.RunningAggregate(F.sum, amount)
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        skewed.withColumn("so_far", expected)
    )


@pytest.mark.parametrize("fold", [F.min, F.max])
def test_running_min_max_propagate_across_all_null_slices(skewed, fold):
    sparse_col = F.when(F.col("id").isin(30, 31, 5_994), F.col("id"))
    expected = fold(sparse_col).over(Window.partitionBy("key").orderBy("id"))
    result_df = ordered.with_running_aggregates(
        skewed, ["key"], ["id"], so_far=ordered.RunningAggregate(fold, sparse_col)
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        skewed.withColumn("so_far", expected)
    )


def test_lookup_is_null_safe_and_keeps_unmatched_rows(spark):
    df = spark.createDataFrame(pa.table({"key": [None, "", "a"]}))
    lookup_df = spark.createDataFrame(
        pa.table({"key": [None, "a", "a"], "value": [1, 2, 3]})
    )
    assert to_sorted_tuples(lookup(df, lookup_df, ["key"])) == [
        (None, 1),
        ("", None),
        ("a", 2),
        ("a", 3),
    ]


def test_get_latest_rows_treats_null_as_oldest(spark):
    versions = pa.table(
        {"key": [1, 1, 1, 2], "time": [None, 5, 5, None], "arrival": [9, 1, 2, 3]}
    )
    latest_df = get_latest_rows(
        spark.createDataFrame(versions), ["key"], ["time", "arrival"]
    )
    assert to_sorted_tuples(latest_df) == [(1, 5, 2), (2, None, 3)]


def test_as_of_join_matches_only_strictly_earlier_rows(spark):
    day1, day2, day3 = [date(2026, 1, day) for day in (1, 2, 3)]
    history = pa.table(
        {"key": ["a", "a", None], "on": [day1, day2, day1], "value": [1, 2, 3]}
    )
    rows = pa.table({"key": ["a"] * 4 + [None], "day": [None, day1, day2, day3, day3]})
    joined_df = as_of_join(
        *map(spark.createDataFrame, (rows, history)), "key", "day", "on"
    )
    assert [row[-1] for row in to_sorted_tuples(joined_df)] == [None, None, None, 1, 2]


def _compute_components(spark, edges: list[tuple[int, int]]) -> list[tuple]:
    table = pa.table(
        {"one": [src for src, _ in edges], "other": [dst for _, dst in edges]}
    )
    return to_sorted_tuples(
        components.connected_components(spark.createDataFrame(table))
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=15, max_size=40
    )
)
def test_connected_components_match_naive_set_merging(spark, edges):
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert _compute_components(spark, edges) == sorted(expected)


def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    large_star_spy = Mock(wraps=components._large_star)
    monkeypatch.setattr(components, "_large_star", large_star_spy)
    chain = list(pairwise(random.Random(1).sample(range(2_000), 2_000)))
    assert _compute_components(spark, chain) == [(node, 0) for node in range(1, 2_000)]
    assert large_star_spy.call_count <= math.log2(2_000) + 1


def test_one_edit_pairs_match_brute_force(spark):
    def get_deletion_variants(word: str) -> set[str]:
        return {word[:i] + word[i + 1 :] for i in range(len(word))}

    def is_one_edit_apart(a: str, b: str) -> bool:
        is_substitution = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return (
            is_substitution
            or a in get_deletion_variants(b)
            or b in get_deletion_variants(a)
        )

    words = [
        "".join(w)
        for length in range(1, 5)
        for w in product("aé\U0001f600", repeat=length)
    ]
    words += ["x" * 1_500, "x" * 1_499 + "y", "x" * 1_502]
    table = pa.table(
        {"kind": ["main"] * len(words) + ["other"], "word": [*words, "aaaaa"]}
    )
    pairs_df = find_one_edit_pairs(spark.createDataFrame(table), "kind", "word")
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert (
        sorted(tuple(sorted(pair)) for _, *pair in to_sorted_tuples(pairs_df))
        == expected
    )


def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(1)
    point_clouds = {
        "mixed": [(rng.gauss(0, s), rng.gauss(5, s)) for s in (1e-6, 0.1, 30) * 200],
        "copies": [(1.0, 1.0)] * 300 + [(1.0, 2.0), (-0.0, 0.0), (0.0, 0.0)],
        "lattice": [(float(x), float(y)) for x in range(-5, 5) for y in range(-5, 5)],
        "outliers": [(rng.random(), 0.0) for _ in range(20)]
        + [(1e15, -1e15), (1e150, 0.0)],
        "pair": [(0.0, 0.0), (3.0, 4.0)],
        "alone": [(0.0, 0.0)],
    }
    points, expected = [], []
    for group, point_cloud in point_clouds.items():
        points_by_name = {f"{group}{i}": point for i, point in enumerate(point_cloud)}
        for name, (x, y) in points_by_name.items():
            points.append({"name": name, "group": group, "x": x, "y": y})
            candidates = sorted(
                (math.sqrt((x - u) * (x - u) + (y - v) * (y - v)), other_name)
                for other_name, (u, v) in points_by_name.items()
                if other_name != name
            )
            expected += [
                (name, rank, *reversed(neighbour))
                for rank, neighbour in enumerate(candidates[:3], 1)
            ]
    points_df = spark.createDataFrame(pa.Table.from_pylist(points))
    assert to_sorted_tuples(
        find_nearest_neighbours(points_df, "name", ["group"], ["x", "y"], 3)
    ) == sort_rows(expected)


def test_outlier_search_cell_is_distributed_across_partitions(
    spark, monkeypatch, configure
):
    def join_spy(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    # AQE would otherwise coalesce these small partitions back into a single task.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    joined_dfs = []
    original_join = joins.SkewedKeys.join
    monkeypatch.setattr(joins.SkewedKeys, "join", join_spy)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 100)
    points_df = spark.range(3_000).withColumn(
        "x", F.expr("double(if(id = 0, 1e9, id))")
    )
    nearest_df = find_nearest_neighbours(
        points_df.withColumn("group", F.lit(1)), "id", ["group"], ["x"], 1
    )
    assert to_sorted_tuples(nearest_df.filter("id < 2").select("id", "neighbour")) == [
        (0, 2_999),
        (1, 2),
    ]
    by_partition = (
        joined_dfs[0]
        .withColumn("task", F.spark_partition_id())
        .filter("x = 1e9")
        .groupBy("task")
    )
    partition_sizes = [row["count"] for row in by_partition.count().collect()]
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) < 1_500


def test_search_radius_stays_small_when_group_spans_slices(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    # With 50 points per slice, the first few points of each 49-point group fall in the previous slice.
    points_df = spark.range(400).select(
        F.expr("least(id div 49, 7) AS g"), F.expr("double(id) AS x")
    )
    rows = neighbours._with_search_radius(
        points_df, ["g"], ["x"], wanted=6, resolution=1
    ).collect()
    assert sorted(row.x for row in rows) == list(range(400))
    assert max(row.reach for row in rows) == pytest.approx(5)
