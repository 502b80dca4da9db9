"""Test operators against brute-force results, using low thresholds to exercise hot-key paths."""

import random
import re
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from sensorlake.model import SENSORS
from sensorlake.operators import ids, spatial
from sensorlake.operators.components import connected_components
from sensorlake.operators.constraints import validate_rows
from sensorlake.operators.joins import join_lookup, salted_join
from sensorlake.operators.kmeans import assign_clusters
from sensorlake.operators.medians import with_median_deviation
from sensorlake.operators.merge import first_per_key, last_per_key, upsert
from sensorlake.operators.ranking import with_group_position
from sensorlake.operators.regression import fit_linear
from sensorlake.operators.runs import find_equal_value_runs
from sensorlake.operators.skew import with_time_slices
from sensorlake.operators.trailing import trailing_extremes, trailing_mean
from tests.builders import make_df, tables
from tests.support import assert_same_rows, parse_timestamp, physical_plan, collect_rows

START = parse_timestamp("2025-03-08")
POINTS_SCHEMA = "id bigint, x bigint, y bigint"

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)
cells = st.none() | st.integers(0, 2)


def as_sets(member_labels):
    groups = defaultdict(set)
    for member, label in member_labels:
        groups[label].add(member)
    return {frozenset(group) for group in groups.values()}


@pytest.mark.parametrize("order", [["seq"], ["seq", "position"]])
def test_deduplication_preserves_nulls_in_selected_row(spark, order):
    rows = [(1, 5, 0, None), (1, 3, 9, 7), (1, 1, 0, None), (2, 2, 0, 4), (2, 2, 0, 4)]
    df = make_df(spark, "k int, seq int, position int, v int", rows)
    assert collect_rows(last_per_key(df, ["k"], order)) == [rows[0], rows[3]]
    assert collect_rows(first_per_key(df, ["k"], order)) == [rows[2], rows[3]]


@few_examples
@given(
    stored=st.dictionaries(st.integers(0, 5), st.tuples(cells, cells, cells)),
    batch=st.dictionaries(st.integers(0, 5), st.tuples(cells, cells)),
)
def test_upsert_updates_only_specified_columns_and_is_idempotent(spark, stored, batch):
    expected = dict(stored)
    for key, (a, b) in batch.items():
        expected[key] = (a, *stored[key][1:]) if key in stored else (a, b, None)

    stored_df = make_df(
        spark, "k int, a int, b int, c int", [(k, *row) for k, row in stored.items()]
    )
    batch_df = make_df(
        spark, "k int, a int, b int", [(k, *row) for k, row in batch.items()]
    )
    merged_df = upsert(stored_df, batch_df, ["k"], update=["a"])
    assert_same_rows(
        collect_rows(merged_df), [(k, *row) for k, row in expected.items()]
    )
    assert collect_rows(
        upsert(merged_df, batch_df, ["k"], update=["a"])
    ) == collect_rows(merged_df)


@pytest.mark.parametrize(
    "used", [[], [-9, -1], [1, 7], [2**63 - 1], [-(2**63), 0, 2**63 - 2]]
)
def test_new_ids_avoid_collisions_even_at_bigint_limits(spark, used):
    unused_range = ids.find_unused_id_range(make_df(spark, "id bigint", zip(used)))
    reserved, _ = ids.reserve_ids(unused_range, 50)
    assigned_ids = {
        row.id
        for row in ids.with_ids(spark.range(50).toDF("k"), ["k"], reserved).collect()
    }
    assert len(assigned_ids) == 50 and assigned_ids.isdisjoint(used)


def test_large_batch_ids_are_unique_and_independent_of_partitioning(spark):
    count = 3 * ids.ROWS_PER_BUCKET
    reserved, remaining = ids.reserve_ids(range(100, 2**63), count)
    keys_df = spark.range(count).toDF("k")
    first, second = (
        collect_rows(ids.with_ids(keys_df.repartition(n), ["k"], reserved))
        for n in (1, 5)
    )
    assert first == second
    assert len({row_id for row_id, _ in first}) == count
    assert first[0][0] >= 100 and first[-1][0] < remaining.start


def test_reserve_ids_raises_when_range_is_exhausted():
    with pytest.raises(OverflowError):
        ids.reserve_ids(range(5), 6)


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_unsalted_join_and_partitions_by_salt(
    spark, nothing_is_small, how
):
    keys = [*[0] * 600, *range(1, 30), None]
    skewed_df = make_df(spark, "n int, k int", enumerate(keys))
    lookup_df = make_df(
        spark, "k int, v int", [(0, 1), (0, 2), (5, 3), (99, 4), (None, 5)]
    )
    salted_df = salted_join(skewed_df, lookup_df, ["k"], how, rows_per_task=10)
    assert collect_rows(salted_df) == collect_rows(
        join_lookup(skewed_df, lookup_df, ["k"], how)
    )
    assert collect_rows(salted_df) == collect_rows(skewed_df.join(lookup_df, "k", how))
    assert "_salt" in re.search("hashpartitioning.*", physical_plan(salted_df))[0]


def test_validates_foreign_keys_against_large_parent_table(spark, nothing_is_small):
    sensors_df = make_df(
        spark, SENSORS.schema, [(1, 2, 10), (2, 404, 10), (3, 2, None), (4, 2, -1)]
    )
    assert collect_rows(
        validate_rows(sensors_df, SENSORS, tables(spark).by_name()), "id", "reasons"
    ) == [
        (1, ""),
        (2, "unknown_pollutant_id"),
        (3, "missing_location_id"),
        (4, "range_location_id"),
    ]


def test_sliced_group_position_matches_row_number(spark):
    rows = [
        (group, value // 10, value)
        for group in (1, 2)
        for value in range(group, 90, 3 * group)
    ]
    result_df = with_group_position(
        make_df(spark, "g int, s int, v int", rows), ["g"], ["s"], ["v"]
    )
    groups = (group for _, group in groupby(rows, lambda row: row[0]))
    expected = [
        (*row, position) for group in groups for position, row in enumerate(group, 1)
    ]
    assert collect_rows(result_df) == expected


def test_time_slices_are_ordered_and_split_only_hot_keys(spark):
    hot_key_rows = [(1, START + timedelta(seconds=40 * n)) for n in range(2000)]
    normal_rows = [(2, START + timedelta(hours=n)) for n in range(24)]
    df = make_df(spark, "k int, ts timestamp_ntz", hot_key_rows + normal_rows)
    sliced_df = with_time_slices(df, ["k"], "ts", rows_per_task=100)
    assert collect_rows(sliced_df) == sorted(
        collect_rows(sliced_df), key=lambda row: (row[0], row[2], row[1])
    )
    slice_sizes = collect_rows(sliced_df.groupBy("k", "slice").count(), "k", "count")
    assert max(size for _, size in slice_sizes) <= 120 and slice_sizes[-1] == (2, 24)


@pytest.mark.parametrize(
    ("slice_size", "min_length"), [(1, 1), (4, 1), (7, 3), (1000, 3)]
)
def test_equal_value_runs_are_independent_of_slice_size(spark, slice_size, min_length):
    rng = random.Random(slice_size)
    rows = [
        (key, n, rng.choice([None, 1, 1, 1, 1, 2]))
        for key in (1, 2)
        for n in range(300)
    ]
    runs = (
        (key, value, [row[1] for row in run])
        for (key, value), run in groupby(rows, lambda r: r[::2])
    )
    expected = [
        (key, value, run[0], run[-1], len(run))
        for key, value, run in runs
        if len(run) >= min_length
    ]
    sliced_df = make_df(spark, "k int, n int, v int", rows).withColumn(
        "slice", expr(f"n DIV {slice_size}")
    )
    assert_same_rows(
        collect_rows(find_equal_value_runs(sliced_df, ["k"], "n", "v", min_length)),
        expected,
    )


@pytest.mark.parametrize("rows_per_task", [1, 20, 1000])
def test_trailing_mean_excludes_window_start(spark, rows_per_task):
    rng = random.Random(1)
    timestamps = [
        START + timedelta(hours=12 * n, microseconds=offset)
        for n in range(80)
        for offset in (0, 1)
    ]
    rows = [
        (key, ts, rng.choice([0.1, 7.0, 1e18]))
        for key in (1, 2)
        for ts in rng.sample(timestamps, 60)
    ]
    expected = []
    for key, ts, value in rows:
        window_values = [
            v for k, t, v in rows if k == key and ts - timedelta(days=7) < t <= ts
        ]
        expected.append(
            (key, ts, value, len(window_values), statistics.fmean(window_values))
        )
    result_df = trailing_mean(
        make_df(spark, "k int, t timestamp_ntz, v double", rows),
        ["k"],
        "t",
        "v",
        7,
        rows_per_task,
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_trailing_extremes_include_both_window_bounds(spark):
    rng = random.Random(2)
    rows = [
        (
            START + timedelta(hours=3 * rng.randrange(150)),
            rng.choice([None, rng.randrange(30)]),
        )
        for _ in range(250)
    ]
    expected = []
    for ts in {ts for ts, _ in rows}:
        window_values = sorted(
            v for t, v in rows if v is not None and ts - timedelta(days=1) <= t <= ts
        )
        expected.append((ts, window_values[:3], window_values[-3:]))
    result_df = trailing_extremes(
        make_df(spark, "t timestamp_ntz, v int", rows), "t", "v", 1, 3
    )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("rows_per_task", [0, 10, 1_000_000])
def test_medians_are_exact_with_and_without_hot_keys(spark, rows_per_task):
    rng = random.Random(3)
    sizes = [1, 2, 3, 10, 11, 40_000, 40_001]
    groups = [
        [float(rng.randrange(-size, size)) for _ in range(size)] for size in sizes
    ]
    groups.append([1.0] * 500 + [2.0] * 500)
    expected = []
    for key, values in enumerate(groups):
        median = statistics.median(values)
        expected.append(
            (
                key,
                median,
                statistics.median(abs(v - median) for v in values),
                len(values),
            )
        )

    df = make_df(
        spark,
        "k int, v double",
        [(k, v) for k, values in enumerate(groups) for v in values],
    )
    stats_df = with_median_deviation(df, ["k"], "v", rows_per_task)
    summary_df = stats_df.groupBy("k", "median", "mad", "n_rows").count()
    assert collect_rows(summary_df) == [(*row, row[-1]) for row in expected]


def test_connected_components_finds_chain_star_and_pair(spark):
    chain = list(range(400))
    star = list(range(1000, 1300))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (-2, -1),
        (-1, -2),
    ]
    labels = collect_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    )
    assert len(labels) == 702
    assert as_sets(labels) == {frozenset(chain), frozenset(star), frozenset({-1, -2})}


def test_grid_join_matches_brute_force_range_join(spark):
    points = [(n, x, y) for n, (x, y) in enumerate(product(range(-12, 13), repeat=2))]
    boxes = [
        ("a", -4, 4, -4, 4),
        ("b", 0, 8, -8, 0),
        ("c", -11, 9, 3, 3),
        ("d", None, None, None, None),
    ]
    joined_df = spatial.join_points_to_boxes(
        make_df(spark, POINTS_SCHEMA, [*points, (-1, None, 0)]),
        make_df(
            spark,
            "box string, min_x bigint, max_x bigint, min_y bigint, max_y bigint",
            boxes,
        ),
        cell_size=8,
    )
    assert collect_rows(joined_df, "box", "id") == [
        (box, n)
        for box, min_x, max_x, min_y, max_y in boxes[:3]
        for n, x, y in points
        if min_x <= x <= max_x and min_y <= y <= max_y
    ]


@pytest.mark.parametrize("points_per_leaf", [1, 8, 10_000])
def test_nearest_points_match_brute_force_search(spark, points_per_leaf):
    rng = random.Random(4)

    def generate_points(*cluster_specs):
        spreads = [spread for spread, count in cluster_specs for _ in range(count)]
        return [
            (n, rng.randint(-s, s), rng.randint(-s, s)) for n, s in enumerate(spreads)
        ]

    search_radius = 50
    query_points = generate_points((10, 100), (70, 200), (400, 200))
    target_points = generate_points((6, 200), (400, 40))
    expected = []
    for n, x, y in query_points:
        candidates = [
            ((x - a) ** 2 + (y - b) ** 2, t)
            for t, a, b in target_points
            if max(abs(x - a), abs(y - b)) <= search_radius
        ]
        expected.append((n, *min(candidates, default=(None, None))))
    nearest_df = spatial.find_nearest_points(
        make_df(spark, POINTS_SCHEMA, query_points),
        make_df(spark, POINTS_SCHEMA, target_points),
        search_radius,
        points_per_leaf,
    )
    assert collect_rows(nearest_df, "id", "squared_distance", "nearest_id") == expected


def test_proximity_clusters_match_brute_force_single_linkage(spark):
    rng = random.Random(5)
    points = [(n, rng.randint(-150, 150), rng.randint(-150, 150)) for n in range(600)]
    points += [(n, 0, 0) for n in range(600, 900)]
    labels = {n: n for n, _, _ in points}
    for (n, x, y), (m, a, b) in product(points, repeat=2):
        if labels[n] != labels[m] and max(abs(x - a), abs(y - b)) <= 10:
            labels = {
                k: labels[n] if label == labels[m] else label
                for k, label in labels.items()
            }
    clustered_df = spatial.cluster_by_proximity(
        make_df(spark, POINTS_SCHEMA, points), reach=10
    )
    assert as_sets(collect_rows(clustered_df, "id", "group")) == as_sets(labels.items())


@pytest.mark.parametrize("distinct", [1, 2, 3])
def test_kmeans_assigns_one_cluster_per_distinct_vector(spark, distinct):
    rows = [(n, [float(min(n, distinct - 1)), 1.0]) for n in range(40)]
    clustered_df = assign_clusters(
        make_df(spark, "id int, v array<double>", rows), "id", "v", 3
    )
    assert set(collect_rows(clustered_df, "cluster", "distance")) == {
        (n, 0.0) for n in range(distinct)
    }


def test_linear_fit_recovers_coefficients_regardless_of_partitioning(spark):
    features = np.random.default_rng(6).normal(size=(5000, 2))
    df = make_df(spark, "a double, b double", features.tolist())
    first, second = (
        fit_linear(df.repartition(n), ["1", "a", "b"], "3 + 2 * a - b") for n in (1, 6)
    )
    assert first == second == pytest.approx({"1": 3, "a": 2, "b": -1}, abs=0.01)
