"""Test that shard sizes are proportional to weights and resharding minimizes data movement."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from sensorlake.llm.sharding import (
    assign_shards,
    find_moved_records,
    rendezvous_shard,
    write_shards,
)
from tests.llm.corpus import make_df, make_text, with_clashing_columns


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = dict(
        spark.range(40_000)
        .groupBy(rendezvous_shard("id", {3: 1, 7: 2, 9: 5}))
        .count()
        .collect()
    )
    assert sizes == pytest.approx({3: 5000, 7: 10_000, 9: 25_000}, rel=0.05)


def test_rows_move_only_to_or_from_changed_shard(spark):
    def summarize_moves(old_shards, new_shards):
        moved_df = find_moved_records(spark.range(17_000), old_shards, new_shards, "id")
        return moved_df.selectExpr(
            "collect_set(old_shard)", "collect_set(new_shard)", "count(*)"
        ).first()

    assert summarize_moves(16, 17)[1:] == ([16], pytest.approx(1000, rel=0.1))
    assert summarize_moves(4, {0: 1, 1: 1, 3: 1})[0] == [2]
    assert summarize_moves(3, {0: 1, 1: 4, 2: 1})[1] == [1]


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(3000).toDF("doc_id")
    assignments = sorted(assign_shards(df, 5, tie_break=()).collect())
    assert assignments == sorted(
        assign_shards(
            df.repartition(7).selectExpr("int(doc_id)"), 5, tie_break=()
        ).collect()
    )
    sizes = Counter(row.shard for row in assignments)
    assert sorted(row[1:] for row in assignments) == [
        (shard, slot) for shard in range(5) for slot in range(sizes[shard])
    ]


def test_slot_assignment_for_skewed_key_is_spread_across_tasks(spark):
    df = spark.range(3000).selectExpr(
        "string(NULL) AS doc_id", "id", "map(1, id) AS extra"
    )
    sharded_df = assign_shards(df, 5).withColumn("task", spark_partition_id())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        result = sharded_df.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(row.slot for row in result) == list(range(3000))
    assert max(Counter(row.task for row in result).values()) < 600


def test_preserves_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, None),
        (None, ""),
        (2, make_text(30_000, 1)),
    ]
    docs_df = with_clashing_columns(make_df(spark, rows))
    sharded_df = assign_shards(docs_df.withColumn("Shard", lit("old")), 4)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    result = sharded_df.collect()
    assert Counter(row[:-2] for row in result) == Counter(map(tuple, docs_df.collect()))
    assert len({(row.doc_id, row.shard) for row in result}) == 3
    assert len({(row.shard, row.slot) for row in result}) == len(rows)
    assert assign_shards(make_df(spark, []), 4).collect() == []


def test_written_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(make_df(spark, [(n, f"text {n}") for n in range(50)]), 3)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=8)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        *sharded_df.columns
    )
    assert sorted(written_df.collect()) == sorted(sharded_df.collect())


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_shard_config(spark, shards):
    with pytest.raises(ValueError):
        rendezvous_shard("id", shards)
