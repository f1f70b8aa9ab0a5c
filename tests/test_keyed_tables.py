"""Tests that indexed lookups match a full table scan while reading only a few part files."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from careatlas.sources import keyed, stored
from careatlas.sources.keyed import KeyedTable

SCHEMA = "id bigint, batch int"


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(keyed, "PART_ROWS", 1000)
    monkeypatch.setattr(keyed, "SHELF_BITS", 1)


def batch(spark, batch_no: int, *range_args: int):
    return spark.range(*range_args).withColumn("batch", F.lit(batch_no))


def test_lookup_prunes_files_for_existing_and_new_keys(spark, output):
    KeyedTable(spark, output, SCHEMA, ["id"]).append(batch(spark, 0, 30_000))
    table = KeyedTable(spark, output, SCHEMA, ["id"])
    matched_df = table.matching(
        spark.range(29_998, 30_010).select(F.col("id").cast("int"))
    )
    assert sorted(matched_df.collect()) == [(29_998, 0), (29_999, 0)]
    assert len(matched_df.inputFiles()) <= 2 and len(table.read().inputFiles()) >= 30
    assert len(table.matching(spark.range(-300, 0)).inputFiles()) <= 1
    assert table.unseen(spark.range(-5, 30_005)).count() == 10


def test_bounded_upsert_evaluates_input_once_and_writes_balanced_files(
    spark, output, monkeypatch
):
    monkeypatch.setattr(keyed, "PART_ROWS", 20_000)
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def count_calls(value):
        call_count.add(1)
        return value

    table = KeyedTable(spark, output, SCHEMA, ["id"])
    table.upsert(
        batch(spark, 0, 20_000).withColumn("batch", count_calls("batch")),
        most_keys=30_000,
    )
    assert call_count.value == table.extent().rows == 20_000

    hashes_df = table.read().select(
        F.xxhash64("id").alias("hash"), F.input_file_name().alias("part")
    )
    file_stats = sorted(
        hashes_df.groupBy("part")
        .agg(F.min("hash"), F.max("hash"), F.count("*"))
        .drop("part")
        .collect()
    )
    assert [row_count for _, _, row_count in file_stats] == pytest.approx(
        [2500] * 8, rel=0.1
    )
    assert all(previous[1] < current[0] for previous, current in pairwise(file_stats))
    matched_df = table.matching(spark.range(19_999, 20_010))
    assert matched_df.collect() == [(19_999, 0)] and len(matched_df.inputFiles()) == 1


def test_small_upsert_writes_one_file_and_empty_upsert_is_noop(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["id"])
    table.upsert(
        spark.createDataFrame([(None, 0), (1, None), (2, 0)], SCHEMA), most_keys=3
    )
    table.upsert(batch(spark, 1, 0), most_keys=0)
    assert (
        len(stored.CommitLog(spark, output).commits)
        == len(table.read().inputFiles())
        == 1
    )
    assert set(table.read().collect()) == {(None, 0), (1, None), (2, 0)}


def test_lookups_reflect_upserts_across_compaction_replays_and_other_writers(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 3)
    stored.StoredTable(spark, output, SCHEMA).replace(batch(spark, 0, 100))
    table = KeyedTable(spark, output, SCHEMA, ["id"], expire=True)
    assert table.unseen(spark.range(99, 101)).collect() == [(100,)]
    for batch_no in range(1, 4):
        table.upsert(batch(spark, batch_no, batch_no, 5), tag=f"batch{batch_no}")
        table.upsert(batch(spark, -1, 200), tag=f"batch{batch_no}")
    assert sorted(table.matching(spark.range(-1, 6)).collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 0),
    ]
    assert stored.StoredTable(spark, output, SCHEMA, ["id"]).read().count() == 100
