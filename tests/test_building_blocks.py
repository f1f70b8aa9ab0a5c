"""Tests for the generic operators and storage utilities shared by the jobs."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from careatlas.operators.ordering import with_positions, with_running_sum
from careatlas.sources import stored
from careatlas.sources.sinks import write_documents
from careatlas.sources.sizing import SPREAD_PARTITIONS_KEY, spread
from careatlas.sources.tables import read_table
from careatlas.sources.workspace import materialize, scratch_scope, get_shared_folder


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles keep all their partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_positions_are_consecutive_across_partitions_within_group(spark, uncoalesced):
    df = spark.range(5000).select(
        (F.col("id") % 10 == 0).alias("group"), F.xxhash64("id").alias("value")
    )
    rows = (
        with_positions(df, ["value"], ["group"], "position")
        .orderBy("group", "value")
        .collect()
    )
    assert [row.position for row in rows] == [*range(4500), *range(500)]


def test_running_sum_accumulates_across_key_ranges(spark):
    df = spark.range(-50_000, 50_000, 1000).withColumn("value", F.lit(2))
    rows = with_running_sum(df, "value", "id", "total").orderBy("id").collect()
    assert [row.total for row in rows] == list(range(2, 202, 2))


def live_folders(table: stored.StoredTable) -> set[str]:
    return {path.rpartition("/")[0] for path in table.read().inputFiles()}


def test_stored_table_upserts_compacts_and_ignores_replays(spark, output, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 3)
    table = stored.StoredTable(spark, output, "id bigint, batch int", keys=["id"])
    expected = {}
    assert table.read().count() == 0
    for batch in range(6):
        table.upsert(
            spark.range(batch, batch + 3).withColumn("batch", F.lit(batch)),
            tag=f"batch{batch}",
        )
        table.upsert(spark.range(9).withColumn("batch", F.lit(-1)), tag=f"batch{batch}")
        expected.update(dict.fromkeys(range(batch, batch + 3), batch))
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert len(live_folders(table)) <= 3


@pytest.mark.parametrize("expire", [False, True])
def test_appends_are_compacted_without_rewriting_large_folder(spark, output, expire):
    stored.StoredTable(spark, output, None).replace(
        spark.range(-5000, 0, 1, 1).toDF("row_id")
    )
    table = stored.StoredTable(spark, output, "row_id bigint", expire=expire)
    base_folders = live_folders(table)
    for batch in range(25):
        table.append(
            spark.range(batch, batch + 1, 1, 1).toDF("row_id"), tag=f"batch{batch}"
        )
    table.append(spark.range(0).toDF("row_id"))

    reopened = stored.StoredTable(spark, output, "row_id bigint")
    assert sorted(row.row_id for row in reopened.read().collect()) == list(
        range(-5000, 25)
    )
    assert table.extent() == reopened.extent() == (5025, 24)
    assert reopened.append(spark.range(9).toDF("row_id"), tag="batch24").collect() == [
        (24,)
    ]
    assert base_folders < live_folders(reopened) and len(live_folders(reopened)) == 8
    assert len(list(Path(output).glob("0*"))) == (8 if expire else 27)


def test_stored_table_reports_written_row_count_without_scanning(spark, output):
    table = stored.StoredTable(spark, output, "row_id bigint", keys=["row_id"])
    table.replace(spark.createDataFrame([(1,), (1,), (None,)], "row_id bigint"))
    with patch.object(table, "_scan", side_effect=AssertionError("the table is read")):
        assert table.extent() == (3, 1) and table.count() == 3
    table.upsert(spark.createDataFrame([(1,), (2,), (3,)], "row_id bigint"))
    assert (
        table.count()
        == stored.StoredTable(spark, output, None, keys=["row_id"]).count()
        == 4
    )


def test_stored_table_expires_only_folders_written_by_same_instance(spark, output):
    stored.StoredTable(spark, output, None).replace(spark.range(1))
    table = stored.StoredTable(spark, output, None, expire=True)
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    assert sorted(int(folder.name[:10]) for folder in Path(output).glob("0*")) == [0, 2]


def test_small_upserts_are_compacted_without_rewriting_large_base(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 3)
    table = stored.StoredTable(
        spark, output, "id bigint, batch int", keys=["id"], expire=True
    )
    table.upsert(spark.range(1000).withColumn("batch", F.lit(0)))
    base_folders = live_folders(table)
    for batch in range(1, 5):
        table.upsert(spark.range(batch, 5).withColumn("batch", F.lit(batch)))
    assert sorted(table.read().collect()) == [
        (row_id, row_id if row_id < 5 else 0) for row_id in range(1000)
    ]
    assert base_folders < live_folders(table)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        path = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not path.parent.exists()


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_spread_repartitions_only_when_configured(spark):
    df = spark.range(0, 100_000, 1, 1)
    assert spread(df) is df
    spark.conf.set(SPREAD_PARTITIONS_KEY, "5")
    repartitioned_df = spread(df)
    spark.conf.unset(SPREAD_PARTITIONS_KEY)
    assert repartitioned_df.select(F.spark_partition_id()).distinct().count() == 5


def test_write_documents_handles_duplicate_and_invalid_file_names(spark, tmp_path):
    names = ["same.csv", "same.csv", "../up: é%20.csv", "é" * 200 + ".csv"]
    documents_df = spark.createDataFrame(
        list(zip(names, "abcd")), "file_name string, content string"
    )
    folder = tmp_path / "é 100%"
    for row in write_documents(documents_df, str(folder)).collect():
        assert (folder / "files" / row.stored_as).read_text() == f"{row.content}\n"
    assert len(list((folder / "files").iterdir())) == len(names)


def test_reads_rule_table_from_csv(spark, tmp_path):
    (tmp_path / "district_rules.csv").write_text(
        'known,quartier,priority,patterns\ntrue,Mélo,1,"[""melo""]"\n'
    )
    assert tuple(read_table(spark, str(tmp_path), "district_rules").first()) == (
        "Mélo",
        1,
        ["melo"],
        True,
    )
