"""Tests that a landing file yields the same records whether it is read whole or split into byte ranges."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from careatlas.operators import raw_files
from careatlas.plans import ingestion
from careatlas.sources import landing
from tests.support.awkward import CSV_FILES
from tests.support.naive_files import parse_files
from tests.support.tables import assert_same_rows, write_tables
from tests.test_csv_ranges import FIELDS, override_split_size


def build_large_listing_csv() -> str:
    """Build a synthetic CSV with repeated headers, malformed records, quoted newlines and an unterminated quote."""
    rng = random.Random(0)
    lines = [
        ",".join(rng.choices(FIELDS, k=rng.choice([0, 2, 3, 3, 3, 4])))
        for _ in range(120)
    ]
    lines += ["ville,adresse_brute,other", '"ville",adresse_brute,"other"'] * 10
    rng.shuffle(lines)
    return "\r\n".join(
        [
            *[""] * 9,
            "ville,adresse_brute,other",
            *lines,
            'last,"never closed\nto, the end',
        ]
    )


FILES = [
    *(
        (file_id, site, name, content)
        for file_id, site, name, _, content in CSV_FILES
        if content
    )
]
FILES += [(1000, "b", "b 100%.csv", build_large_listing_csv())] * 2 + [
    (1001, "c", "c_blank.csv", "\n" * 200)
]


@pytest.fixture(autouse=True)
def small_limit(monkeypatch):
    monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", 60)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("landing")
    for delivery_no, (_, _, name, content) in enumerate(FILES):
        Path(root, str(delivery_no)).mkdir()
        Path(root, str(delivery_no), name).write_bytes(content.encode())
    # Deliberately not valid gzip despite the extension, so reading it as text would fail.
    Path(root, "backup.csv.gz").write_bytes(b"no archive" * 100)
    return str(root)


@pytest.fixture(scope="module")
def expected(tmp_path_factory) -> list[dict]:
    rows = [
        dict(zip(("file_id", "site", "file_name", "content"), file)) for file in FILES
    ]
    return parse_files(write_tables(tmp_path_factory.mktemp("files"), csv_files=rows))


def rows_without_file_id(files: list[dict], kind: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name != "file_id"}
        for file in files
        for row in file[kind]
    ]


def test_large_files_are_loaded_once_regardless_of_split_size(
    spark, folder, expected, output
):
    with override_split_size(spark, 1500):
        ingestion.load_raw_files(spark, "", output, landing_folder=folder)
    loaded_df = ingestion.load_raw_files(spark, "", output, landing_folder=folder)
    assert_same_rows(loaded_df.drop("file_id"), rows_without_file_id(expected, "good"))
    assert (
        loaded_df.count() == loaded_df.select("file_id", "record_no").distinct().count()
    )
    quarantined_df = (
        ingestion.open_raw_tables(spark, output)[1].read().select("record_no", "reason")
    )
    assert_same_rows(
        quarantined_df,
        [
            *rows_without_file_id(expected, "bad"),
            {"record_no": 0, "reason": "unknown_site"},
        ],
    )


def test_large_file_is_split_across_partitions(spark, folder):
    with override_split_size(spark, 1500):
        parsed_df = raw_files.parse_blocks(
            landing.read_landing_folder(spark, folder).blocks
        )
        blocks_df = raw_files.select_new_blocks(
            parsed_df, spark.range(1).toDF("file_id")
        ).filter("path LIKE '%/b%100%'")
        partition_sizes = [
            row[1]
            for row in blocks_df.groupBy(F.spark_partition_id())
            .agg(F.sum(F.size("records")))
            .collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
