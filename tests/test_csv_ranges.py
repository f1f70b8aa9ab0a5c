"""Tests that CSV records and their row IDs do not depend on how the file is split across tasks."""

import csv
import io
import random
from contextlib import contextmanager

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from careatlas.sources.csv_ranges import read_csv
from careatlas.sources.tables import read_table

# Synthetic raw CSV fields, including embedded newlines, lines that look like records, and quotes in unquoted fields.
FIELDS = [
    "",
    "plain",
    "é🙂",
    '5" wide',
    '"a,b"',
    '"say ""hi"""',
    '"two\nlines"',
    '"\r\n\n"',
    '"x\n"",""\n1,2,3\n,"',
]
FIELDS += ['"' + "a long value without any quote\n" * 30 + '"', '""', '"\n"']


@contextmanager
def override_split_size(spark, size: int):
    settings = {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def parse_records(content: str) -> list[tuple]:
    _, *records = filter(None, csv.reader(io.StringIO(content, newline="")))
    return [
        tuple(value or None for value in [*record, "", ""][:3]) for record in records
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_csv_across_multiple_partitions(spark, tmp_path, line_end):
    rng = random.Random(line_end)
    lines = [
        ",".join(rng.choices(FIELDS, k=rng.choice([0, 2, 3, 3, 3, 4])))
        for _ in range(150)
    ]
    content = line_end.join(
        [
            "nom_professionnel,ville,adresse_complete",
            *lines,
            'last,"never closed\nto, the end',
        ]
    )
    (tmp_path / "listings_a.csv").write_bytes(content.encode("utf-8-sig"))
    with override_split_size(spark, 1500):
        rows = (
            read_table(spark, str(tmp_path), "listings_a")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    actual = [
        (row.row_id, (row.nom_professionnel, row.ville, row.adresse_complete))
        for row in rows
    ]
    assert sorted(actual) == list(enumerate(parse_records(content)))
    assert len({row.task for row in rows}) > 10


def test_mismatched_header_raises(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(PythonException, match="The header of"):
        read_csv(spark, str(tmp_path)).collect()


def test_empty_file_returns_no_records(spark, tmp_path):
    (tmp_path / "listings_a.csv").write_text("")
    assert read_table(spark, str(tmp_path), "listings_a").collect() == []
