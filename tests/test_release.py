"""Tests for publishing versioned releases of the directory."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from careatlas import MissingInputError
from careatlas.operators import anonymity
from careatlas.plans import cleaning_sql
from careatlas.plans.release import (
    anonymous_release,
    publish_release,
    read_release,
    verify_release,
)
from careatlas.sources.stored import MARKERS
from tests.support.stops import SimulatedCrash, crash_before_marker
from tests.support.tables import (
    load,
    read_json_lines,
    run_sql,
    write_file,
    write_tables,
)


def checksums(manifest) -> dict[str, str]:
    return {row.table_name: row.checksum for row in manifest.collect()}


def test_manifest_describes_released_tables_without_pii_columns(
    spark, data, output, tmp_path
):
    directory = load(data, "practitioners")
    activities = run_sql(data, cleaning_sql.SPLIT_SPECIALTIES)
    manifest = publish_release(spark, data, output)
    expected = {"clean": directory, "analytics": activities, "modeling": directory}
    assert sorted(row[:4] for row in manifest.collect()) == sorted(
        (name, "v1.0-anonymized", len(rows), len({row["doctor_id"] for row in rows}))
        for name, rows in expected.items()
    )
    for name in expected:
        assert not {"nom_professionnel", "profile_url"} & set(
            read_release(spark, output, name).columns
        )

    for part in range(3):
        write_file(
            tmp_path / "practitioners.parquet" / f"{part}.parquet",
            "practitioners",
            directory[::-1][part::3],
        )
    assert checksums(publish_release(spark, str(tmp_path))) == checksums(manifest)


def test_publish_is_atomic_and_does_not_affect_other_versions(
    spark, awkward, output, tmp_path
):
    first, *others = load(awkward, "practitioners")
    edited = write_tables(
        tmp_path, practitioners=[{**first, "adresse_complete": "2 Rue"}, *others]
    )
    original = checksums(publish_release(spark, awkward, output, version="v1"))
    with pytest.raises(SimulatedCrash), crash_before_marker(MARKERS):
        publish_release(spark, awkward, output, version="v2")
    with pytest.raises(MissingInputError, match="v2"):
        read_release(spark, output, "clean", "v2")
    assert verify_release(spark, output, "v1") == []

    publish_release(spark, edited, output, version="v1")
    republished = checksums(read_release(spark, output, "manifest", "v1"))
    assert [name for name in original if republished[name] != original[name]] == [
        "clean"
    ]


def test_verify_release_reports_tampered_table(spark, awkward, output):
    publish_release(spark, awkward, output)
    part_file = next(Path(output).glob("*/*/analytics/part-*"))
    pq.write_table(
        pq.read_table(part_file).slice(0, 1), part_file.with_name("extra.parquet")
    )
    assert verify_release(spark, output) == ["analytics"]


def test_rejects_path_traversal_in_version_name(spark, awkward, output):
    with pytest.raises(ValueError, match="version"):
        publish_release(spark, awkward, output, version="../elsewhere")


def test_anonymous_release_is_k_anonymous_and_reports_information_loss(
    spark, output, tmp_path
):
    # Three practitioners per generalization level, differing only in what it masks; then two more, one with many rows.
    people = [("Orl", "Belport", "Mélo", 30.001 + n / 1000) for n in range(3)]
    people += [("Orl", "Belport", "Mélo", latitude) for latitude in (31.0, None, 99.0)]
    people += [("Orl", "Belport", district, None) for district in "ABC"]
    people += [("Orl", town, "Mélo", None) for town in "ABC"]
    people += [("Rare", "Belport", "Mélo", 30.0)] * 2
    columns = (
        "row_id",
        "doctor_id",
        "longitude",
        "specialite_clean",
        "ville",
        "quartier_clean",
        "latitude",
    )
    rows = [
        dict(zip(columns, (row_id, str(n), -5.0, *people[n])))
        for row_id, n in enumerate([*range(14), 13, 13, 0])
    ]
    generalized_df = anonymous_release(
        spark, write_tables(tmp_path, practitioners=rows), output, smallest_group=3
    )

    levels = [row.level for row in generalized_df.orderBy("row_id").collect()]
    assert levels == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 4, 0]
    assert Counter(tuple(row.values()) for row in load(output, "anonymous")) == {
        ("Orl", "Belport", "Mélo", 3000, -500): 4,
        ("Orl", "Belport", "Mélo", None, None): 3,
        ("Orl", "Belport", None, None, None): 3,
        ("Orl", None, None, None, None): 3,
    }
    loss = [
        (row["level"], row["n_rows"], row["smallest_group"])
        for row in read_json_lines(output, "detail_lost.json")
    ]
    assert loss == [(0, 4, 3), (1, 3, 3), (2, 3, 3), (3, 3, 3), (4, 4, None)]


def test_reidentification_risk_counts_distinct_practitioners(spark):
    values = [
        ("a", 1.0),
        ("a", 1.0),
        ("b", None),
        ("c", None),
        *((doctor_id, float("nan")) for doctor_id in "defg"),
    ]
    df = spark.createDataFrame(values, "doctor_id string, size double")
    assert anonymity.compute_reidentification_risk(
        df, {"size": ["size"]}, smallest_group=3
    ).collect() == [("size", 8, 3, 2, 4, 0.5)]
