"""Tests for text standardisation and the cleaning job."""

import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from careatlas import Catalog, MissingInputError
from careatlas.functions import address, text
from careatlas.plans import cleaning, merging_sql
from careatlas.sources.tables import read_table
from tests.support import naive_text as naive
from tests.support.awkward import ACUTE, NBSP
from tests.support.tables import (
    assert_same_rows,
    load,
    read_report,
    run_sql,
    write_file,
)


def random_texts(tokens: list[str], count: int, max_tokens: int) -> list[str]:
    """Deliberately garbled texts, made up for the tests."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def texts_to_df(spark, texts: list[str]):
    return spark.createDataFrame(
        pa.table({"row_id": range(len(texts)), "value": texts})
    )


def test_text_expressions_match_python_on_unicode_input(spark):
    tokens = [
        *"aZéÈßǆŉﬁİøª한ئ𐐨'-_2. \t\n",
        NBSP,
        ACUTE,
        "\N{IDEOGRAPHIC SPACE}",
        chr(0xFFFF),
    ]
    df = texts_to_df(spark, random_texts(tokens, 3000, 8) + ["ΟΔΟΣ ΣΑΣ"]).select(
        "value",
        text.trim("value"),
        text.collapse_whitespace("value"),
        text.title_case("value"),
        text.fold("value"),
    )
    for value, *results in df.collect():
        assert results == [
            value.strip(),
            " ".join(value.split()),
            value.title(),
            naive.normalize_text(value),
        ]


@pytest.mark.parametrize(
    ("raw", "cleaned"),
    [
        ("12 Rue X, Belport, Maroc", "12 Rue X"),
        ("Hay Amal, 10000, Maroc", "Hay Amal"),
        ("Bd Sud, GYNÉCOLOGUE obstétricien", "Bd Sud"),
        ("Centre de radiologie, Av. Marocaine", "Centre de radiologie, Av. Marocaine"),
        ("1 Rue A, BELPORT, près du port", "1 Rue A, près du port"),
        ("Belport - Maroc.", "Non spécifiée"),
    ],
)
def test_clean_address_examples(spark, raw, cleaned):
    assert (
        spark.range(1)
        .select(address.clean_address(F.lit(raw), F.lit("Belport")))
        .first()[0]
        == cleaned
    )


def test_clean_addresses(spark, data):
    aliases = {row["variante"]: row["ville"] for row in load(data, "town_aliases")}
    expected = []
    for row in load(data, "listings_a"):
        street = naive.extract_street(
            row["adresse_complete"], naive.standardize_town(row["ville"], aliases)
        )
        expected.append({"row_id": row["row_id"], "adresse_complete": street})
    assert_same_rows(cleaning.clean_addresses(spark, data), expected)


def expected_districts(data) -> list[dict]:
    rules = load(data, "district_rules")
    matches = (
        (row["row_id"], *naive.district(row["adresse_brute"], rules))
        for row in load(data, "listings_b")
    )
    return [dict(zip(("row_id", "quartier_clean", "rule_no"), row)) for row in matches]


def test_extract_districts(spark, data):
    assert_same_rows(cleaning.extract_districts(spark, data), expected_districts(data))


def expected_cleaned_listings(data) -> list[dict]:
    return naive.cleaned(
        sorted(load(data, "listings_a"), key=lambda row: row["row_id"]), data
    )


def test_cleans_listing_without_coordinates_and_salts_doctor_id(
    spark, awkward, tmp_path
):
    row = {
        "row_id": 1,
        "nom_professionnel": "dr a",
        "profile_url": "u",
        "specialite": "ORL",
        "ville": "rive",
    }
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "bare.parquet")
    data = Catalog(awkward, {"listings_a": f"{tmp_path}/bare.parquet"})
    (salted,) = cleaning.clean_directory(
        spark, data, salt="made up for the test"
    ).collect()
    (unsalted,) = naive.cleaned(
        [{**row, "adresse_complete": None, "latitude": None, "longitude": None}],
        awkward,
    )
    assert {name for name in unsalted if salted[name] != unsalted[name]} == {
        "doctor_id"
    }


@pytest.mark.parametrize("layout", ["without a source", "plain.parquet", "plain.csv"])
def test_cleans_and_publishes_each_merged_table_layout(
    spark, sample, output, tmp_path, layout
):
    merged = pd.DataFrame(run_sql(sample, merging_sql.MERGE_SOURCES)).sort_values(
        ["origin", "origin_row_id"]
    )
    dropped_cols = (
        ["source"]
        if layout == "without a source"
        else ["merge_key", "origin", "origin_row_id"]
    )
    table = merged.drop(columns=dropped_cols)
    path = f"{tmp_path}/{layout}"
    write = table.to_csv if layout.endswith(".csv") else table.to_parquet
    write(path, index=False)

    cleaned_df = cleaning.clean_directory(
        spark, Catalog(sample, {"merged": path}), output, strict=True
    )
    expected = pd.DataFrame(
        naive.cleaned(
            table.assign(row_id=range(1, len(table) + 1)).to_dict("records"), sample
        )
    )
    actual = cleaned_df.toPandas().sort_values("row_id", ignore_index=True)
    assert actual.row_id.is_unique and actual.row_id.notna().all()
    ignored_cols = ["row_id"] if layout == "without a source" else []
    pd.testing.assert_frame_equal(
        actual.drop(columns=ignored_cols), expected.drop(columns=ignored_cols)
    )
    assert all(load(output, name) for name in ("clean", "analytics", "modeling"))


def test_scales_constant_coordinate_to_zero_and_flags_missing_gps(
    spark, awkward, tmp_path
):
    rows = [{**row, "latitude": 33.1} for row in load(awkward, "practitioners")]
    for part in range(7):
        write_file(
            tmp_path / "practitioners" / f"{part}.parquet",
            "practitioners",
            rows[part**2 : (part + 1) ** 2],
        )
    features_df = cleaning.modeling_features(spark, str(tmp_path), gps_flag=True)
    expected = [
        {
            "row_id": row["row_id"],
            "latitude_scaled": 0.0,
            "has_gps": not pd.isna(row["longitude"]),
        }
        for row in rows[:49]
    ]
    assert_same_rows(features_df.select(*expected[0]), expected)


def test_cleaning_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="Nothing to clean"):
        cleaning.clean_directory(spark, str(tmp_path))


def test_reports_nullified_coordinates(spark, awkward, output):
    cleaning.validate_coordinates(spark, awkward, output)
    assert read_report(output, "coordinates.json") == {
        "rows": 18,
        "positions_blanked": 5,
    }
