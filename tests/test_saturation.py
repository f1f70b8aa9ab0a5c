"""Tests for the saturation model: train/test splits, holdout evaluation and scoring with a saved model."""

from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from careatlas import MissingInputError
from careatlas.operators import model
from careatlas.operators.model import ForestSettings
from careatlas.plans import saturation, saturation_sql
from careatlas.vocabulary import DISTRICT_ZONE
from tests.support import naive_text
from tests.support.tables import (
    assert_same_rows,
    load,
    read_report,
    run_sql,
    write_file,
    write_tables,
)

SCORING_JOBS = (
    saturation.zone_saturation_map,
    saturation.score_zone_requests,
    saturation.score_new_listings,
)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a saturated row scores higher than an unsaturated one."""
    signs = np.sign(
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (signs.mean() + 1) / 2


def load_labelled_practitioners(data) -> pd.DataFrame:
    labels = pd.DataFrame(run_sql(data, saturation_sql.SATURATION_LABELS))
    return pd.DataFrame(load(data, "practitioners")).merge(
        labels[["row_id", "saturated"]]
    )


def specialty_baseline_auc(df: pd.DataFrame) -> float:
    return auc(df.saturated, df.groupby("specialite_clean").saturated.transform("mean"))


@pytest.fixture(scope="module")
def trained(spark, sample, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("trained"))
    return (
        saturation.train_saturation_model(spark, sample, output).first(),
        f"{output}/model",
    )


def test_stratified_split_holds_out_20_percent_per_label_regardless_of_row_order(
    spark, data, tmp_path
):
    split = saturation.stratified_split(spark, data)
    df = load_labelled_practitioners(data).merge(split.toPandas())
    assert len(df) == len(load(data, "practitioners"))
    for _, stratum in df.groupby("saturated"):
        assert abs((stratum.split == "test").sum() - 0.2 * len(stratum)) <= max(
            1, 0.005 * len(stratum)
        )

    reversed_rows = load(data, "practitioners")[::-1]
    for part in range(3):
        write_file(
            tmp_path / "practitioners.parquet" / f"{part}.parquet",
            "practitioners",
            reversed_rows[part::3],
        )
    assert_same_rows(saturation.stratified_split(spark, str(tmp_path)), split)


def test_model_beats_specialty_baseline_on_holdout(sample, trained):
    metrics, model_folder = trained
    df = load_labelled_practitioners(sample)
    assert metrics.n_rows == len(df) == metrics.n_train + metrics.n_test
    assert metrics.saturated_rate == pytest.approx(df.saturated.mean())
    assert metrics.auc_roc > specialty_baseline_auc(df)
    assert metrics.features_used == list(model.FEATURES) and sum(
        metrics.feature_importance
    ) == pytest.approx(1)

    report = read_report(model_folder, "report.json")
    assert report["auc_roc"] == round(metrics.auc_roc, 4)
    assert list(report["feature_importance"].values()) == sorted(
        metrics.feature_importance, reverse=True
    )


def test_evaluation_report_matches_row_scores(spark, sample, trained, output):
    df = load_labelled_practitioners(sample).merge(
        saturation.saturation_row_scores(spark, sample, output).toPandas()
    )
    assert len(df) == trained[0].n_rows and (df.predicted == (df.score >= 0.5)).all()
    test = df[df.split == "test"]
    report = read_report(output, "evaluation.json")
    assert report["auc_roc"] == pytest.approx(auc(test.saturated, test.score))
    assert report["accuracy"] == pytest.approx(
        (test.saturated == test.predicted).mean()
    )
    assert report["labels"]["1"]["precision"] == pytest.approx(
        test[test.predicted == 1].saturated.mean()
    )
    assert report["labels"]["1"]["recall"] == pytest.approx(
        test[test.saturated == 1].predicted.mean()
    )
    assert sum(report["confusion"].values()) == len(test)
    assert report["auc_roc"] == pytest.approx(
        trained[0].auc_roc
    ), "training twice gives the same model"


def test_group_split_holds_out_entire_towns(spark, sample, output):
    df = load_labelled_practitioners(sample).merge(
        saturation.saturation_unseen_towns(spark, sample, output).toPandas()
    )
    towns = df.groupby("ville").agg(
        stratum=("saturated", "max"), split=("split", "first")
    )
    assert set(df.groupby("ville").split.nunique()) == {1}
    for _, stratum in towns.groupby("stratum"):
        assert (stratum.split == "test").sum() == round(len(stratum) / 5)
    train = df[df.split == "train"]
    test = df[df.split == "test"]
    assert auc(train.saturated, train.score) > specialty_baseline_auc(train)
    assert read_report(output, "evaluation.json")["auc_roc"] == pytest.approx(
        auc(test.saturated, test.score)
    )


def test_saved_model_scores_zones_and_requests_consistently(spark, data, trained):
    df = load_labelled_practitioners(data)
    scored = saturation.zone_saturation_map(spark, data, model_folder=trained[1])
    expected = (
        df.groupby([*DISTRICT_ZONE, "saturated"]).size().reset_index(name="n_rows")
    )
    assert_same_rows(
        scored.drop("saturation_score", "verdict"), expected.to_dict("records")
    )
    scores = {tuple(row[:3]): row.saturation_score for row in scored.collect()}

    sizes = Counter(
        zone[:depth]
        for zone in df[list(DISTRICT_ZONE)].itertuples(False, None)
        for depth in (1, 2, 3)
    )
    responses_df = saturation.score_zone_requests(spark, data, model_folder=trained[1])
    responses = {row.request_id: row for row in responses_df.collect()}
    requests = [
        request
        for request in load(data, "user_requests")
        if request["endpoint"] == "zone"
    ]
    assert len(responses) == len(requests)
    for request in requests:
        zone, response = (
            request["ville"],
            request["specialite"],
            request["quartier"],
        ), responses[request["request_id"]]
        prefix = next((zone[:depth] for depth in (3, 2, 1) if sizes[zone[:depth]]), ())
        assert (response.grain, response.n_rows) == (
            ("none", "town", "specialty", "district")[len(prefix)],
            sizes[prefix],
        )
        assert response.saturation_score == scores.setdefault(
            prefix, response.saturation_score if prefix else None
        )
        if prefix and response.saturation_score != 0.5:
            assert response.verdict == (
                "Saturé" if response.saturation_score > 0.5 else "Opportunité"
            )


def test_saturated_zones_score_higher_with_model_trained_on_demand(spark, awkward):
    zones = saturation.zone_saturation_map(spark, awkward).toPandas()
    means = zones.groupby("saturated").saturation_score.mean()
    assert means[1] > means[0]


def test_scoring_reuses_model_in_output_folder_without_modifying_it(
    spark, awkward, output
):
    saturation.train_saturation_model(
        spark, awkward, output, forest=ForestSettings(trees=7, pooled=False)
    )
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(output, "model").rglob("*")
    }
    for job in SCORING_JOBS:
        assert job(spark, awkward, output).count() > 0
    assert {
        path: path.stat().st_mtime_ns for path in Path(output, "model").rglob("*")
    } == mtimes
    assert saturation.load_model(spark, f"{output}/model")[0].forest.getNumTrees == 7


def test_pool_examples_preserves_rows_when_pooling_is_disabled(spark):
    df = spark.range(100).selectExpr("id AS row_id", "id / 1e6 AS x", "1 AS saturated")
    assert model.pool_examples(df, ["x"], ForestSettings(shards=1)).select(
        "x", "count"
    ).collect() == [(0.0, 100)]
    assert_same_rows(
        model.pool_examples(df, ["x"], ForestSettings(pooled=False)).select("x"),
        df.select("x"),
    )


def test_new_listings_use_training_feature_encoding(spark, sample, trained):
    directory = load_labelled_practitioners(sample)
    scored = (
        saturation.score_new_listings(spark, sample, model_folder=trained[1])
        .toPandas()
        .sort_values("row_id")
    )
    listings = sorted(load(sample, "listings_a"), key=lambda row: row["row_id"])
    cleaned = pd.DataFrame(naive_text.cleaned(listings, sample))
    assert scored.row_id.tolist() == cleaned.row_id.tolist()
    for column, code_column in (
        ("specialite_clean", "spec_code"),
        ("quartier_clean", "district_code"),
    ):
        codes = {
            value: index for index, value in enumerate(sorted(set(directory[column])))
        }
        assert scored[code_column].tolist() == [
            codes.get(value, -1) for value in cleaned[column]
        ]
    train_lat = directory.latitude.fillna(0)
    assert np.allclose(
        scored.latitude_scaled,
        (cleaned.latitude.fillna(0) - train_lat.mean()) / train_lat.std(ddof=0),
    )

    is_unseen = (scored.spec_code == -1) | (scored.district_code == -1)
    assert is_unseen.any() and (scored.saturation_score.isna() == is_unseen).all()
    assert (scored.verdict.isna() == is_unseen).all()
    saturated = directory[directory.saturated == 1]
    in_saturated_zones = scored.merge(
        saturated[["ville", "specialite_clean"]].drop_duplicates()
    )
    never_saturated = scored[~scored.specialite_clean.isin(saturated.specialite_clean)]
    assert (
        in_saturated_zones.saturation_score.mean()
        > never_saturated.saturation_score.mean()
    )


def test_new_categories_and_coordinates_do_not_change_other_zone_scores(
    spark, sample, trained, tmp_path
):
    rows = load(sample, "practitioners")
    new_row = {
        **rows[0],
        "row_id": -1,
        "specialite_clean": "Aa",
        "quartier_clean": "0",
        "latitude": 5000.0,
    }
    extended = write_tables(tmp_path, practitioners=[new_row, *rows])
    before, after = (
        saturation.zone_saturation_map(spark, data, model_folder=trained[1])
        for data in (sample, extended)
    )
    assert [row.specialite_clean for row in after.exceptAll(before).collect()] == ["Aa"]


@pytest.mark.parametrize("job", SCORING_JOBS)
@pytest.mark.parametrize("place", ["model_folder", "output"])
def test_scoring_raises_when_saved_model_is_missing(
    spark, awkward, tmp_path, job, place
):
    with pytest.raises(MissingInputError, match="no saved model"):
        job(spark, awkward, **{place: str(tmp_path)})


def test_training_handles_single_class_and_missing_coordinates(
    spark, awkward, tmp_path
):
    df = pd.DataFrame(load(awkward, "practitioners")).assign(
        ville="Belport", specialite_clean="Orl"
    )
    df.drop(columns=["latitude", "longitude"]).to_parquet(
        tmp_path / "practitioners.parquet"
    )
    metrics = saturation.train_saturation_model(spark, str(tmp_path)).first()
    assert (metrics.features_used, metrics.auc_roc, metrics.accuracy) == (
        ["spec_code", "district_code"],
        None,
        1.0,
    )
