"""Jobs that label saturated zones and train, tune and apply the saturation model."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators import labels, model, tuning
from careatlas.operators.features import (
    Encoding,
    fit_encoding,
    modeling_table,
    zone_means,
)
from careatlas.operators.joins import skew_aware_join
from careatlas.operators.labels import RowSplit
from careatlas.operators.model import FEATURES, ForestSettings, SaturationModel
from careatlas.plans.cleaning import clean, load_encoding, save_encoding
from careatlas.session import run_concurrently
from careatlas.sources.files import Files
from careatlas.sources.sinks import write_report, write_table
from careatlas.sources.sizing import spread
from careatlas.sources.stored import CommitLog
from careatlas.sources.tables import (
    CatalogLike,
    MissingInputError,
    literal_row,
    read_requests,
    read_table,
)
from careatlas.sources.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from careatlas.vocabulary import DISTRICT_ZONE, ZONE

__all__ = [
    "saturation_labels",
    "stratified_split",
    "zone_mean_features",
    "train_saturation_model",
    "tune_saturation_model",
    "saturation_row_scores",
    "saturation_unseen_towns",
    "zone_saturation_map",
    "score_zone_requests",
    "score_new_listings",
]

_SUMMARY = """n_rows bigint, n_train bigint, n_test bigint, saturated_rate double, accuracy double, auc_roc double,
    f1_macro double, features_used array<string>, feature_importance array<double>"""
_FOLD_FIGURES = """max_depth int, fold int, n_train bigint, n_test bigint, n_saturated bigint, true_pos bigint,
    false_pos bigint, accuracy double, f1_macro double, auc_roc double, train_auc double"""

# Maximum tree depth supported by Spark ML.
DEEPEST = 30


def _filter_split(examples: DataFrame, split: str) -> DataFrame:
    return examples.filter(F.col("split") == split)


def _build_encoding_and_labels(practitioners: DataFrame) -> tuple[Encoding, DataFrame]:
    encoding, zone_labels = run_concurrently(
        practitioners.sparkSession,
        lambda: fit_encoding(practitioners),
        lambda: materialize(labels.compute_zone_labels(practitioners)),
    )
    return encoding, zone_labels


def _split_by_rows(
    practitioners: DataFrame,
    encoding: Encoding,
    zone_labels: DataFrame,
    modeling: DataFrame | None = None,
) -> tuple[DataFrame, RowSplit]:
    """Build labelled examples and assign each to the stratified train or test split.

    The examples are materialized so that the source table is scanned only once.
    """
    encoded = (
        modeling_table(spread(practitioners), encoding)
        if modeling is None
        else spread(modeling)
    )
    labelled = labels.with_labels(encoded, zone_labels)
    examples = materialize(
        labelled.select(
            "row_id",
            "saturated",
            *(name for name in FEATURES if name in labelled.columns),
        )
    )
    split = labels.build_stratified_split(examples)
    return examples.withColumn("split", split.column), split


def train(
    practitioners: DataFrame,
    encoding: Encoding,
    zone_labels: DataFrame,
    model_folder: str,
    forest: ForestSettings = ForestSettings(),
    modeling: DataFrame | None = None,
) -> dict[str, Any]:
    """Fit the model on the training set, evaluate it on the test set and return the metrics.

    The forest, encoding and report atomically replace the model in ``model_folder``. To avoid re-encoding the rows,
    pass a stored ``modeling`` table built from the same practitioners with the same encoding.
    """
    spark = practitioners.sparkSession
    examples, split = _split_by_rows(practitioners, encoding, zone_labels, modeling)
    fitted_model = model.fit(_filter_split(examples, "train"), forest)
    importances = fitted_model.importances()

    with CommitLog(spark, model_folder).new() as commit_folder:
        test_metrics, *_ = run_concurrently(
            spark,
            lambda: model.evaluate(fitted_model.score(_filter_split(examples, "test"))),
            lambda: fitted_model.forest.save(f"{commit_folder}/forest"),
            lambda: save_encoding(encoding, commit_folder),
        )
        metrics = {
            "n_rows": split.n_rows,
            "n_train": split.n_rows - split.n_test,
            "n_test": split.n_test,
            "saturated_rate": split.n_saturated / split.n_rows,
            **{
                name: test_metrics[name] for name in ("accuracy", "auc_roc", "f1_macro")
            },
        }
        report = {
            **{
                name: None if value is None else round(value, 4)
                for name, value in metrics.items()
            },
            "features_used": fitted_model.features,
            "feature_importance": dict(Counter(importances).most_common()),
        }
        Files(spark, commit_folder).write_json(f"{commit_folder}/report.json", report)
    write_report(spark, f"{model_folder}/report.json", report)
    return {
        **metrics,
        "features_used": fitted_model.features,
        "feature_importance": list(importances.values()),
    }


def load_model(
    spark: SparkSession, model_folder: str
) -> tuple[SaturationModel, Encoding]:
    """Load the latest committed model and its encoding, reading the feature list from its report."""
    commits = CommitLog(spark, model_folder).commits
    if not commits:
        raise MissingInputError(
            f"There is no saved model in {model_folder}: run train_saturation_model first"
        )
    commit_folder = commits[-1].folder
    forest = (
        RandomForestClassificationModel.read()
        .session(spark)
        .load(f"{commit_folder}/forest")
    )
    report = Files(spark, commit_folder).read_json(f"{commit_folder}/report.json")
    return SaturationModel(forest, report["features_used"]), load_encoding(
        spark, commit_folder
    )


def _resolve_model_folder(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None,
    model_folder: str | None,
    forest: ForestSettings,
) -> str:
    """Return ``model_folder``, defaulting to ``<output>/model``. If neither is set, train a model in a new folder."""
    if model_folder:
        return model_folder
    default_folder = f"{resolve_output_folder(spark, output)}/model"
    if not output:
        practitioners = read_table(spark, data, "practitioners")
        train(
            practitioners,
            *_build_encoding_and_labels(practitioners),
            default_folder,
            forest,
        )
    return default_folder


def _score_zones_with_saved_model(
    practitioners: DataFrame, model_folder: str
) -> DataFrame:
    saved_model, encoding = load_model(practitioners.sparkSession, model_folder)
    return model.score_zones(saved_model, modeling_table(practitioners, encoding))


def saturation_labels(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Label each practitioner by whether their zone's count reaches the 75th percentile over all practitioner rows."""
    practitioners = read_table(spark, data, "practitioners")
    labelled = labels.with_labels(
        practitioners, labels.compute_zone_labels(practitioners)
    )
    return labelled.select("row_id", "zone_count", "cutoff", "saturated")


def stratified_split(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the practitioners, stratified by label."""
    practitioners = read_table(spark, data, "practitioners")
    labelled = labels.with_labels(
        practitioners, materialize(labels.compute_zone_labels(practitioners))
    )
    return labelled.select(
        "row_id",
        "saturated",
        labels.build_stratified_split(labelled).column.alias("split"),
    )


def zone_mean_features(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return the mean features per district zone, zone and town, which are the model inputs for zone requests."""
    practitioners = read_table(spark, data, "practitioners")
    means = zone_means(
        modeling_table(practitioners, fit_encoding(practitioners)), FEATURES
    )
    return means.withColumnsRenamed({name: f"mean_{name}" for name in FEATURES})


def train_saturation_model(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train the saturation model on the available features and return its test metrics.

    Overwrites the model in ``model`` and its report, ``model/report.json``.
    """
    practitioners = read_table(spark, data, "practitioners", as_stored=True)
    metrics = train(
        practitioners,
        *_build_encoding_and_labels(practitioners),
        f"{resolve_output_folder(spark, output)}/model",
        forest,
    )
    return literal_row(spark, _SUMMARY, metrics)


def tune_saturation_model(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    depths: Sequence[int] = (8, 12, DEEPEST),
    folds: int = 3,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Tune the maximum tree depth with cross-validation grouped by town and return the metrics per depth and fold.

    To avoid target leakage, category ordering and class weights use only the training folds' labels. The depth with
    the best mean AUC is flagged as ``chosen`` and refitted on all rows. Overwrites ``model`` and writes the metrics to
    ``cross_validation.json``. With fewer towns than folds, no metrics are produced and the smallest depth is chosen.
    """
    depths = sorted(set(depths))
    if folds < 2 or not depths or depths[0] < 0 or depths[-1] > DEEPEST:
        raise ValueError(
            f"Tuning needs at least two folds, and some depths from 0 to {DEEPEST}"
        )
    output_folder = resolve_output_folder(spark, output)
    practitioners = read_table(spark, data, "practitioners")
    encoding, zone_labels = _build_encoding_and_labels(practitioners)
    district_counts = materialize(tuning.count_by_district(practitioners))
    town_folds, n_towns = materialize_with_metrics(
        tuning.assign_town_folds(district_counts, folds), F.count("*")
    )
    zones = materialize(zone_labels.join(town_folds, "ville"))
    district_counts = labels.with_labels(district_counts, zones)

    def validate_fold(fold: int) -> list[dict[str, Any]]:
        train_encoding = tuning.reorder_encoding_by_target(
            encoding, district_counts.filter(F.col("fold") != fold)
        )
        examples = tuning.build_labelled_examples(
            spread(practitioners), train_encoding, zones, forest
        )
        return [
            tuning.evaluate_fold(examples, fold, replace(forest, max_depth=depth))
            for depth in depths
        ]

    fold_results = (
        run_concurrently(
            spark, *(partial(validate_fold, fold) for fold in range(folds))
        )
        if n_towns >= folds
        else []
    )
    cv_metrics = [row for rows in fold_results for row in rows]
    best_depth = tuning.select_best_depth(depths, cv_metrics)
    if n_towns:
        final_encoding = tuning.reorder_encoding_by_target(encoding, district_counts)
        examples = tuning.build_labelled_examples(
            practitioners, final_encoding, zones, forest
        )
        fitted_model = model.fit(examples, replace(forest, max_depth=best_depth))
        _save_tuned_model(fitted_model, final_encoding, f"{output_folder}/model")
    write_report(
        spark,
        f"{output_folder}/cross_validation.json",
        {"chosen_depth": best_depth, "folds": cv_metrics},
    )
    return spark.createDataFrame(cv_metrics, _FOLD_FIGURES).withColumn(
        "chosen", F.col("max_depth") == best_depth
    )


def _save_tuned_model(
    fitted_model: SaturationModel, encoding: Encoding, model_folder: str
) -> None:
    spark = encoding.codes.sparkSession
    report = {
        "max_depth": fitted_model.forest.getMaxDepth(),
        "features_used": fitted_model.features,
        "feature_importance": dict(Counter(fitted_model.importances()).most_common()),
    }
    with CommitLog(spark, model_folder).new() as commit_folder:
        run_concurrently(
            spark,
            lambda: fitted_model.forest.save(f"{commit_folder}/forest"),
            lambda: save_encoding(encoding, commit_folder),
        )
        Files(spark, commit_folder).write_json(f"{commit_folder}/report.json", report)
    write_report(spark, f"{model_folder}/report.json", report)


def _fit_and_score_examples(
    examples: DataFrame, folder: str, forest: ForestSettings, *extra_columns: str
) -> DataFrame:
    """Fit on the training set, score all rows, and write the scores and test metrics."""
    fitted_model = model.fit(_filter_split(examples, "train"), forest)
    columns = ("row_id", *extra_columns, "saturated", "split", "score", "predicted")
    scored = write_table(
        fitted_model.score(examples).select(*columns), f"{folder}/row_scores.parquet"
    )
    write_report(
        examples.sparkSession,
        f"{folder}/evaluation.json",
        model.evaluate(_filter_split(scored, "test")),
    )
    return scored


def saturation_row_scores(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a new model and score every practitioner for row-level error analysis.

    Overwrites ``row_scores.parquet`` and ``evaluation.json``. The latter contains the test set's confusion matrix and
    per-class precision, recall and F1.
    """
    practitioners = read_table(spark, data, "practitioners")
    examples, _ = _split_by_rows(
        practitioners, *_build_encoding_and_labels(practitioners)
    )
    return _fit_and_score_examples(
        examples, resolve_output_folder(spark, output), forest
    )


def saturation_unseen_towns(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score every practitioner with a model trained with 20% of the towns held out.

    Splitting by town avoids the leakage of a row-level split, which puts each zone in both sets and inflates the
    metrics. Overwrites ``row_scores.parquet`` and ``evaluation.json``, which is computed on the held-out towns.
    """
    practitioners = read_table(spark, data, "practitioners")
    encoding, zone_labels = _build_encoding_and_labels(practitioners)
    split_zones = materialize(labels.with_town_split(zone_labels))
    examples = labels.with_labels(
        modeling_table(spread(practitioners), encoding), split_zones
    )
    return _fit_and_score_examples(
        examples, resolve_output_folder(spark, output), forest, "ville"
    ).drop("predicted")


def zone_saturation_map(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    model_folder: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score every existing (town, specialty, district) with the saved model. Overwrites ``zone_scores.parquet``.

    The model is loaded from ``model_folder``, defaulting to ``<output>/model``; it must exist and is never modified.
    If neither argument is set, a model is first trained in a new folder using the ``forest`` settings.
    """
    practitioners = read_table(spark, data, "practitioners")
    scored = _score_zones_with_saved_model(
        practitioners, _resolve_model_folder(spark, data, output, model_folder, forest)
    )
    district_scores = scored.filter(F.col("grain") == "district")
    labelled_scores = skew_aware_join(
        district_scores,
        labels.compute_zone_labels(practitioners),
        ZONE,
        spread_by="quartier_clean",
    )
    columns = (*DISTRICT_ZONE, "n_rows", "saturated", "saturation_score", "verdict")
    return write_table(
        labelled_scores.select(*columns),
        f"{resolve_output_folder(spark, output)}/zone_scores.parquet",
    )


def score_zone_requests(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    model_folder: str | None = None,
    forest: ForestSettings = ForestSettings(),
    town: str | None = None,
    specialty: str | None = None,
    district: str | None = None,
) -> DataFrame:
    """Score each zone request, or the single request given by the arguments, with the saved model.

    A district with no practitioners in the specialty falls back to its zone's score, then to its town's. The model is
    resolved as in ``zone_saturation_map``. Overwrites ``zone_answers.parquet``.
    """
    practitioners = read_table(spark, data, "practitioners")
    requests = read_requests(
        spark, data, "zone", ville=town, specialite=specialty, quartier=district
    )
    scored = materialize(
        _score_zones_with_saved_model(
            practitioners,
            _resolve_model_folder(spark, data, output, model_folder, forest),
        )
    )
    responses = model.answer_zone_requests(requests, scored)
    return write_table(
        responses, f"{resolve_output_folder(spark, output)}/zone_answers.parquet"
    )


def score_new_listings(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    model_folder: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Clean ``listings_a`` and score its rows with the saved encoding, scaling and model, without refitting.

    Unseen specialties and districts are encoded as -1 and their rows get no score. The model is resolved as in
    ``zone_saturation_map``. Overwrites ``listing_scores.parquet``.
    """
    saved_model, encoding = load_model(
        spark, _resolve_model_folder(spark, data, output, model_folder, forest)
    )
    cleaned = materialize(clean(read_table(spark, data, "listings_a"), data))
    scored = model.score_rows(saved_model, modeling_table(cleaned, encoding))
    columns = (
        "row_id",
        *DISTRICT_ZONE,
        *saved_model.features,
        "saturation_score",
        "verdict",
    )
    return write_table(
        scored.select(*columns),
        f"{resolve_output_folder(spark, output)}/listing_scores.parquet",
    )
