"""Fit, score and evaluate the random forest that classifies zones as saturated or unsaturated."""

from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.operators.features import GRAINS, zone_means
from careatlas.operators.joins import skew_aware_join
from careatlas.operators.labels import SEED
from careatlas.sources.workspace import materialize, materialize_with_metrics

FEATURES = ("spec_code", "district_code", "latitude_scaled", "longitude_scaled")
LABELS = (0, 1)
THRESHOLD = 0.5

# Every task sends a histogram for every node, so a task is only worth its overhead with several examples per leaf.
EXAMPLES_PER_LEAF_AND_TASK = 8

# Within this distance of a candidate split threshold, rounding errors may decide which side a feature value falls on.
_SPLIT_TOLERANCE = 1e-9


def _assemble_features(rows: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(rows)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. If ``pooled`` is set, ``decimals`` and ``shards`` configure ``pool_examples``.

    Each tree is capped at roughly ``max_leaves`` regardless of depth, so the model doesn't grow with the directory.
    """

    trees: int = 100
    max_depth: int = 8
    max_leaves: int = 1024
    max_bins: int = 64
    seed: int = SEED
    pooled: bool = True
    decimals: int = 2
    shards: int = 8


@dataclass(frozen=True)
class SaturationModel:
    forest: RandomForestClassificationModel
    features: list[str]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, the probability of saturation, and the ``predicted`` label."""
        vectors = _assemble_features(rows.fillna(0, self.features), self.features)
        # Disable the other two output columns so the trees are traversed only once per row.
        probability_only_params = {
            self.forest.predictionCol: "",
            self.forest.rawPredictionCol: "",
        }
        score = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
        scored = self.forest.transform(vectors, probability_only_params).select(
            *rows.columns, score.alias("score")
        )
        return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def importances(self) -> dict[str, float]:
        return dict(
            zip(self.features, self.forest.featureImportances.toArray().tolist())
        )


def _with_counts(examples: DataFrame, settings: ForestSettings) -> DataFrame:
    """Add ``shard`` and ``count`` columns unless already present, as in the output of ``aggregate_examples``."""
    if {"shard", "count"} <= set(examples.columns):
        return examples
    shard = (
        F.pmod(F.xxhash64("row_id"), F.lit(settings.shards))
        if settings.pooled
        else F.col("row_id")
    )
    return examples.withColumns({"shard": shard, "count": F.lit(1)})


def aggregate_examples(
    examples: DataFrame, settings: ForestSettings, *extra_cols: str
) -> DataFrame:
    """Collapse rows that a forest fitted on pooled examples cannot distinguish into one example with a ``count``.

    Split thresholds lie midway between two rounded values, so they are multiples of half the rounding step. Rows
    between the same two multiples fall in the same pool and reach the same leaves, so fitting and evaluation give
    exactly the same results as on the original rows. Rows that differ in label, ``shard`` or ``extra_cols`` stay separate.
    """
    half_step = 10.0**-settings.decimals / 2

    def quantize_feature(name: str, data_type: str) -> Column:
        if not settings.pooled or data_type != "double":
            return F.col(name)
        bin_center = (F.rint(F.col(name) / half_step - 0.5) + 0.5) * half_step
        is_inside_bin = (
            F.abs(F.col(name) - bin_center) < half_step / 2 - _SPLIT_TOLERANCE
        )
        return F.when(is_inside_bin, bin_center).otherwise(F.col(name)).alias(name)

    features = (
        quantize_feature(name, data_type)
        for name, data_type in examples.dtypes
        if name in FEATURES
    )
    rows = _with_counts(examples, settings).select(
        *features, *extra_cols, "saturated", "shard", "count"
    )
    return (
        rows.groupBy(*rows.columns[:-1]).agg(F.sum("count").alias("count"))
        if settings.pooled
        else rows
    )


def pool_examples(
    training: DataFrame, features: list[str], settings: ForestSettings
) -> DataFrame:
    """Pool rows with the same label and rounded features into examples weighted by ``count``.

    The forest bins its features anyway, and pooling bounds the training set size as the directory grows while every
    row still contributes. Each pool is split into shards so that bagging subsamples it rather than dropping it.
    With pooling disabled, each row remains a separate, unrounded example.
    """
    complete_rows = _with_counts(training.dropna(subset=features), settings)
    if not settings.pooled:
        return complete_rows.select(*features, "saturated", "shard", "count")
    rounded_features = (
        F.round(name, settings.decimals).alias(name) for name in features
    )
    return complete_rows.groupBy(*rounded_features, "saturated", "shard").agg(
        F.sum("count").alias("count")
    )


def fit(
    training: DataFrame, settings: ForestSettings = ForestSettings()
) -> SaturationModel:
    """Fit a random forest with balanced class weights on the ``FEATURES`` present in ``training``."""
    features = [name for name in FEATURES if name in training.columns]
    label_count_aggs = (
        F.sum(F.when(F.col("saturated") == label, F.col("count"))) for label in LABELS
    )
    pooled = pool_examples(training, features, settings)
    pools, n_pools, *label_counts = materialize_with_metrics(
        pooled, F.count("*"), *label_count_aggs
    )
    class_sizes = {
        label: size for label, size in zip(LABELS, label_counts) if size is not None
    }
    if not class_sizes:
        raise ValueError("There are no training rows to fit the saturation model on")
    class_weights = F.lit(
        [
            sum(class_sizes.values()) / (len(class_sizes) * class_sizes.get(label, 1))
            for label in LABELS
        ]
    )
    max_leaves = min(2**settings.max_depth, settings.max_leaves)
    is_deep = max_leaves < 2**settings.max_depth
    max_tasks = n_pools // (EXAMPLES_PER_LEAF_AND_TASK * max_leaves) + 1
    # Bagging samples by partition and row position, so make both deterministic: a retried task must see the same rows.
    examples = (
        pools.repartition(
            min(max_tasks, training.sparkSession.sparkContext.defaultParallelism),
            *pools.columns,
        )
        .sortWithinPartitions(*pools.columns)
        .withColumn("weight", F.col("count") * class_weights[F.col("saturated")])
    )
    classifier = RandomForestClassifier(
        labelCol="saturated",
        weightCol="weight",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minWeightFractionPerNode=1 / max_leaves if is_deep else 0.0,
        maxBins=settings.max_bins,
        seed=settings.seed,
        # Without this cache, every level sends all trees to each task and re-traverses them from the root per example.
        cacheNodeIds=is_deep,
    )
    # Persist because the classifier runs several queries on its input, each of which would re-read and reshuffle it.
    examples.persist(StorageLevel.DISK_ONLY)
    try:
        return SaturationModel(
            classifier.fit(_assemble_features(examples, features)), features
        )
    finally:
        examples.unpersist()


def evaluate(scored: DataFrame) -> dict[str, Any]:
    """Compute accuracy, AUC, macro F1, the confusion matrix, and per-label precision, recall and F1.

    Rows are weighted by ``count`` if that column is present.
    """
    weight = F.col("count") if "count" in scored.columns else F.lit(1)
    score_counts = materialize(
        scored.groupBy("saturated", "predicted", "score").agg(
            F.sum(weight).alias("count")
        )
    )
    observed_counts = {
        (row[0], row[1]): row[2]
        for row in score_counts.groupBy("saturated", "predicted").sum("count").collect()
    }
    confusion = {
        (actual, predicted): observed_counts.get((actual, predicted), 0)
        for actual in LABELS
        for predicted in LABELS
    }
    n_rows = sum(confusion.values())

    def compute_label_metrics(label: int) -> dict[str, float]:
        true_positives = confusion[label, label]
        n_actual = sum(confusion[label, predicted] for predicted in LABELS)
        n_predicted = sum(confusion[actual, label] for actual in LABELS)
        return {
            "precision": true_positives / max(n_predicted, 1),
            "recall": true_positives / max(n_actual, 1),
            "f1": 2 * true_positives / max(n_actual + n_predicted, 1),
            "support": n_actual,
        }

    label_metrics = {str(label): compute_label_metrics(label) for label in LABELS}
    auc_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="saturated", weightCol="count", numBins=0
    )
    return {
        "accuracy": (
            sum(confusion[label, label] for label in LABELS) / n_rows
            if n_rows
            else None
        ),
        "auc_roc": (
            auc_evaluator.evaluate(score_counts)
            if all(metrics["support"] for metrics in label_metrics.values())
            else None
        ),
        "f1_macro": (
            sum(metrics["f1"] for metrics in label_metrics.values()) / len(LABELS)
            if n_rows
            else None
        ),
        "confusion": {
            f"actual_{actual}_predicted_{predicted}": count
            for (actual, predicted), count in confusion.items()
        },
        "labels": label_metrics,
    }


def _build_prediction_columns() -> dict[str, Column]:
    verdict = F.when(F.col("predicted") == 1, "Saturé").otherwise("Opportunité")
    return {"saturation_score": F.bround("score", 3), "verdict": verdict}


def score_rows(model: SaturationModel, feature_rows: DataFrame) -> DataFrame:
    """Add each row's ``saturation_score`` and ``verdict``. Both are null if a category is unknown to the model."""
    has_known_categories = F.least("spec_code", "district_code") >= 0
    prediction_cols = (
        F.when(has_known_categories, value).alias(name)
        for name, value in _build_prediction_columns().items()
    )
    return model.score(feature_rows).select(*feature_rows.columns, *prediction_cols)


def score_zones(model: SaturationModel, feature_rows: DataFrame) -> DataFrame:
    """Compute ``saturation_score`` and ``verdict`` from the mean features of every zone at each grain."""
    means = zone_means(feature_rows, model.features)
    return (
        model.score(means)
        .withColumns(_build_prediction_columns())
        .drop(*model.features, "score", "predicted")
    )


def answer_zone_requests(requests: DataFrame, scored_zones: DataFrame) -> DataFrame:
    """Look up the finest-grained scored zone that matches each request. ``grain`` is 'none' if there is no match."""
    lookups = requests.select(
        "request_id",
        "ville",
        F.col("specialite").alias("specialite_clean"),
        F.col("quartier").alias("quartier_clean"),
    )
    prediction = F.struct("grain", "n_rows", "saturation_score", "verdict")
    for grain, keys in reversed(GRAINS.items()):
        zones = scored_zones.filter(F.col("grain") == grain).select(
            *keys, prediction.alias(grain)
        )
        lookups = skew_aware_join(lookups, zones, keys, spread_by="request_id")
    responses = lookups.withColumn("answer", F.coalesce(*GRAINS)).select(
        "request_id", "answer.*"
    )
    return responses.fillna({"grain": "none", "n_rows": 0})
