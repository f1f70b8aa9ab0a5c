"""Group k-fold cross-validation of the saturation random forest, grouped by town.

All rows in a zone share its label, so a deep forest can overfit by memorising zones. Only held-out towns show
whether depth helps. To avoid label leakage, nothing fitted for a fold may use that fold's labels.
"""

from collections.abc import Mapping, Sequence
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.operators import model
from careatlas.operators.features import Encoding, modeling_table
from careatlas.operators.labels import with_labels
from careatlas.operators.model import FEATURES, ForestSettings
from careatlas.operators.ordering import rank, with_positions
from careatlas.sources.workspace import materialize
from careatlas.vocabulary import DISTRICT_ZONE

# The forest's categorical features, and the smoothing weight (in towns) of the global rate in each category's rate.
TARGET_ENCODED_COLUMNS = ("specialite_clean", "quartier_clean")
PRIOR_TOWNS = 2


def count_by_district(directory: DataFrame) -> DataFrame:
    """Count rows per town, specialty and district, so folds and category orderings can be derived without a rescan."""
    return directory.groupBy(*DISTRICT_ZONE).agg(F.count("*").alias("n_rows"))


def assign_town_folds(district_counts: DataFrame, num_folds: int) -> DataFrame:
    """Assign towns to folds round-robin, largest first, so that the folds are roughly balanced."""
    town_counts = district_counts.groupBy("ville").agg(F.sum("n_rows").alias("n_rows"))
    return town_counts.select(
        "ville", ((rank(F.desc("n_rows"), "ville") - 1) % num_folds).alias("fold")
    )


def reorder_encoding_by_target(
    encoding: Encoding, labelled_counts: DataFrame
) -> Encoding:
    """Reassign specialty and district codes in order of their ``saturated`` rate in ``labelled_counts``.

    A tree can then separate the frequently saturated categories from the rest in one split, whereas alphabetical codes
    need one split per category. Towns are weighted equally, and categories with few towns are smoothed towards the
    global rate, which is also the fallback for unseen categories.
    """
    saturated_share = (
        F.sum(F.col("saturated") * F.col("n_rows")) / F.sum("n_rows")
    ).alias("share")
    global_rate = labelled_counts.agg(saturated_share).first().share or 0.0
    smoothed_rates = (
        labelled_counts.unpivot(
            ["ville", "saturated", "n_rows"],
            list(TARGET_ENCODED_COLUMNS),
            "axis",
            "value",
        )
        .groupBy("axis", "value", "ville")
        .agg(saturated_share)
        .groupBy("axis", "value")
        .agg(
            (
                (F.sum("share") + PRIOR_TOWNS * global_rate)
                / (F.count("*") + PRIOR_TOWNS)
            ).alias("rate")
        )
    )
    # Floating-point sums vary slightly with row order, so round them to keep tie-breaking deterministic.
    rate = F.round(F.coalesce("rate", F.lit(global_rate)), 9)
    category_rates = (
        encoding.codes.drop("code")
        .join(smoothed_rates, ["axis", "value"], "left")
        .withColumn("rate", rate)
    )
    codes = with_positions(category_rates, ["rate", "value"], ["axis"], "code").drop(
        "rate"
    )
    return Encoding(materialize(codes), encoding.scales)


def build_labelled_examples(
    directory: DataFrame, encoding: Encoding, zones: DataFrame, forest: ForestSettings
) -> DataFrame:
    """Materialize features with their zone's label and fold, aggregating rows that the ``forest`` cannot distinguish."""
    labelled = with_labels(modeling_table(directory, encoding), zones)
    return materialize(model.aggregate_examples(labelled, forest, "fold"))


def evaluate_fold(
    examples: DataFrame, fold: int, forest: ForestSettings
) -> dict[str, Any]:
    """Hold out ``fold`` from the output of ``build_labelled_examples``, fit a forest and return train and test metrics."""
    is_held_out = F.col("fold") == fold
    distinct_examples = examples.groupBy(*FEATURES, "fold", "saturated").agg(
        F.sum("count").alias("count")
    )
    scored = materialize(
        model.fit(examples.filter(~is_held_out), forest)
        .score(distinct_examples)
        .drop(*FEATURES)
    )
    train_metrics = model.evaluate(scored.filter(~is_held_out))
    test_metrics = model.evaluate(scored.filter(is_held_out))
    return {
        "max_depth": forest.max_depth,
        "fold": fold,
        "n_train": sum(train_metrics["confusion"].values()),
        "n_test": sum(test_metrics["confusion"].values()),
        "n_saturated": test_metrics["labels"]["1"]["support"],
        "true_pos": test_metrics["confusion"]["actual_1_predicted_1"],
        "false_pos": test_metrics["confusion"]["actual_0_predicted_1"],
        **{name: test_metrics[name] for name in ("accuracy", "f1_macro", "auc_roc")},
        "train_auc": train_metrics["auc_roc"],
    }


def select_best_depth(
    depths: Sequence[int], fold_metrics: Sequence[Mapping[str, Any]]
) -> int:
    """Return the depth with the highest mean AUC, skipping folds without one; the smallest on a tie or if none has one."""

    def mean_auc(depth: int) -> float:
        auc_scores = [
            row["auc_roc"]
            for row in fold_metrics
            if row["max_depth"] == depth and row["auc_roc"] is not None
        ]
        return fmean(auc_scores or [0])

    return max(sorted(depths), key=mean_auc)
