"""Target labels and train/test splits for the saturation model."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.functions.activities import has_activity
from careatlas.operators.joins import skew_aware_join
from careatlas.operators.ordering import rank
from careatlas.sources.workspace import materialize
from careatlas.vocabulary import ZONE

SATURATION_PERCENTILE = 0.75
TEST_FRACTION = 0.2
SEED = 42

# Rows are hashed into this many buckets, and whole buckets are assigned to the test set.
_NUM_HASH_BUCKETS = 1 << 16


def compute_zone_sizes(directory: DataFrame) -> DataFrame:
    """Compute each zone's ``n_rows`` and ``zone_count`` (distinct practitioners with an activity, at least 1)."""
    doctor_count = F.count_distinct(
        F.when(has_activity("specialite"), F.col("doctor_id"))
    )
    return directory.groupBy(*ZONE).agg(
        F.count("*").alias("n_rows"),
        F.greatest(doctor_count, F.lit(1)).alias("zone_count"),
    )


def compute_zone_labels(directory: DataFrame) -> DataFrame:
    """Label a zone ``saturated`` if its count reaches ``cutoff``, a percentile of the zone counts over all rows.

    Weighting each zone by its row count gives the exact percentile from the bounded zone table.
    """
    sizes = materialize(compute_zone_sizes(directory))
    cutoff = sizes.agg(
        F.percentile("zone_count", SATURATION_PERCENTILE, F.col("n_rows"))
    ).scalar()
    zones = sizes.withColumn("cutoff", cutoff).drop("n_rows")
    return zones.withColumn(
        "saturated", (F.col("zone_count") >= F.col("cutoff")).cast("int")
    )


def with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the zone's count, cutoff and label to each row."""
    return skew_aware_join(rows, labels, ZONE, spread_by="row_id")


def _to_split_name(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


@dataclass(frozen=True)
class RowSplit:
    """A train/test split and its row counts. ``column`` evaluates to 'train' or 'test' for each labeled row."""

    column: Column
    n_rows: int
    n_test: int
    n_saturated: int


def build_stratified_split(
    labeled_rows: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> RowSplit:
    """Hold out ``test_fraction`` of each label's rows, regardless of their physical order.

    Rows are bucketed by a hash of ``row_id``. For each label, the first buckets go to the test set, as many as
    best approximate the fraction. This needs only a bounded histogram instead of a sort.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "row_id"), F.lit(_NUM_HASH_BUCKETS))
    bucket_size = F.col("count")
    label_window = Window.partitionBy("saturated")
    is_test_bucket = F.sum(bucket_size).over(
        label_window.orderBy("lot")
    ) - bucket_size / 2 <= test_fraction * F.sum(bucket_size).over(label_window)
    label_stats = (
        labeled_rows.groupBy("saturated", bucket.alias("lot"))
        .count()
        .withColumn("test_rows", F.when(is_test_bucket, bucket_size).otherwise(0))
        .groupBy("saturated")
        .agg(
            F.sum(bucket_size).alias("rows"),
            F.sum("test_rows").alias("test_rows"),
            F.max(F.when(F.col("test_rows") > 0, F.col("lot")).otherwise(-1)).alias(
                "last_test_lot"
            ),
        )
        .collect()
    )
    test_conditions = (
        (F.col("saturated") == stats.saturated) & (bucket <= stats.last_test_lot)
        for stats in label_stats
    )
    return RowSplit(
        column=_to_split_name(reduce(or_, test_conditions, F.lit(False))),
        n_rows=sum(stats.rows for stats in label_stats),
        n_test=sum(stats.test_rows for stats in label_stats),
        n_saturated=sum(stats.rows for stats in label_stats if stats.saturated),
    )


def with_town_split(
    labels: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` to zone labels, holding out ``test_fraction`` of towns, stratified by having a saturated zone."""
    towns = labels.groupBy("ville").agg(F.max("saturated").alias("stratum"))
    random_rank = rank(F.xxhash64(F.lit(seed), "ville"), "ville", within=["stratum"])
    n_test_towns = F.round(
        test_fraction * F.count("*").over(Window.partitionBy("stratum"))
    )
    return labels.join(
        towns.select(
            "ville", _to_split_name(random_rank <= n_test_towns).alias("split")
        ),
        "ville",
    )
