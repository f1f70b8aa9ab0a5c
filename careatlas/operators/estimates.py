"""Low-cost cardinality estimates and percentiles for profiling a very large directory."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.operators.labels import compute_zone_sizes
from careatlas.operators.merging import with_merge_key
from careatlas.vocabulary import SITES, ZONE

# A HyperLogLog sketch with 2^n registers has a standard error of 1.04 / 2^(n/2): 0.8% and 0.4%.
ZONE_SKETCH_BITS = 14
SITE_SKETCH_BITS = 16


def _estimate_union_cardinality(sketch_col: str) -> Column:
    """Aggregate a group's HyperLogLog sketches into an approximate distinct count."""
    union = F.hll_union_agg(sketch_col)
    # The estimate of an unmerged sketch depends on input order. A union with itself makes it deterministic.
    return F.hll_sketch_estimate(F.hll_union(union, union))


def estimate_distinct_doctors(directory: DataFrame) -> DataFrame:
    """Count rows and estimate distinct practitioners per zone, town, specialty and overall.

    Every grain is rolled up from one sketch per zone.
    """
    sketches_df = directory.groupBy(*ZONE).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("doctor_id"), ZONE_SKETCH_BITS).alias("sketch"),
    )
    grain = F.lit(["zone", "town", "specialty", "all"])[F.grouping_id()]
    return (
        sketches_df.cube(*ZONE)
        .agg(
            grain.alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            _estimate_union_cardinality("sketch").alias("doctors_estimate"),
        )
        .fillna("", list(ZONE))
        .select("grain", *ZONE, "n_rows", "doctors_estimate")
    )


def estimate_merged_sizes(listings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct merge keys for every combination of sites, using one sketch per site."""
    sketches_df = (
        with_merge_key(listings)
        .groupBy("site")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("merge_key", SITE_SKETCH_BITS).alias("sketch"),
        )
    )
    site_combinations = [
        "".join(sites)
        for size in range(1, len(SITES) + 1)
        for sites in combinations(SITES, size)
    ]
    membership_df = (
        listings.sparkSession.range(1)
        .select(F.explode(F.lit(site_combinations)).alias("sites"))
        .withColumn("site", F.explode(F.split("sites", "")))
    )
    return (
        membership_df.join(sketches_df, "site", "left")
        .groupBy("sites")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _estimate_union_cardinality("sketch").alias("keys_estimate"),
        )
        .fillna(0)
    )


def compute_zone_size_percentiles(
    directory: DataFrame, percentiles: Sequence[int] = (50, 75)
) -> DataFrame:
    """Compute each row-weighted percentile of ``zone_count`` and the number of rows at or above that cutoff.

    Only a histogram of the zone counts is sorted, so the result is exact and as cheap as a sketch.
    """
    rows_at_or_below = F.sum("n_rows").over(Window.orderBy("zone_count"))
    rows_at_or_above = F.sum("n_rows").over(Window.orderBy(F.desc("zone_count")))
    histogram_df = (
        compute_zone_sizes(directory)
        .groupBy("zone_count")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    cumulative_df = histogram_df.withColumns(
        {
            "up_to": rows_at_or_below,
            "from_on": rows_at_or_above,
            "total": F.sum("n_rows").over(Window.partitionBy()),
        }
    )

    def aggregate_percentile(percentile: int) -> Column:
        reaches_percentile = F.col("up_to") * 100 >= F.col("total") * percentile
        return F.struct(
            F.lit(percentile).alias("pct"),
            F.sum("n_rows").alias("n_rows"),
            F.min(F.when(reaches_percentile, F.col("zone_count"))).alias("cutoff"),
            F.max(F.when(reaches_percentile, F.col("from_on"))).alias("saturated_rows"),
        )

    cutoffs_df = cumulative_df.agg(
        F.array(*map(aggregate_percentile, percentiles)).alias("cutoffs")
    )
    return cutoffs_df.select(F.inline("cutoffs")).fillna(
        0, ["n_rows", "saturated_rows"]
    )
