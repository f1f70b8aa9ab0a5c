"""K-anonymity for published rows, achieved by generalizing location and coordinates."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careatlas.functions import geo
from careatlas.functions.indicators import share
from careatlas.operators.joins import skew_aware_join
from careatlas.sources.workspace import materialize
from careatlas.vocabulary import COORDINATES

MIN_GROUP_SIZE = 5
CELLS_PER_DEGREE = 100

PUBLISHED_COLUMNS = (
    "specialite_clean",
    "ville",
    "quartier_clean",
    "lat_cell",
    "lon_cell",
)

# Columns published at each level, most detailed first. Rows at the last level are suppressed.
GENERALIZATION_LEVELS = tuple(PUBLISHED_COLUMNS[:size] for size in (5, 3, 2, 1, 0))
SUPPRESSED_LEVEL = len(GENERALIZATION_LEVELS) - 1

# Maps an attacker's possible background knowledge to the columns it can be linked to in a pseudonymized release.
QUASI_IDENTIFIERS = {
    "town": ("specialite_clean", "ville"),
    "district": ("specialite_clean", "ville", "quartier_clean"),
    "address": ("specialite_clean", "ville", "adresse_complete"),
    "position": ("specialite_clean", "ville", *COORDINATES),
}


def generalize_rows(
    directory: DataFrame, smallest_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return each row's generalization ``level``, masked columns and ``group_size`` (distinct ids in its group).

    At each level, the remaining rows are grouped, and groups with at least ``smallest_group`` ids are assigned to that
    level. Assigned rows don't count towards coarser groups, which prevents differencing attacks that subtract the
    finer published groups.
    """
    if smallest_group < 1:
        raise ValueError(f"A group has at least one practitioner, not {smallest_group}")
    in_country = geo.has_coordinates() & ~geo.is_outside_bounding_box()
    grid_cells = (
        F.when(in_country, F.floor(F.col(axis) * CELLS_PER_DEGREE).cast("int"))
        for axis in COORDINATES
    )
    remaining = directory.withColumns(dict(zip(PUBLISHED_COLUMNS[-2:], grid_cells)))
    remaining = remaining.select("row_id", "doctor_id", *PUBLISHED_COLUMNS)
    level_dfs = []
    for level in range(SUPPRESSED_LEVEL):
        # Wrap the join key in a struct to make the join null-safe.
        keyed = remaining.withColumn("group", F.struct(*GENERALIZATION_LEVELS[level]))
        eligible = keyed if level else keyed.filter(F.isnotnull("lat_cell"))
        group_sizes = eligible.groupBy("group").agg(
            F.count_distinct("doctor_id").alias("group_size")
        )
        anonymous_groups = group_sizes.filter(F.col("group_size") >= smallest_group)
        joined = materialize(
            skew_aware_join(
                keyed, anonymous_groups, ["group"], spread_by="row_id"
            ).drop("group")
        )
        level_dfs.append(
            _mask_to_level(joined.filter(F.isnotnull("group_size")), level)
        )
        remaining = joined.filter(F.isnull("group_size")).drop("group_size")
    suppressed = remaining.withColumn("group_size", F.lit(None).cast("bigint"))
    return reduce(
        DataFrame.union, [*level_dfs, _mask_to_level(suppressed, SUPPRESSED_LEVEL)]
    )


def _mask_to_level(df: DataFrame, level: int) -> DataFrame:
    masked_columns = (
        F.when(F.lit(name in GENERALIZATION_LEVELS[level]), F.col(name)).alias(name)
        for name in PUBLISHED_COLUMNS
    )
    return df.select(
        "row_id", F.lit(level).alias("level"), *masked_columns, "group_size"
    )


def select_published_rows(df: DataFrame) -> DataFrame:
    """Select the publishable rows and columns from ``generalize_rows``, sorted to avoid leaking the input order."""
    sorted_df = df.filter(F.col("level") < SUPPRESSED_LEVEL).orderBy(
        *PUBLISHED_COLUMNS, F.xxhash64("row_id")
    )
    return sorted_df.select(*PUBLISHED_COLUMNS)


def detail_lost(df: DataFrame) -> DataFrame:
    """Report information loss per level: published columns, row count and share, group count and minimum group size."""
    groups = df.groupBy("level", *PUBLISHED_COLUMNS, "group_size").count()
    level_stats = groups.groupBy("level").agg(
        F.sum("count").alias("n_rows"),
        F.count("group_size").alias("n_groups"),
        F.min("group_size").alias("smallest_group"),
    )
    level_labels = F.lit([", ".join(columns) for columns in GENERALIZATION_LEVELS])
    levels = df.sparkSession.range(1).select(
        F.posexplode(level_labels).alias("level", "shows")
    )
    report = levels.join(level_stats, "level", "left").fillna(0, ["n_rows", "n_groups"])
    return report.withColumn(
        "share", share(F.col("n_rows"), F.sum("n_rows").over(Window.partitionBy()))
    ).sort("level")


def compute_reidentification_risk(
    df: DataFrame,
    quasi_identifiers: Mapping[str, Sequence[str]] = QUASI_IDENTIFIERS,
    smallest_group: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute re-identification risk for each set of ``quasi_identifiers``, grouping rows by its columns.

    ``n_singled_out`` counts rows in groups with one ``doctor_id``, and ``n_exposed`` rows in groups with fewer than
    ``smallest_group``. ``mean_risk`` is the probability of guessing the right id within a group, averaged over rows.
    Null and NaN are treated as ordinary values. Rows are pre-aggregated per id to avoid skew from large groups.
    """

    def compute_metrics(name: str, columns: Sequence[str]) -> DataFrame:
        counts_per_id = df.groupBy(
            F.struct(*columns).alias("group"), "doctor_id"
        ).count()
        groups = counts_per_id.groupBy("group").agg(
            F.count("*").alias("size"), F.sum("count").alias("rows")
        )
        group_size, n_rows = F.col("size"), F.col("rows")
        return groups.agg(
            F.lit(name).alias("knowledge"),
            F.zeroifnull(F.sum(n_rows)).alias("n_rows"),
            F.count("*").alias("n_groups"),
            F.zeroifnull(F.sum(F.when(group_size == 1, n_rows))).alias("n_singled_out"),
            F.zeroifnull(F.sum(F.when(group_size < smallest_group, n_rows))).alias(
                "n_exposed"
            ),
            share(F.sum(n_rows / group_size), F.sum(n_rows)).alias("mean_risk"),
        )

    return reduce(
        DataFrame.union,
        (compute_metrics(name, columns) for name, columns in quasi_identifiers.items()),
    )
