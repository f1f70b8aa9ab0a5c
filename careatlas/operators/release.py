"""Build the pseudonymized release tables and the manifest used to verify them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.operators import features
from careatlas.operators.cleaning import split_activities

IDENTIFYING_COLUMNS = ("nom_professionnel", "profile_url")
RELEASE_TABLES = ("clean", "analytics", "modeling")

# The last digits of a floating-point sum depend on row order. Rounding the scaling statistics
# keeps the output tables, and therefore their checksums, deterministic for a given directory.
_SCALE_DECIMALS = 6


def build_release_tables(directory: DataFrame) -> dict[str, DataFrame]:
    """Build the clean, analytics and modeling tables, with names and profile URLs removed."""
    clean = directory.drop(*IDENTIFYING_COLUMNS)
    encoding = features.fit_encoding(clean)
    rounded_scales = {
        axis: {name: round(value, _SCALE_DECIMALS) for name, value in scale.items()}
        for axis, scale in encoding.scales.items()
    }
    modeling = features.modeling_table(
        clean, features.Encoding(encoding.codes, rounded_scales)
    )
    return dict(zip(RELEASE_TABLES, (clean, split_activities(clean), modeling)))


def manifest(tables: Mapping[str, DataFrame], version: str) -> DataFrame:
    """Return the row count, distinct practitioner count and checksum of each table.

    The checksum is based on a sum of row hashes, so it is independent of row order and file layout.
    """

    def build_entry(name: str, table: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*table.columns, *map(F.isnull, table.columns)).cast(
            "decimal(28,0)"
        )
        per_doctor = table.groupBy("doctor_id").agg(
            F.count("*").alias("rows"), F.sum(row_hash).alias("hashes")
        )
        row_count = F.coalesce(F.sum("rows"), F.lit(0))
        return per_doctor.agg(
            F.lit(name).alias("table_name"),
            F.lit(version).alias("version"),
            row_count.alias("row_count"),
            F.count("doctor_id").alias("doctors"),
            F.sha2(F.concat_ws(":", row_count, F.sum("hashes")), 256).alias("checksum"),
        )

    return reduce(
        DataFrame.union, (build_entry(name, table) for name, table in tables.items())
    )
