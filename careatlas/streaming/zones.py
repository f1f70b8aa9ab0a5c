"""Streaming zone density aggregation over the practitioner directory."""

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import indices
from careatlas.sources.tables import CatalogLike, read_table, stream_table
from careatlas.sources.workspace import resolve_output_folder
from careatlas.streaming.runner import Trigger, run_aggregate_stream
from careatlas.vocabulary import ZONE

__all__ = ["stream_zone_density"]


def stream_zone_density(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Maintain each zone's supply index, sufficiency status and medical desert flag in the ``zone_density`` table."""
    counts_df = indices.count_by_zone(
        stream_table(spark, data, "practitioners", trigger.files_per_batch)
    )
    supply_df = indices.with_supply(
        counts_df, read_table(spark, data, "town_population")
    )
    sufficiency_df = indices.with_sufficiency(
        supply_df, read_table(spark, data, "specialty_families")
    )
    density_df = sufficiency_df.select(*ZONE, "nb_medecins", "ism", "statut", "desert")
    return run_aggregate_stream(
        density_df, f"{resolve_output_folder(spark, output)}/zone_density", trigger
    )
