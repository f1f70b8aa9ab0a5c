"""Find coverage gaps: districts that have practitioners, but none of a given specialty."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.functions.activities import has_activity
from careatlas.functions.text import Text, lower_unaccent, trim
from careatlas.operators.joins import skew_aware_join, tiled_cross_join
from careatlas.operators.ordering import rank
from careatlas.vocabulary import UNKNOWN_DISTRICT

# Used when a request does not specify a specialty.
DEFAULT_SPECIALTY = "Pédiatre"

DISTRICT_KEYS = ["ville", "quartier_clean"]


def _normalize_specialty(specialty: Text) -> Column:
    return trim(lower_unaccent(specialty))


def aggregate_district_offers(
    directory: DataFrame, district_rules: DataFrame
) -> DataFrame:
    """Count rows and find the first ``row_id`` with a declared activity per town, specialty and known district.

    All other districts are grouped under null, so the output size is bounded by the number of towns, specialties
    and dictionary districts.
    """
    known_districts_df = district_rules.filter(
        F.col("known") & (F.col("quartier") != UNKNOWN_DISTRICT)
    ).select("quartier")
    return (
        directory.join(
            known_districts_df, F.col("quartier_clean") == F.col("quartier"), "left"
        )
        .groupBy("ville", "specialite_clean", F.col("quartier").alias("quartier_clean"))
        .agg(
            F.count("*").alias("nb_medecins"),
            F.min(F.when(has_activity("specialite"), F.col("row_id"))).alias(
                "first_offering_row"
            ),
        )
        .withColumn("specialty_key", _normalize_specialty("specialite_clean"))
    )


def _summarize_districts(offers: DataFrame) -> DataFrame:
    """Aggregate the row count, ``present`` specialties and ``offered`` specialty keys per town and known district."""
    return (
        offers.filter(F.isnotnull("quartier_clean"))
        .groupBy(*DISTRICT_KEYS)
        .agg(
            F.sum("nb_medecins").alias("nb_medecins"),
            F.collect_set("specialite_clean").alias("present"),
            F.collect_set(
                F.when(F.isnotnull("first_offering_row"), F.col("specialty_key"))
            ).alias("offered"),
        )
    )


def find_all_gaps(offers: DataFrame) -> DataFrame:
    """Return one row per known district and directory specialty that is not offered in that district."""
    candidates_df = tiled_cross_join(
        _summarize_districts(offers), offers.select("specialty_key").distinct()
    )
    gaps_df = candidates_df.filter(~F.array_contains("offered", F.col("specialty_key")))
    return gaps_df.select(*DISTRICT_KEYS, "specialty_key", "nb_medecins")


def find_requested_gaps(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each request's specialty label from the directory and its town's gap ``districts``, sorted by name."""
    towns_df = (
        _summarize_districts(offers)
        .groupBy("ville")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("quartier_clean", "nb_medecins", "offered"))
            ).alias("districts")
        )
    )
    labels_df = offers.groupBy("specialty_key").agg(
        F.min_by("specialite_clean", "first_offering_row").alias("spec_label")
    )
    normalized_df = requests.fillna({"specialite": DEFAULT_SPECIALTY}).withColumn(
        "specialty_key", _normalize_specialty("specialite")
    )
    labelled_df = skew_aware_join(
        normalized_df, labels_df, ["specialty_key"], spread_by="request_id"
    )
    gap_districts = F.filter(
        "districts",
        lambda district: ~F.array_contains(district["offered"], F.col("specialty_key")),
    )
    return skew_aware_join(
        labelled_df, towns_df, ["ville"], spread_by="request_id"
    ).select(
        "request_id",
        "ville",
        F.coalesce("spec_label", "specialite").alias("spec_label"),
        F.coalesce(
            F.transform(gap_districts, lambda district: district.dropFields("offered")),
            F.array(),
        ).alias("districts"),
    )


def gap_charts(requested_gaps: DataFrame) -> DataFrame:
    """Build bar chart data for each distinct result of ``find_requested_gaps``.

    Each district is one bar, ranked by ascending practitioner count.
    """
    chart_keys = ["ville", "spec_label"]
    bars_df = (
        requested_gaps.select(*chart_keys, "districts")
        .distinct()
        .select(*chart_keys, F.inline("districts"))
    )
    return bars_df.withColumn(
        "bar_no", rank("nb_medecins", "quartier_clean", within=chart_keys)
    )


def rank_practice_sites(offers: DataFrame, indices: DataFrame) -> DataFrame:
    """For each specialty, rank the districts that lack it in towns that have it.

    Districts are ordered by the town's opportunity index, then by practitioner count, both descending.
    """
    sort_cols = (F.desc("ioe"), F.desc("nb_medecins"), *DISTRICT_KEYS)
    return (
        _summarize_districts(offers)
        .join(indices.select("ville", "specialite_clean", "ioe"), "ville")
        .filter(~F.array_contains("present", F.col("specialite_clean")))
        .select("specialite_clean", *DISTRICT_KEYS, "ioe", "nb_medecins")
        .withColumn("rank_no", rank(*sort_cols, within=["specialite_clean"]))
    )
