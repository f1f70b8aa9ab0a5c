"""Fuzzy matching of names in the same town that differ only by a title, whitespace or a single typo."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.functions.text import fold, trim
from careatlas.operators.joins import skew_aware_join
from careatlas.sources.workspace import materialize

# Matches a title at the start of a normalized name.
_TITLE_PATTERN = r"\A(?:dr\.?|docteur|pr) "


def find_similar_name_pairs(listings: DataFrame) -> DataFrame:
    """Find pairs of normalized names in a town that are at most one edit apart once titles and spaces are stripped.

    Each pair includes its edit distance, each name's row count, and whether the names share a profile URL.
    """
    keys = (
        fold("ville").alias("town_key"),
        fold("nom_professionnel").alias("name"),
        trim("profile_url").alias("link"),
    )
    links = materialize(
        listings.select(*keys).groupBy("town_key", "name", "link").count()
    )
    name_counts = links.groupBy("town_key", "name").agg(F.sum("count").alias("rows"))
    stripped_name = F.replace(F.regexp_replace("name", _TITLE_PATTERN, ""), F.lit(" "))
    name_counts = materialize(
        name_counts.withColumn("bare", stripped_name).filter(F.col("bare") != "")
    )

    def join_spellings(pairs: DataFrame, side: str) -> DataFrame:
        spellings = name_counts.select(
            "town_key", "bare", F.struct("name", "rows")
        ).toDF("town_key", side, f"{side}_entry")
        return pairs.join(spellings, ["town_key", side])

    entry_cols = "left_entry", "right_entry"
    pairs = materialize(
        join_spellings(
            join_spellings(_find_pairs_within_one_edit(name_counts), "left"), "right"
        )
        .filter((F.col("edits") == 1) | (F.col("left_entry") < F.col("right_entry")))
        .select(
            "town_key",
            "edits",
            F.least(*entry_cols).alias("first"),
            F.greatest(*entry_cols).alias("second"),
        )
    )
    return pairs.join(
        _filter_pairs_with_shared_link(pairs, links.filter(F.col("link") != "")),
        pairs.columns,
        "left",
    ).select(
        "town_key",
        F.col("first.name").alias("name_1"),
        F.col("second.name").alias("name_2"),
        "edits",
        F.col("first.rows").alias("rows_1"),
        F.col("second.rows").alias("rows_2"),
        F.isnotnull("shared_link").alias("shared_link"),
    )


def _find_pairs_within_one_edit(name_counts: DataFrame) -> DataFrame:
    """Return stripped name pairs with ``edits`` 1, plus a self-pair with ``edits`` 0 for names with several spellings.

    Candidates come from symmetric delete blocking: names one edit apart are equal after deleting at most one character
    from each. Only hashes of those variants are shuffled. Block size is bounded by the variant's length times the
    alphabet size, however large the town is.
    """
    spelling_counts = name_counts.groupBy("town_key", "bare").count()
    names = materialize(
        spelling_counts.withColumn("id", F.monotonically_increasing_id())
    )
    deletion_variant = F.concat(
        F.left("bare", "place"), F.substr("bare", F.col("place") + 2)
    )
    candidates = (
        names.withColumn("place", F.explode(F.sequence(F.lit(0), F.length("bare"))))
        .groupBy(F.xxhash64("town_key", deletion_variant))
        .agg(F.collect_set("id").alias("ids"))
        .filter(F.size("ids") > 1)
        .select(F.explode("ids").alias("left_id"), "ids")
        .select("left_id", F.explode("ids").alias("right_id"))
        .filter(F.col("left_id") < F.col("right_id"))
        .distinct()
    )
    one_edit_pairs = (
        candidates.join(
            names.select("id", "town_key", "bare").toDF("left_id", "town_key", "left"),
            "left_id",
        )
        .join(
            names.select("id", "town_key", "bare").toDF(
                "right_id", "town_key", "right"
            ),
            ["right_id", "town_key"],
        )
        .select(
            "town_key",
            "left",
            "right",
            F.levenshtein("left", "right", 1).alias("edits"),
        )
        .filter(F.col("edits") == 1)
    )
    return one_edit_pairs.union(
        names.filter(F.col("count") > 1).select("town_key", "bare", "bare", F.lit(0))
    )


def _filter_pairs_with_shared_link(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Keep pairs that share a profile URL. Probe with the rarer name's URLs, since a generic name may have many."""
    is_first_rarer = F.col("first.rows") <= F.col("second.rows")
    rarer_name = F.when(is_first_rarer, F.col("first.name")).otherwise(
        F.col("second.name")
    )
    other_name = F.when(is_first_rarer, F.col("second.name")).otherwise(
        F.col("first.name")
    )
    candidate_links = skew_aware_join(
        links,
        pairs.withColumn("name", rarer_name),
        ["town_key", "name"],
        spread_by="link",
        how="inner",
    )
    shared_links = candidate_links.withColumn("name", other_name).join(
        links, ["town_key", "name", "link"], "left_semi"
    )
    return shared_links.select(
        *pairs.columns, F.lit(True).alias("shared_link")
    ).distinct()
