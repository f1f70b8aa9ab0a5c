"""Rank the documents in each group by ``doc_id`` using rank queries on compressed bitmaps instead of a sort.

Each group's ids are stored as bits in 64-bit words. A container covers 64 consecutive words and stores a mask of its
nonzero words, those words, and a popcount directory with the number of documents before each word. Each task sets the
bits for its own rows, and the partial words are merged with bitwise OR. Paged prefix sums give each container's base
offset, the number of documents before it. An id's rank is the sum of that base offset, its word's directory entry and
the popcount of the lower bits in its word.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.operators.joins import skew_aware_join
from careatlas.operators.ordering import with_positions
from careatlas.sources.workspace import materialize_with_metrics

# Each prefix-sum page covers 2**PAGE_BITS containers or lower-level pages, which bounds the work done by one task.
PAGE_BITS = 18

# Rows with a null id share a sentinel word that sorts before every valid id's word. They set no bits in it.
_NULL_ID_WORD_INDEX = -(1 << 57) - 1


def with_ranks(
    df: DataFrame, group_col: str, ties: list[str], page_bits: int = PAGE_BITS
) -> DataFrame:
    """Add each row's 0-based rank by ``doc_id`` in its group (``position``) and the group's row count (``width``).

    ``df`` must be materialized and have no nulls in ``group_col``. Null ids rank first, and duplicate ids are ordered
    by the tie-breaker columns ``ties``, the last of which must be unique. A bitmap can't count null or duplicate ids,
    so only those rows, and the up to 63 other ids in the same word, fall back to a sort.
    """
    containers_df, min_key, max_key, has_ties = materialize_with_metrics(
        _build_containers(df, group_col),
        F.min("key"),
        F.max("key"),
        F.max(F.exists("words", _has_ties)),
    )
    offsets_df = _with_base_offsets(
        containers_df,
        group_col,
        min_key or 0,
        (max_key or 0) - (min_key or 0),
        page_bits,
    )
    keyed_df = df.withColumn("word", _word_index()).withColumn(
        "key", F.shiftright("word", 6)
    )
    word_position = _count_bits_below(F.col("present"), F.col("word"))
    joined_df = skew_aware_join(
        keyed_df, offsets_df, [group_col, "key"], spread_by=ties[-1], how="inner"
    ).select(
        *df.columns,
        "width",
        "word",
        F.col("words")[word_position].alias("content"),
        (F.col("base") + F.col("directory")[word_position]).alias("before"),
    )

    def add_position(subset_df: DataFrame, rank_in_word: Column) -> DataFrame:
        return subset_df.select(
            *df.columns, (F.col("before") + rank_in_word).alias("position"), "width"
        )

    is_tied = _has_ties(F.col("content"))
    untied_df = add_position(
        joined_df.filter(~is_tied),
        _count_bits_below(F.col("content.bits"), F.col("doc_id")),
    )
    if not has_ties:
        return untied_df
    tied_df = with_positions(
        joined_df.filter(is_tied), ["doc_id", *ties], [group_col, "word"], "within_word"
    )
    return untied_df.unionByName(add_position(tied_df, F.col("within_word")))


def _word_index() -> Column:
    return F.coalesce(F.shiftright("doc_id", 6), F.lit(_NULL_ID_WORD_INDEX))


def _shift_to_bit_position(mask: int, index: Column) -> Column:
    """Shift ``mask`` left by the bit position given by the low six bits of ``index``."""
    return F.call_function(
        "shiftleft", F.lit(mask).cast("bigint"), index.bitwiseAND(63).cast("int")
    )


def _count_bits_below(bits: Column, index: Column) -> Column:
    return F.bit_count(
        bits.bitwiseAND(F.bitwise_not(_shift_to_bit_position(-1, index)))
    )


def _has_ties(word: Column) -> Column:
    return word["size"] > F.bit_count(word["bits"])


def _build_containers(df: DataFrame, group_col: str) -> DataFrame:
    words_df = df.groupBy(group_col, _word_index().alias("word")).agg(
        F.coalesce(
            F.bit_or(_shift_to_bit_position(1, F.col("doc_id"))), F.lit(0)
        ).alias("bits"),
        F.count("*").alias("size"),
    )
    entry = F.struct(F.col("word").bitwiseAND(63).cast("int"), F.struct("bits", "size"))
    merged_df = words_df.groupBy(group_col, F.shiftright("word", 6).alias("key")).agg(
        F.bit_or(_shift_to_bit_position(1, F.col("word"))).alias("present"),
        F.map_from_entries(F.collect_list(entry)).alias("by_slot"),
        F.sum("size").alias("size"),
    )
    slots = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda slot: F.bit_get("present", slot) == 1
    )
    packed_df = merged_df.withColumn(
        "words", F.transform(slots, lambda slot: F.col("by_slot")[slot])
    ).drop("by_slot")
    initial_sums = F.array(F.lit(0).cast("bigint"))
    directory = F.aggregate(
        "words.size",
        initial_sums,
        lambda acc, size: F.array_append(acc, F.array_max(acc) + size),
    )
    return packed_df.withColumn("directory", directory)


def _with_base_offsets(
    df: DataFrame, group_col: str, min_key: int, key_range: int, page_bits: int
) -> DataFrame:
    """Add each group's total ``size`` as ``width``, and the exclusive prefix sum of ``size`` by ``key`` as ``base``."""
    paged_df = df.withColumn("page", F.shiftright(F.col("key") - min_key, page_bits))
    page_window = Window.partitionBy(group_col, "page")
    paged_df = paged_df.withColumn(
        "base", F.sum("size").over(page_window.orderBy("key")) - F.col("size")
    )
    if not key_range >> page_bits:
        return paged_df.withColumn("width", F.sum("size").over(page_window)).drop(
            "page"
        )
    page_sizes_df = paged_df.groupBy(group_col, F.col("page").alias("key")).agg(
        F.sum("size").alias("size")
    )
    page_offsets_df = _with_base_offsets(
        page_sizes_df, group_col, 0, key_range >> page_bits, page_bits
    ).select(group_col, "key", "base", "width")
    joined_df = paged_df.join(
        page_offsets_df.toDF(group_col, "page", "page_base", "width"),
        [group_col, "page"],
    )
    return joined_df.withColumn("base", F.col("base") + F.col("page_base")).drop(
        "page", "page_base"
    )
