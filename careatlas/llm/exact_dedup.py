"""Exact deduplication with content-defined chunking, using only built-in Spark functions.

Chunk boundaries depend on the words themselves, so a passage produces the same chunks wherever it appears. Each
distinct chunk has a hash identifier that is verified against its full content, and a text's recipe is the ordered list
of its chunk identifiers. Two texts are equal if and only if their recipes are; hash collisions are always checked for.

Finding duplicates shuffles only recipes, never documents. An identifier that occurs once can't be a collision, so
bounded-size Bloom filters exclude most such chunks from verification and avoid re-chunking most texts that contain no
others. Each remaining chunk's content is shuffled once per task that holds it, regardless of the number of copies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.llm.documents import filter_kept_rows, let, row_key, sanitize_text
from careatlas.operators.joins import skew_aware_join, bloom_prefilter
from careatlas.sources.workspace import materialize

CHUNK_WORDS = 256
IDENTIFIER_BYTES = 12

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def find_exact_duplicates(
    docs: DataFrame,
    chunk_words: int = CHUNK_WORDS,
    identifier_bytes: int = IDENTIFIER_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalized text).

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space; null equals
    empty. Each group keeps exactly one row, the one with the smallest id, even if entire rows are duplicated. A row
    with a null id is kept only if its whole group has null ids, in which case ``keep_id`` is null.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    flags_df = _flag_kept_rows(
        _build_verified_recipes(docs, chunk_words, identifier_bytes)
    )
    return flags_df.select("key.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    chunk_words: int = CHUNK_WORDS,
    identifier_bytes: int = IDENTIFIER_BYTES,
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows kept by ``find_exact_duplicates`` with all columns unchanged."""
    return filter_kept_rows(
        docs,
        _flag_kept_rows(_build_verified_recipes(docs, chunk_words, identifier_bytes)),
    )


def chunks(text: Column, chunk_words: int = CHUNK_WORDS) -> Column:
    """Split a text at each space whose two adjacent words hash to a multiple of ``chunk_words``.

    Joining the chunks with spaces restores the text. A run of the same repeated word is never split.
    """

    def split_into_chunks(words: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            prev_word = F.get(words, index - 1)
            next_word = F.get(words, index)
            return (F.xxhash64(prev_word, next_word) % chunk_words == 0) & (
                prev_word != next_word
            )

        def join_words(start: Column, stop: Column) -> Column:
            return F.array_join(F.slice(words, start + 1, stop - start), " ")

        boundaries = F.filter(F.sequence(F.lit(1), F.size(words)), is_boundary)
        return let(
            boundaries,
            lambda offsets: F.zip_with(
                F.array_prepend(offsets, 0),
                F.array_append(offsets, F.size(words)),
                join_words,
            ),
        )

    return let(F.split(text, " "), split_into_chunks)


def _hash_chunk(chunk: Column, n_bytes: int) -> Column:
    """Return the chunk's SHA-256 truncated to ``n_bytes``, salted with that length so each length is independent."""
    return F.unhex(
        F.substring(F.sha2(F.concat(F.lit(f"{n_bytes}:"), chunk), 256), 1, 2 * n_bytes)
    )


def _with_chunks(df: DataFrame, chunk_words: int) -> DataFrame:
    """Normalize whitespace in ``text`` and add a ``chunks`` column."""
    normalized_df = df.withColumn(
        "text", F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return normalized_df.withColumn("chunks", chunks(F.col("text"), chunk_words))


def _build_verified_recipes(
    docs: DataFrame, chunk_words: int, identifier_bytes: int
) -> DataFrame:
    """Materialize each ``row`` with its ``recipe``, retrying with longer identifiers until there are no collisions."""
    keyed_df = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    recipes_df = materialize(
        _with_chunks(keyed_df, chunk_words).select(
            F.struct("key", F.monotonically_increasing_id().alias("serial")).alias(
                "row"
            ),
            F.transform(
                "chunks", lambda chunk: _hash_chunk(chunk, identifier_bytes)
            ).alias("recipe"),
            F.sha2("text", 256).alias("text_sha256"),
        )
    )
    chunk_ids_df = recipes_df.select("row.key", F.explode("recipe").alias("identifier"))
    duplicate_ids_df = materialize(_find_duplicate_identifiers(chunk_ids_df))
    candidates_df = bloom_prefilter(
        keyed_df, bloom_prefilter(chunk_ids_df, duplicate_ids_df, "identifier"), "key"
    )
    chunks_df = _with_chunks(candidates_df, chunk_words).select(
        F.explode_outer("chunks").alias("chunk")
    )
    hashed_df = chunks_df.withColumn(
        "identifier", _hash_chunk(F.col("chunk"), identifier_bytes)
    )
    collisions_df = _find_duplicate_identifiers(
        bloom_prefilter(hashed_df, duplicate_ids_df, "identifier").distinct()
    )
    return (
        recipes_df
        if collisions_df.isEmpty()
        else _build_verified_recipes(docs, chunk_words, identifier_bytes + 4)
    )


def _find_duplicate_identifiers(df: DataFrame) -> DataFrame:
    return df.groupBy("identifier").count().filter(F.col("count") > 1)


def _flag_kept_rows(recipes_df: DataFrame) -> DataFrame:
    """Return each row's ``key``, flagging the first row for each recipe as ``kept``."""
    groups_df = recipes_df.groupBy("recipe").agg(
        F.min("row").alias("first"), F.count("*").alias("group_size")
    )
    first_row = F.coalesce("first", "row")
    return skew_aware_join(
        recipes_df,
        groups_df.filter(F.col("group_size") > 1),
        ["recipe"],
        spread_by="row",
    ).select(
        "row.key",
        first_row["key"]["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("row") == first_row).alias("kept"),
        "text_sha256",
    )
