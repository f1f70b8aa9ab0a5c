"""Detect benchmark contamination by searching a corpus's positional index for the benchmark items' word n-grams."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.llm.documents import let, sanitize_text
from careatlas.llm.inverted_index import PositionalIndex, words, split_raw_words
from careatlas.operators.joins import skew_aware_join
from careatlas.sources.workspace import materialize, materialize_with_metrics

WINDOW_WORDS = 10

_DOCUMENT_KEY_COLUMNS = ["segment", "doc_no"]


def extract_item_ngrams(
    benchmark_df: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each ``item_id`` with its distinct word n-grams as ``phrase``. A shorter item yields a single phrase."""
    if ngram_size < 1:
        raise ValueError(f"A window has at least one word, not {ngram_size}")
    items_df = benchmark_df.select("item_id", words(sanitize_text()).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - ngram_size, F.lit(0)))
    ngrams = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(F.get("words", start + i) for i in range(ngram_size))
        ),
    )
    # Use explode_outer so the optimizer doesn't re-tokenize the text for every n-gram just to filter out empty items.
    return (
        items_df.select("item_id", F.explode_outer(ngrams).alias("phrase"))
        .filter(F.col("phrase") != "")
        .distinct()
    )


def compute_contamination(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Compute each indexed document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    ``n_hit`` counts how many of a document's ``n_words`` fall inside a benchmark n-gram match, and ``contaminated`` is
    true if any do. ``spans`` holds the matched word ranges, from ``start`` to ``stop`` (exclusive), and ``item_ids``
    the sorted ids of the matching items. ``slop`` allows up to that many extra words inside a match.

    A document or item whose text is null or has no words matches nothing. Duplicate documents and those with a null id
    each get a row. Items that share an id count as one, and an item with a null id can match but isn't listed.
    Texts are never truncated and other columns are ignored. An empty benchmark leaves all documents clean.
    """
    ngrams_df = materialize(extract_item_ngrams(benchmark_df, ngram_size))
    matches_df = materialize(index.search(ngrams_df, slop))
    item_matches_df = _join_benchmark_items(
        matches_df.select(*_DOCUMENT_KEY_COLUMNS, "phrase"), ngrams_df
    )
    item_ids_df = item_matches_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return (
        index.documents()
        .join(
            _merge_match_spans(matches_df).join(item_ids_df, _DOCUMENT_KEY_COLUMNS),
            _DOCUMENT_KEY_COLUMNS,
            "left",
        )
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("spans", "item_ids")
            ),
            F.isnotnull("n_hit").alias("contaminated"),
        )
    )


def find_leaked_items(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Aggregate matches by benchmark item, to identify items unfit for evaluating a model trained on the corpus.

    ``n_found`` of an item's ``n_windows`` distinct n-grams occur in the corpus, across ``n_documents`` documents.
    ``doc_id`` is the document that matches the most n-grams (ties go to the lowest id, nulls last), and ``most_in_one``
    is that count. Items with a null id or no words are omitted, and an empty benchmark returns no rows. Matching
    otherwise follows ``compute_contamination``.
    """
    ngrams_df = materialize(
        extract_item_ngrams(benchmark_df.filter(F.isnotnull("item_id")), ngram_size)
    )
    matches_df = materialize(
        index.search(ngrams_df, slop)
        .select(*_DOCUMENT_KEY_COLUMNS, "doc_id", "phrase")
        .distinct()
    )
    overlap_df = (
        _join_benchmark_items(matches_df, ngrams_df)
        .groupBy("item_id", *_DOCUMENT_KEY_COLUMNS, "doc_id")
        .count()
    )
    doc_stats_df = overlap_df.groupBy("item_id").agg(
        F.count("*").alias("n_documents"),
        F.max("count").alias("most_in_one"),
        F.min_by(
            "doc_id", F.struct(-F.col("count"), F.isnull("doc_id"), "doc_id")
        ).alias("doc_id"),
    )
    matched_ngrams_df = matches_df.select(
        "phrase", F.lit(True).alias("found")
    ).distinct()
    by_item = skew_aware_join(
        ngrams_df, matched_ngrams_df, ["phrase"], spread_by="item_id"
    ).groupBy("item_id")
    ngram_counts_df = by_item.agg(
        F.count("*").alias("n_windows"), F.count("found").alias("n_found")
    )
    return ngram_counts_df.join(doc_stats_df, "item_id", "left").fillna(
        0, ["n_documents", "most_in_one"]
    )


def remove_contaminated_spans(
    docs: DataFrame,
    index: PositionalIndex,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Remove the spans found by ``compute_contamination`` from each text. ``index`` must be the index of ``docs``.

    Each span is removed with its leading separators. The words around a removed span can form a new match, so modified
    texts are searched again until no matches remain. Only rows whose id has a match are materialized and reindexed.

    Every row is kept, even if all its words are removed. Clean or null texts and all other columns, whatever their
    names, are unchanged. Duplicate rows and rows with a shared or null id are each cleaned using their own spans.
    Texts are never truncated on read, and empty input returns no rows.
    """
    ngrams_df = materialize(extract_item_ngrams(benchmark_df, ngram_size))
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id")).alias("id")
    matched_ids_df = materialize(
        index.search(ngrams_df, slop).select(join_key).distinct()
    )
    keyed_df = docs.select(
        join_key, F.xxhash64("text").alias("hash"), F.struct("*").alias("row")
    )
    clean_df, candidates_df = (
        skew_aware_join(keyed_df, matched_ids_df, ["id"], spread_by="hash", how=how)
        for how in ("left_anti", "inner")
    )
    numbered_df = candidates_df.select(
        F.monotonically_increasing_id().alias("doc_id"), "row.text", "row"
    )
    candidates_df, n_candidates = materialize_with_metrics(numbered_df, F.count("*"))

    result_dfs = [clean_df.select("row")]
    while n_candidates:
        matches_df = PositionalIndex.build(candidates_df).search(ngrams_df, slop)
        spans_df = _merge_match_spans(matches_df, ["doc_id"]).select("doc_id", "spans")
        stripped_df = candidates_df.join(spans_df, "doc_id", "left").withColumn(
            "text", F.coalesce(_text_outside_spans(), "text")
        )
        stripped_df, n_candidates = materialize_with_metrics(
            stripped_df, F.count("spans")
        )
        result_dfs.append(
            stripped_df.filter(F.isnull("spans")).select(
                F.col("row").withField("text", F.col("text"))
            )
        )
        candidates_df = stripped_df.filter(F.isnotnull("spans")).drop("spans")
    return reduce(DataFrame.union, result_dfs).select("row.*")


def _text_outside_spans() -> Column:
    """Return ``text`` with its ``spans`` removed, or null if ``spans`` is null."""

    def join_remaining_words(raw_words: Column) -> Column:
        starts = F.array_prepend("spans.stop", 0)
        stops = F.array_append("spans.start", F.size(raw_words))
        slices = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.slice(raw_words, start + 1, stop - start),
        )
        return F.array_join(F.flatten(slices), "")

    return F.when(
        F.isnotnull("spans"),
        let(split_raw_words(sanitize_text()), join_remaining_words),
    )


def _join_benchmark_items(matches_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    salted_df = matches_df.withColumn("document", F.xxhash64(*_DOCUMENT_KEY_COLUMNS))
    return skew_aware_join(
        salted_df, ngrams_df, ["phrase"], spread_by="document", how="inner"
    )


def _merge_match_spans(
    matches_df: DataFrame, key_columns: Sequence[str] = _DOCUMENT_KEY_COLUMNS
) -> DataFrame:
    """Merge each document's overlapping and adjacent matches into ``spans``, and count the words they cover."""
    window = Window.partitionBy(*key_columns).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    marked_df = matches_df.withColumn(
        "opening",
        F.when(
            prev_max_stop.isNull() | (F.col("start") > prev_max_stop), F.col("start")
        ),
    )
    spans_df = (
        marked_df.withColumn("start", F.max("opening").over(window))
        .groupBy(*key_columns, "start")
        .agg(F.max("stop").alias("stop"))
    )
    return spans_df.groupBy(*key_columns).agg(
        F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
    )
