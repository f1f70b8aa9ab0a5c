"""Per-batch load metrics for site A's search pages and profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.operators.extraction import succeeded
from careatlas.operators.ingestion import extract_search_page_no
from careatlas.operators.ordering import with_running_sum
from careatlas.sources.workspace import materialize

UNNUMBERED_BATCH = -1

VISITS_SCHEMA = """batch_no bigint, n_rows bigint, no_page bigint, filled bigint, not_found bigint, located bigint,
    rows_done bigint"""

_MAX_BATCH_POSITION = (1 << 63) - 1


def with_batches(pages: DataFrame, pages_per_batch: int) -> DataFrame:
    """Add ``batch_no``, derived from ``url``, and ``place``, the batch's load order. Unnumbered pages sort last."""
    if pages_per_batch < 1:
        raise ValueError(f"A batch has at least one page, not {pages_per_batch}")
    page_no = extract_search_page_no()
    batch_no = F.call_function("div", page_no, F.lit(pages_per_batch)) + (
        page_no % pages_per_batch > 0
    ).cast("int")
    return pages.withColumns(
        {
            "batch_no": F.coalesce(batch_no, F.lit(UNNUMBERED_BATCH)),
            "place": F.coalesce(batch_no, F.lit(_MAX_BATCH_POSITION)),
        }
    )


def summarize_planned_batches(captures: DataFrame) -> DataFrame:
    """Count each batch's pages and those that never returned content, with running and overall page totals."""
    has_content = succeeded() & (F.coalesce(F.octet_length("html"), F.lit(0)) > 0)
    batches = materialize(
        captures.groupBy("batch_no", "place", "url")
        .agg(F.bool_or(has_content).alias("answered"))
        .groupBy("batch_no", "place")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(~F.col("answered")).alias("failed_pages"),
        )
    )
    total_pages = batches.agg(F.sum("n_pages")).scalar()
    return with_running_sum(batches, "n_pages", "place", "pages_done").withColumn(
        "pages_total", total_pages
    )


def build_load_ledger(
    batches: DataFrame,
    card_counts: DataFrame,
    added_rows: DataFrame,
    initial_doctor_count: int,
) -> DataFrame:
    """Extend ``summarize_planned_batches`` output with ``n_cards``, rows ``added`` and a running doctor total."""
    added_counts = added_rows.groupBy("batch_no").agg(F.count("*").alias("added"))
    batch_stats = materialize(
        batches.join(card_counts, "batch_no", "left")
        .join(added_counts, "batch_no", "left")
        .fillna(0)
    )
    return with_running_sum(batch_stats, "added", "place", "added_so_far").select(
        "batch_no",
        "n_pages",
        "failed_pages",
        "n_cards",
        "added",
        "pages_done",
        "pages_total",
        (F.col("added_so_far") + initial_doctor_count).alias("doctors"),
        (F.col("pages_done") == F.col("pages_total")).alias("done"),
    )


def visits_per_batch(visits: DataFrame) -> DataFrame:
    """Count profile visit outcomes per batch, and derive the backlog rows processed so far from ``position``."""
    outcome_counts = (
        F.count_if(F.col("outcome") == name).alias(name)
        for name in ("no_page", "filled", "not_found")
    )
    return visits.groupBy("batch_no").agg(
        F.count("*").alias("n_rows"),
        *outcome_counts,
        F.count_if("located").alias("located"),
        (F.max("position") + 1).alias("rows_done"),
    )
