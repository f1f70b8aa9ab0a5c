"""Batch enrichment of site a's listing from its profile pages, with periodic checkpoints."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.address import is_address_missing
from careatlas.operators import ingestion, ledger
from careatlas.operators.ordering import with_positions
from careatlas.plans.ingestion import to_listing_schema
from careatlas.plans.pages import read_captures
from careatlas.sources.progress import write_progress
from careatlas.sources.sinks import write_csv
from careatlas.sources.stored import StoredTable
from careatlas.sources.tables import CatalogLike, read_table
from careatlas.sources.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    scratch_scope,
)
from careatlas.vocabulary import LISTING_FIELDS

__all__ = ["enrichment_ledger"]


class _EnrichmentPhase(NamedTuple):
    """Phase configuration: the initial listing, the filter for pending rows, and the column to sort them by."""

    first_listing: Callable[[SparkSession, CatalogLike], DataFrame]
    pending: Callable[[DataFrame], DataFrame]
    order: str


_PHASES = {
    "enrich": _EnrichmentPhase(
        lambda spark, data: read_table(spark, data, "listings_a", as_stored=True),
        lambda listing: listing.filter(is_address_missing("adresse_complete", "ville")),
        "row_id",
    ),
    "deep": _EnrichmentPhase(
        lambda spark, data: to_listing_schema(
            ingestion.build_site_a_rows(read_captures(spark, data)), "a"
        ),
        lambda listing: listing,
        "nom_professionnel",
    ),
}


def enrichment_ledger(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    phases: Sequence[str] = tuple(_PHASES),
    batch_rows: int = 100,
    saves: int = 4,
) -> DataFrame:
    """Enrich site a's rows with profile addresses and coordinates in batches, and return per-batch statistics.

    Phase ``enrich`` produces the same listing as ``enrich_missing_addresses``, and ``deep`` the same as
    ``ingest_site_a_deep``. Each stores its listing in ``PHASE/listings_a``, which is readable at any time, and ``deep``
    also overwrites ``listings_a.csv`` on completion. A phase's backlog and batches are fixed on its first run for a
    given ``output``. It checkpoints in up to ``saves`` evenly sized steps, each of which updates ``progress.json``, and
    a rerun processes only the uncommitted batches.
    """
    if not phases or set(phases) - _PHASES.keys() or min(batch_rows, saves) < 1:
        raise ValueError(
            f"Give some of the phases {', '.join(_PHASES)}, and at least one row per batch and one save"
        )
    folder = resolve_output_folder(spark, output)
    ledgers = [
        _run_phase(spark, data, folder, name, batch_rows, saves)
        for name in dict.fromkeys(phases)
    ]
    return reduce(DataFrame.union, ledgers)


def _assign_captures_to_steps(
    captures: DataFrame, backlog_df: DataFrame, steps: range
) -> DataFrame:
    """Return the capture ids to parse in each of the ``steps``, keyed by the step's ``first_batch``."""
    batch_no = F.col("batch_no")
    first_batch = (batch_no - (batch_no - steps.start) % steps.step).alias(
        "first_batch"
    )
    links = (
        backlog_df.filter(batch_no >= steps.start)
        .select("profile_url", first_batch)
        .distinct()
    )
    return (
        ingestion.get_latest_captures(captures, "a")
        .join(links, "profile_url")
        .select("first_batch", "capture_id")
    )


def _run_phase(
    spark: SparkSession,
    data: CatalogLike,
    folder: str,
    name: str,
    batch_rows: int,
    saves: int,
) -> DataFrame:
    phase = _PHASES[name]
    listing = StoredTable(
        spark, f"{folder}/{name}/listings_a", schema=None, keys=["row_id"]
    )
    backlog = StoredTable(spark, f"{folder}/{name}/backlog", schema=None)
    batch_ledger = StoredTable(spark, f"{folder}/{name}/batches", ledger.VISITS_SCHEMA)
    if not listing.exists():
        listing.replace(phase.first_listing(spark, data))
    if backlog.exists():
        total, n_batches = (
            backlog.read()
            .agg(F.count("*"), F.coalesce(F.max("batch_no"), F.lit(0)))
            .first()
        )
    else:
        numbered = with_positions(
            phase.pending(listing.read()), [phase.order], [], "position"
        )
        backlog.replace(
            numbered.withColumn("batch_no", F.floor(F.col("position") / batch_rows) + 1)
        )
        total = backlog.count()
        n_batches = math.ceil(total / batch_rows)

    backlog_df = backlog.read()
    n_doctors = listing.count()
    batches_done, rows_done = (
        batch_ledger.read()
        .agg(F.count("*"), F.coalesce(F.max("rows_done"), F.lit(0)))
        .first()
    )

    def report_progress(n_rows: int) -> None:
        write_progress(
            spark,
            folder,
            current=n_rows,
            total=total,
            doctors=n_doctors,
            done=n_rows == total,
            phase=name,
        )

    def process_step(step_df: DataFrame, capture_ids: DataFrame) -> None:
        enriched = ingestion.with_profiles(
            step_df, read_captures(spark, data), capture_ids
        )
        materialized, last_position = materialize_with_metrics(
            enriched, F.max("position")
        )
        updates = materialized.filter((F.col("outcome") == "filled") | F.col("located"))
        # Write the ledger last. If the job fails between the writes, the step reruns and the upsert is idempotent.
        listing.upsert(updates.drop("position", "batch_no", "outcome", "located"))
        batch_ledger.append(ledger.visits_per_batch(materialized))
        report_progress(last_position + 1)

    report_progress(rows_done)
    if batches_done < n_batches:
        steps = range(batches_done + 1, n_batches + 1, math.ceil(n_batches / saves))
        # Select captures for all steps up front, but parse them per step so a failure loses at most one step's work.
        step_captures = materialize(
            _assign_captures_to_steps(read_captures(spark, data), backlog_df, steps)
        )
        for first_batch in steps:
            step_df = backlog_df.filter(
                F.col("batch_no").between(first_batch, first_batch + steps.step - 1)
            )
            with scratch_scope(spark):
                process_step(
                    step_df, step_captures.filter(F.col("first_batch") == first_batch)
                )

    if name == "deep":
        write_csv(
            listing.read().orderBy("row_id").select(*LISTING_FIELDS),
            f"{folder}/listings_a.csv",
        )
    counts = (
        F.lit(n).cast("bigint").alias(column)
        for column, n in (("rows_total", total), ("doctors", n_doctors))
    )
    return batch_ledger.read().select(
        F.lit(name).alias("phase"),
        "*",
        *counts,
        (F.col("rows_done") == total).alias("done"),
    )
