"""Read multiline CSV files in parallel, scaling the number of tasks with the file size.

Spark reads a multiline CSV file in a single task, because a task starting mid-file can't tell if it is inside quotes.
This module reads the file as lines, split by byte range, and resolves the quote state afterwards:

1. Each task groups its lines into blocks and computes their record starts and end state for both initial quote states.
2. A prefix scan over those results gives each block its actual initial state and its first record number.
3. Each block joins its lines into records. Only the tails of records that span multiple blocks are shuffled.

The CSV dialect is defined in ``functions.csv_text``. Blocks are materialized because Spark may split the files
differently between two reads if executors are added or removed.
"""

import csv
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.functions.csv_text import QUOTE_OPTIONS, has_unclosed_quote
from careatlas.functions.text import extract_first_group
from careatlas.operators.joins import skew_aware_join
from careatlas.sources.workspace import (
    materialize,
    materialize_with_metrics,
    ship_library,
)

RECORD_NO = "_record_no"

# Each block has two scan results: index 0 assumes it starts outside quotes, index 1 inside quotes.
_SCAN_RESULTS_TYPE = (
    "array<struct<starts: array<int>, n_records: bigint, ends_inside: boolean>>"
)
_SCAN_RESULT_ARROW_TYPE = pa.struct(
    {"starts": pa.list_(pa.int32()), "n_records": pa.int64(), "ends_inside": pa.bool_()}
)
_EMPTY_LINES = pa.array(["", "\r"])

Batches = Iterator[pa.RecordBatch]


def file_sort_key() -> Column:
    """Return a sort key that orders Spark part files by part number and other files by path."""
    part_no = extract_first_group("_metadata.file_name", r"\Apart-(\d+)").try_cast(
        "bigint"
    )
    return F.struct(
        part_no.alias("part_no"), F.col("_metadata.file_path").alias("path")
    )


def read_csv_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the header's column names followed by any partition columns, reading only one record."""
    return spark.read.csv(path, header=True, multiLine=True, **QUOTE_OPTIONS).columns


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a folder of CSV files with the same header, as string columns. Empty fields become null.

    ``RECORD_NO`` is a zero-based record index in file and line order. It skips headers and empty lines and does not
    depend on how the files are split. An unclosed quote consumes the rest of its file.
    """
    text_df = spark.read.text(path, lineSep="\n")
    partition_cols = text_df.columns[1:]
    header = [
        name for name in read_csv_columns(spark, path) if name not in partition_cols
    ]
    blocks_df = _align_blocks(text_df, partition_cols).select(
        "path", "folders", "lines", "starts", "before", "first_no"
    )
    schema = "record string, number bigint, folders array<string>"
    records_df = blocks_df.mapInArrow(
        lambda batches: _explode_records(batches, header), schema
    )
    csv_schema = ", ".join(f"c{i} string" for i in range(len(header) or 1))
    parsed_df = records_df.withColumn(
        "fields", F.from_csv("record", csv_schema, QUOTE_OPTIONS)
    )
    fields = (F.col(f"fields.c{i}").alias(name) for i, name in enumerate(header))
    partition_fields = (
        F.col("folders")[i].alias(name) for i, name in enumerate(partition_cols)
    )
    return parsed_df.select(
        *fields, *partition_fields, F.col("number").alias(RECORD_NO)
    )


def read_record_blocks(text_df: DataFrame) -> DataFrame:
    """Group the LF-delimited lines of ``text_df`` into blocks of complete records. File headers may differ.

    Each row has the file ``path``, a unique ``block`` ID, its records in ``lines``, and the number of preceding
    records in the file in ``before``. Headers count as records; empty lines don't.
    """

    def assemble_records(batches: Batches) -> Batches:
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            records = _extract_complete_records(block.to_struct_array()[0])
            lines = pa.ListArray.from_arrays([0, len(records)], records)
            yield block.select(["path", "block", "before"]).append_column(
                "lines", lines
            )

    blocks_df = _align_blocks(text_df, []).select(
        "path", "block", "before", "lines", "starts"
    )
    return blocks_df.mapInArrow(
        assemble_records,
        "path string, block bigint, before bigint, lines array<string>",
    )


def _align_blocks(text_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Return each block with its position, its resolved record starts and the tail of its last record appended."""
    ship_library(text_df.sparkSession)
    blocks_df = materialize(_build_blocks(text_df, partition_cols))
    positions_df, any_starts_inside = materialize_with_metrics(
        _resolve_block_positions(blocks_df), F.max("state")
    )
    resolved_df = skew_aware_join(blocks_df, positions_df, ["block"], spread_by="block")
    resolved_df = resolved_df.withColumns(
        {
            "starts": F.col("readings")[F.col("state")]["starts"],
            "path": F.col("file.path"),
        }
    )
    if not any_starts_inside:
        return resolved_df
    resolved_df = skew_aware_join(
        resolved_df,
        materialize(_collect_record_tails(resolved_df)),
        ["block"],
        spread_by="block",
    )
    return resolved_df.withColumn(
        "lines", F.array_compact(F.array_append("lines", F.col("rest")))
    )


def _build_blocks(text_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Group lines into one row per Arrow batch and byte range, with scan results for both initial quote states."""
    line = F.col("line")
    has_quote = F.col("line").contains('"')
    lines_df = text_df.select(
        file_sort_key().alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.array(*(text_df[f"`{name}`"].cast("string") for name in partition_cols))
        .cast("array<string>")
        .alias("folders"),
        F.make_valid_utf8("value").alias("line"),
    )
    # Whether the line ends inside quotes, for each initial quote state.
    end_states = {
        "from_outside": has_quote & has_unclosed_quote(line),
        "from_inside": ~has_quote | has_unclosed_quote(F.concat(F.lit('"'), line)),
    }
    schema = f"{lines_df.drop('line').schema.toNullable().toDDL()}, lines array<string>, readings {_SCAN_RESULTS_TYPE}"
    return (
        lines_df.withColumns(end_states)
        .mapInArrow(_group_lines_into_blocks, schema)
        .withColumn("block", F.monotonically_increasing_id())
    )


def _group_lines_into_blocks(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        run_ends = (
            pc.run_end_encode(column).run_ends
            for column in (batch["file"].field("path"), batch["offset"])
        )
        for start, stop in pairwise([0, *np.union1d(*run_ends)]):
            rows = batch.slice(start, stop - start)
            scan_results = pa.array(
                [
                    [
                        _scan_quote_state(rows, starts_inside)
                        for starts_inside in (False, True)
                    ]
                ],
                pa.list_(_SCAN_RESULT_ARROW_TYPE),
            )
            block = rows.select(["file", "offset", "folders"]).slice(0, 1)
            block = block.append_column(
                "lines", pa.ListArray.from_arrays([0, len(rows)], rows["line"])
            )
            yield block.append_column("readings", scan_results)


def _scan_quote_state(rows: pa.RecordBatch, starts_inside: bool) -> dict:
    """Compute a block's record starts, record count and final quote state for the given initial state.

    Each line preserves the state, toggles it or resets it to a fixed value, so the current state is the last reset
    value XOR the toggles since then.
    """
    from_outside, from_inside = (
        np.append(starts_inside, rows[name]) for name in ("from_outside", "from_inside")
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_idx = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(toggle_parity)), 0)
    )
    in_quotes = (from_outside ^ toggle_parity)[last_reset_idx] ^ toggle_parity
    starts = np.flatnonzero(~in_quotes[:-1]).astype(np.int32)
    n_records = pc.is_in(rows["line"], _EMPTY_LINES).take(starts).false_count
    return {
        "starts": starts,
        "n_records": n_records,
        "ends_inside": bool(in_quotes[-1]),
    }


def _resolve_block_positions(blocks_df: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state and record offsets from the scan results alone.

    Applies the prefix scan of ``_scan_quote_state`` to each file's blocks instead of lines. ``state`` is the index of
    the applicable scan result, ``before`` counts the file's preceding records including the header, ``first_no`` is
    the block's first record number, and ``owner`` is the nearest preceding block in which a record starts.
    """
    file_window = Window.partitionBy("file").orderBy("offset", "block")
    running_window, preceding_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    from_outside, from_inside = (
        F.col("ends_inside")[state].cast("int") for state in (0, 1)
    )
    reset_state = F.when(from_outside == from_inside, from_outside + F.col("flips"))
    ends_inside = (
        F.coalesce(F.last(reset_state, ignorenulls=True).over(running_window), F.lit(0))
        + F.col("flips")
    ) % 2
    scanned_df = (
        blocks_df.select(
            "file", "offset", "block", "readings.ends_inside", "readings.n_records"
        )
        .withColumn(
            "flips", F.count_if(from_outside > from_inside).over(running_window)
        )
        .withColumn("state_after", ends_inside.cast("int"))
        .withColumn("state", F.lag("state_after", default=0).over(file_window))
        .withColumn("n_records", F.col("n_records")[F.col("state")])
        .withColumn(
            "before", F.sum("n_records").over(running_window) - F.col("n_records")
        )
        .withColumn(
            "owner",
            F.last(
                F.when(F.col("n_records") > 0, F.col("block")), ignorenulls=True
            ).over(preceding_window),
        )
    )
    record_counts_df = scanned_df.groupBy("file").agg(
        F.greatest(F.sum("n_records") - 1, F.lit(0)).alias("size")
    )
    file_offsets_df = record_counts_df.select(
        "file",
        (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias(
            "in_earlier_files"
        ),
    )
    first_no = (F.col("in_earlier_files") + F.col("before") - 1).alias("first_no")
    return scanned_df.join(file_offsets_df, "file").select(
        "block", "state", "before", first_no, "owner"
    )


def _collect_record_tails(resolved_df: DataFrame) -> DataFrame:
    """For each block whose last record is incomplete, collect the remainder from subsequent blocks as ``rest``."""
    continuation_lines = F.slice(
        "lines", 1, F.coalesce(F.get("starts", 0), F.size("lines"))
    )
    fragments = F.sort_array(
        F.collect_list(
            F.struct(
                "offset", "block", F.array_join(continuation_lines, "\n").alias("text")
            )
        )
    )
    tails_df = (
        resolved_df.filter(F.col("state") == 1)
        .groupBy("owner")
        .agg(F.array_join(fragments["text"], "\n"))
    )
    return tails_df.toDF("block", "rest")


def _extract_complete_records(block: pa.StructScalar) -> pa.Array:
    lines = block["lines"].values
    offsets = np.append(block["starts"].values, len(lines))
    records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
    records = records.filter(pc.invert(pc.is_in(records, _EMPTY_LINES)))
    return pc.if_else(
        pc.ends_with(records, "\r"), pc.utf8_slice_codeunits(records, 0, -1), records
    )


def _explode_records(batches: Batches, header: Sequence[str]) -> Batches:
    for block in (row for batch in batches for row in batch.to_struct_array()):
        records = _extract_complete_records(block)
        record_numbers = block["first_no"].as_py() + np.arange(len(records))
        rows = pa.record_batch({"record": records, "number": record_numbers})
        if block["before"].as_py() == 0 and len(rows):
            _check_header(records[0].as_py(), header, block["path"].as_py())
            rows = rows.slice(1)
        if len(rows):
            yield rows.append_column("folders", pa.repeat(block["folders"], len(rows)))


def _check_header(record: str, header: Sequence[str], path: str) -> None:
    """Raise if ``record`` doesn't match ``header``, ignoring case. Unnamed columns become ``_c<index>``, as in Spark."""
    names = [name or f"_c{i}" for i, name in enumerate(next(csv.reader([record])))]
    if [name.lower() for name in names] != [name.lower() for name in header]:
        raise ValueError(
            f"The header of {path} is {names}, but the table's is {list(header)}"
        )
