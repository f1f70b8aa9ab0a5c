"""Store a corpus's token ids as a single stream, in Re-Pair compressed shards that support random access.

The store is a directory containing two Parquet tables.

``shards`` has one row per shard of whole documents, with each row in its own row group:

- ``run`` and ``run_offset``: the task that wrote the shard, and the number of ids that task wrote before it
- ``n_tokens`` and ``documents``: the shard's token count, and each document's ``doc_id`` and ``n_tokens``, in order
- ``n_terminals``, ``rules`` (left symbols, right symbols, expansion lengths) and ``symbols``: the shard's ``Grammar``,
  with its arrays compressed by ``arrays.compress_arrays``

``runs`` holds each run's stream offset, ``run_start``. It is written last, so its presence marks the store as complete.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.llm.arrays import (
    ID_DTYPE,
    to_binary_array,
    flatten,
    sizes_to_offsets,
    compress_arrays,
    slice_batches,
    decompress_arrays,
)
from careatlas.llm.documents import map_batches, row_key, texts
from careatlas.llm.grammar import Grammar, compress
from careatlas.llm.tokenizer import Vocabulary

TOKENS_PER_SHARD = 1 << 20

_SHARD_SCHEMA = """run_offset bigint, n_tokens bigint, documents array<struct<doc_id: bigint, n_tokens: bigint>>,
                   n_terminals bigint, rules binary, symbols binary"""


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> None:
    """Encode each document in full, append ``end_id``, and write the ids to a new store in ascending ``doc_id`` order.

    Null or empty text is stored as just ``end_id``. Duplicate rows are preserved, ties on id are broken by a hash of
    the text, and null ids sort last. A shard holds up to about ``shard_tokens`` ids; a longer document produces a
    larger shard. Other columns are ignored, and empty input produces an empty store. An existing store is never
    overwritten.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_offset = 0
        for shard in slice_batches(
            vocabulary.encode_documents(batches, end_id),
            "ids",
            shard_tokens * ID_DTYPE.itemsize,
        ):
            ids, offsets = flatten(shard["ids"], ID_DTYPE)
            documents = pa.record_batch(
                {"doc_id": shard["doc_id"], "n_tokens": np.diff(offsets)}
            )
            grammar = compress(ids)
            yield pa.record_batch(
                {
                    "run_offset": [run_offset],
                    "n_tokens": [len(ids)],
                    "documents": pa.ListArray.from_arrays(
                        [0, len(shard)], documents.to_struct_array()
                    ),
                    "n_terminals": [grammar.n_terminals],
                    "rules": [
                        compress_arrays(grammar.left, grammar.right, grammar.lengths)
                    ],
                    "symbols": [compress_arrays(grammar.symbols)],
                }
            )
            run_offset += len(ids)

    shards_df = map_batches(texts(docs).orderBy(row_key()), build_shards, _SHARD_SCHEMA)
    options = {
        "parquet.block.row.count.limit": "1",
        "parquet.enable.dictionary": "false",
    }
    shards_df.withColumn("run", F.spark_partition_id()).write.options(
        **options
    ).parquet(f"{store_dir}/shards")

    # There is only one row per task, so an unpartitioned window is safe for the running total.
    run_sizes_df = (
        _read_shards(docs.sparkSession, store_dir)
        .groupBy("run")
        .agg(F.sum("n_tokens").alias("size"))
    )
    run_start = F.sum("size").over(Window.orderBy("run")) - F.col("size")
    run_sizes_df.select("run", run_start.alias("run_start")).write.parquet(
        f"{store_dir}/runs"
    )


def read_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` offset and ``ids`` (packed little-endian 32-bit integers)."""

    def decompress_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_start, documents, grammar in _unpack_shards(batches):
            offsets = sizes_to_offsets(documents.field("n_tokens").to_numpy())
            ids = to_binary_array(grammar.expand(0, offsets[-1]), offsets)
            yield pa.record_batch(
                {
                    "doc_id": documents.field("doc_id"),
                    "start": shard_start + offsets[:-1],
                    "ids": ids,
                }
            )

    return map_batches(
        _read_shards_with_offsets(spark, store_dir),
        decompress_documents,
        "doc_id bigint, start bigint, ids binary",
    )


def read_range(spark: SparkSession, store_dir: str, start: int, stop: int) -> DataFrame:
    """Return the rows of ``read_documents`` clipped to the stream offsets [``start``, ``stop``).

    Only shards that overlap the range are read, and only the grammar rules that cover it are expanded.
    """

    def decompress_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_start, documents, grammar in _unpack_shards(batches):
            offsets = sizes_to_offsets(documents.field("n_tokens").to_numpy()).clip(
                start - shard_start, stop - shard_start
            )
            ids = to_binary_array(
                grammar.expand(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            batch = pa.record_batch(
                {
                    "doc_id": documents.field("doc_id"),
                    "start": shard_start + offsets[:-1],
                    "ids": ids,
                }
            )
            yield batch.filter(
                [doc_start < doc_stop for doc_start, doc_stop in pairwise(offsets)]
            )

    def find_run(position: int):
        return F.coalesce(
            F.max(F.when(F.col("run_start") <= position, F.col("run"))), F.lit(0)
        )

    first_run, last_run = (
        _read_runs(spark, store_dir).select(find_run(start), find_run(stop - 1)).first()
    )
    overlaps_range = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    shards_df = _read_shards_with_offsets(spark, store_dir).filter(
        F.col("run").between(first_run, last_run) & overlaps_range
    )
    return map_batches(
        shards_df, decompress_range, "doc_id bigint, start bigint, ids binary"
    )


def _read_shards(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, run int").parquet(f"{store_dir}/shards")


def _read_runs(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema("run int, run_start bigint").parquet(f"{store_dir}/runs")


def _read_shards_with_offsets(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the shards with their ``start`` offset in the stream. The broadcast is only 12 bytes per writer task."""
    shards_df = _read_shards(spark, store_dir).join(
        F.broadcast(_read_runs(spark, store_dir)), "run"
    )
    return shards_df.withColumn("start", F.col("run_start") + F.col("run_offset"))


def _unpack_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.StructArray, Grammar]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            grammar_arrays = *decompress_arrays(
                shard["rules"].as_py()
            ), *decompress_arrays(shard["symbols"].as_py())
            yield shard["start"].as_py(), shard["documents"].values, Grammar(
                shard["n_terminals"].as_py(), *grammar_arrays
            )
