"""Stateful pre-filter for keeping the top-ranked row per key in a stream, using state with a TTL.

Rows can arrive arbitrarily late, so a watermark cannot finalize a key. The stored table is therefore the source of
truth for each key's top-ranked row, and the state only caches the ranks of recently updated keys. A row that does not
exceed the cached rank is dropped without a table lookup. All other rows are emitted for comparison with the stored row.

Every state access is a Python-to-JVM call, which costs far more than processing a row. Keys are therefore hashed into
buckets, each of which is read and written once per micro-batch and holds a bounded number of keys.

The number of rows per bucket still grows with the micro-batch, so rows are processed in bounded-size chunks. This
requires Spark's pandas API, because the row-based API buffers a group's entire output before sending any of it.
"""

import json
from collections import OrderedDict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

BUCKETS_PER_CORE = 4
KEYS_PER_BUCKET = 4_096

# Serialize rows and ranks as JSON: pandas treats NaN as null and rounds large integers in columns that contain nulls.
_PACKED = "bucket int, key string, rank string, row string"
_LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def filter_top_rank_candidates(
    stream: DataFrame, keys: Sequence[str], rank: Sequence[Column], seconds: float
) -> DataFrame:
    """Return the rows that may have the highest ``rank`` (a list of integers) seen so far for their ``keys``.

    A key is cached for ``seconds`` after its last emitted row, or until newer keys evict it from its bucket. A cache
    miss is always safe, including when a restart with a different core count moves the key to another bucket. If
    ``seconds`` is 0, no state is kept and all rows are returned.
    """
    if not seconds:
        return stream
    ttl_ms = max(round(seconds * 1000), 1)
    capacity = KEYS_PER_BUCKET
    n_buckets = BUCKETS_PER_CORE * stream.sparkSession.sparkContext.defaultParallelism
    rank_cols = {f"rank_{i}": col.cast("bigint") for i, col in enumerate(rank)}
    hashed_key = F.sha2(F.to_json(F.struct(*keys)), 256)
    rank_names = list(rank_cols)
    keyed_df = stream.select(
        hashed_key.alias("key"),
        F.to_json(F.array(*rank_cols.values())).alias("rank"),
        F.to_json(F.struct("*"), _LOSSLESS_JSON).alias("row"),
        *(col.alias(name) for name, col in rank_cols.items()),
    ).select(F.pmod(F.hash("key"), F.lit(n_buckets)).alias("bucket"), "*")

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Keep the top-ranked row per key in each Arrow batch before the shuffle, to limit skew from hot keys."""
        for batch in batches:
            sorted_batch = batch.sort_by(
                [(name, "descending") for name in rank_names]
            ).drop_columns(rank_names)
            yield sorted_batch.take(
                np.unique(
                    sorted_batch["key"].dictionary_encode().indices, return_index=True
                )[1]
            )

    # Spark also loads the processor in a separate driver-side process. A local class needs no import there.
    class RankCacheProcessor(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self._bucket = handle.getValueState(
                "recent_ranks", "entries string", ttlDurationMs=ttl_ms
            )

        def handleInputRows(
            self, key, rows: Iterator[pd.DataFrame], timerValues
        ) -> Iterator[pd.DataFrame]:
            now, (entries,) = (
                timerValues.getCurrentProcessingTimeInMs(),
                self._bucket.get() or ["{}"],
            )
            cache = OrderedDict(
                (row_key, entry)
                for row_key, entry in json.loads(entries).items()
                if entry["until"] > now
            )
            for pdf in rows:
                candidates = []
                for row_key, row_rank, row in zip(
                    pdf["key"], map(json.loads, pdf["rank"]), pdf["row"]
                ):
                    cached = cache.get(row_key)
                    if cached is None or row_rank > cached["rank"]:
                        cache[row_key] = {"rank": row_rank, "until": now + ttl_ms}
                        cache.move_to_end(row_key)
                        if len(cache) > capacity:
                            cache.popitem(last=False)
                        candidates.append(row)
                if candidates:
                    yield pd.DataFrame({"row": candidates})
            self._bucket.update((json.dumps(cache),))

    by_bucket = keyed_df.mapInArrow(deduplicate_batches, _PACKED).groupBy("bucket")
    candidates_df = by_bucket.transformWithStateInPandas(
        RankCacheProcessor(),
        "row string",
        outputMode="Update",
        timeMode="ProcessingTime",
    )
    return candidates_df.select(
        F.from_json("row", stream.schema, _LOSSLESS_JSON).alias("row")
    ).select("row.*")
