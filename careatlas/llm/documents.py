"""Column expressions and DataFrame helpers shared by the document operators."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careatlas.sources.workspace import materialize, ship_library

Batches = Iterator[pa.RecordBatch]


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text``, so other input columns can't collide with an operator's own."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def row_key() -> Column:
    """Build a key that identifies a document even if ids are null or duplicated. It sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("hash"),
    )


def filter_kept_rows(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``key`` flagged as ``kept``. ``flags_df`` must cover every row.

    Documents are anti-joined against only the dropped keys. Those are materialized, so Spark broadcasts them when their
    measured size is within the broadcast threshold. Above it, or if rows are duplicated, documents are shuffled once.
    """
    key_flags_df = flags_df.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), (F.count("*") > 1).alias("repeated")
    )
    exceptions_df = materialize(key_flags_df.filter(~F.col("kept") | F.col("repeated")))
    key_col = f"key_{uuid4().hex}"
    # The key types must match, including nullability, or the join adds a cast and shuffles the documents again.
    keyed_df = docs.withColumn(
        key_col, row_key().cast(exceptions_df.schema["key"].dataType)
    )
    if not exceptions_df.filter("repeated").isEmpty():
        keyed_df = keyed_df.dropDuplicates([key_col])
    return keyed_df.join(
        exceptions_df.filter(~F.col("kept")).select(F.col("key").alias(key_col)),
        key_col,
        "left_anti",
    ).drop(key_col)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this library to the executors, then apply ``transform`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(transform, schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
