"""Batch and streaming readers for named tables backed by Parquet, CSV or a ``StoredTable``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructField, StructType

from careatlas.operators.ordering import with_positions
from careatlas.sources.csv_ranges import (
    RECORD_NO,
    read_csv_columns,
    file_sort_key,
    read_csv,
)
from careatlas.sources.files import Files
from careatlas.sources.schemas import SCHEMAS, get_column_aliases
from careatlas.sources.sizing import spread
from careatlas.sources.stored import MARKERS, StoredTable
from careatlas.vocabulary import LISTING_FIELDS

# Metadata file in a stored table that records the version of the source file it was initialized from.
_ORIGIN_FILE = "_origin.json"


class AmbiguousTableError(FileExistsError):
    """A table exists in multiple formats, and reading one could miss rows from another."""


class MissingInputError(FileNotFoundError):
    """A table or model required by a job does not exist."""


@dataclass(frozen=True)
class Catalog:
    """Table locations: the entry in ``paths`` if present, otherwise NAME.parquet, NAME.csv or NAME in ``folder``."""

    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)

    def candidates(self, name: str) -> list[str]:
        if name in self.paths:
            return [str(self.paths[name]).rstrip("/")]
        return [
            f"{str(self.folder).rstrip('/')}/{name}{suffix}"
            for suffix in (".parquet", ".csv", "")
        ]


CatalogLike = str | Catalog


def _as_catalog(data: CatalogLike) -> Catalog:
    return data if isinstance(data, Catalog) else Catalog(data)


def _find_table_path(spark: SparkSession, data: CatalogLike, name: str) -> str | None:
    """Return a table's path, or None. A stored table takes precedence over its source file while that is unchanged."""
    candidates = _as_catalog(data).candidates(name)
    files = Files(spark, candidates[0])
    existing_paths = [path for path in candidates if files.exists(path)]
    if len(existing_paths) > 1 and files.exists(
        origin_path := f"{existing_paths[-1]}/{_ORIGIN_FILE}"
    ):
        *file_paths, copy_path = existing_paths
        conflicting_paths = [
            path
            for path in file_paths
            if files.version(path) != files.read_json(origin_path)
        ]
        existing_paths = (
            [*conflicting_paths, copy_path]
            if _is_stored_table(spark, copy_path)
            else file_paths
        )
    if len(existing_paths) > 1:
        raise AmbiguousTableError(
            f"Table '{name}' exists as {' and as '.join(existing_paths)}: name the one to read"
        )
    return existing_paths[0] if existing_paths else None


def require_table_path(spark: SparkSession, data: CatalogLike, name: str) -> str:
    """Return a table's path, raising ``MissingInputError`` if it does not exist."""
    path = _find_table_path(spark, data, name)
    if path is None:
        raise MissingInputError(
            f"Table '{name}' is absent: looked for {', '.join(_as_catalog(data).candidates(name))}"
        )
    return path


def has_table(spark: SparkSession, data: CatalogLike, name: str) -> bool:
    return _find_table_path(spark, data, name) is not None


def record_origin(
    spark: SparkSession, data: CatalogLike, name: str, copy_path: str
) -> None:
    """Record that the stored table at ``copy_path`` starts as a full copy of table ``name``, so it can supersede it."""
    source_path = require_table_path(spark, data, name)
    Files(spark, copy_path).write_json(
        f"{copy_path}/{_ORIGIN_FILE}", Files(spark, source_path).version(source_path)
    )


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def literal_row(
    spark: SparkSession, schema: str, values: Mapping[str, Any]
) -> DataFrame:
    """Return a single-row DataFrame, with nulls for columns missing from ``values``."""
    columns = StructType.fromDDL(schema)
    literals = (
        F.lit(values.get(column.name)).cast(column.dataType).alias(column.name)
        for column in columns
    )
    return spark.range(1, numPartitions=1).select(*literals)


def read_table(
    spark: SparkSession, data: CatalogLike, name: str, *, as_stored: bool = False
) -> DataFrame:
    """Read a table with its declared schema (missing columns are null), or its Parquet schema if ``as_stored``."""
    path = require_table_path(spark, data, name)
    if path.endswith(".csv"):
        return _read_csv(spark, path, StructType.fromDDL(SCHEMAS[name]))
    schema = None if as_stored else SCHEMAS[name]
    if _is_stored_table(spark, path):
        return StoredTable(
            spark, path, schema, keys=StructType.fromDDL(SCHEMAS[name]).names[:1]
        ).read()
    return (
        spark.read.parquet(path) if as_stored else _read_parquet(spark.read, path, name)
    )


def read_any_table(spark: SparkSession, data: CatalogLike, name: str) -> DataFrame:
    """Read a table with or without a declared schema. Without one, all CSV columns are read as strings."""
    if name in SCHEMAS:
        return read_table(spark, data, name, as_stored=True)
    path = require_table_path(spark, data, name)
    return (
        read_csv(spark, path).drop(RECORD_NO)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )


def read_listings(spark: SparkSession, data: CatalogLike) -> dict[str, DataFrame]:
    """Read the raw listings, keyed by site. Sites a and b are required; site c defaults to an empty table."""
    listings = {
        site: spread(read_table(spark, data, f"listings_{site}")) for site in ("a", "b")
    }
    if has_table(spark, data, "listings_c"):
        return {**listings, "c": spread(read_table(spark, data, "listings_c"))}
    return {**listings, "c": empty_table(spark, "listings_c")}


def read_merged(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Read the merged table. If it lacks the origin columns, add a sequential ``row_id`` starting at 1."""
    path = require_table_path(spark, data, "merged")
    if _is_stored_table(spark, path):
        return read_table(spark, data, "merged")
    columns = (
        read_csv_columns(spark, path)
        if path.endswith(".csv")
        else spark.read.parquet(path).columns
    )
    if {"origin", "origin_row_id"} <= set(columns):
        return read_table(spark, data, "merged")
    fields = [
        F.col(name).cast("string")
        for name in (*LISTING_FIELDS, "source")
        if name in columns
    ]
    if path.endswith(".csv"):
        return read_csv(spark, path).select(
            *fields, (F.col(RECORD_NO) + 1).alias("row_id")
        )
    df = spark.read.parquet(path).select(
        *fields, F.struct(file_sort_key(), "_metadata.row_index").alias("_place")
    )
    return (
        with_positions(df, ["_place"], [], "row_id")
        .withColumn("row_id", F.col("row_id") + 1)
        .drop("_place")
    )


def read_requests(
    spark: SparkSession, data: CatalogLike, endpoint: str, **request_fields: Any
) -> DataFrame:
    """Read the user requests for ``endpoint``, or build a single request if any of ``request_fields`` is set."""
    if any(value is not None for value in request_fields.values()):
        return literal_row(
            spark,
            SCHEMAS["user_requests"],
            {"request_id": 0, "endpoint": endpoint, **request_fields},
        )
    return read_table(spark, data, "user_requests").filter(
        F.col("endpoint") == endpoint
    )


def stream_table(
    spark: SparkSession,
    data: CatalogLike,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream, processing each new file once."""
    path = require_table_path(spark, data, name)
    if path.endswith(".csv") or _is_stored_table(spark, path):
        raise ValueError(
            f"Table '{name}' can't be followed as a stream: {path} is not plain Parquet"
        )
    if not Files(spark, path).is_folder(path):
        # The file source only accepts directories and globs, so wrap a single file's name in a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _read_parquet(spark.readStream.options(**options), path, name)


def _is_stored_table(spark: SparkSession, path: str) -> bool:
    return not path.endswith(".parquet") and Files(spark, path).exists(
        f"{path}/{MARKERS}"
    )


def _read_parquet(
    reader: DataFrameReader | DataStreamReader, path: str, name: str
) -> DataFrame:
    if name != "listings_b":
        return reader.schema(SCHEMAS[name]).parquet(path)
    # Site b's files may store the address under either column name.
    df = reader.schema(f"{SCHEMAS[name]}, adresse_complete string").parquet(path)
    return df.withColumn(
        "adresse_brute", F.coalesce("adresse_complete", "adresse_brute")
    ).drop("adresse_complete")


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV as strings and cast to ``schema``, matching columns by header name. Arrays are parsed from JSON.

    If ``row_id`` is in the schema but not in the file, records are numbered in file order, starting at 0.
    """
    raw_df = read_csv(spark, path)
    if "row_id" not in raw_df.columns:
        raw_df = raw_df.withColumnRenamed(RECORD_NO, "row_id")

    def cast_column(column: StructField) -> Column:
        matching_names = [
            name for name in get_column_aliases(column.name) if name in raw_df.columns
        ]
        value = (
            F.col(matching_names[0]) if matching_names else F.lit(None).cast("string")
        )
        is_array = isinstance(column.dataType, ArrayType)
        return (
            F.from_json(value, column.dataType)
            if is_array
            else value.try_cast(column.dataType)
        ).alias(column.name)

    return raw_df.select(*map(cast_column, schema))
