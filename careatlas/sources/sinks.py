"""Output sinks. Each sink overwrites only the output of a previous run at the same path."""

import json
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyarrow import RecordBatch
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.functions.csv_text import CSV_OPTIONS
from careatlas.sources.files import Files
from careatlas.sources.workspace import materialize

log = logging.getLogger(__name__)

# File systems limit names to 255 bytes, so long names are truncated to a fixed-length prefix and suffix.
_MAX_NAME_BYTES = 230
_NAME_AFFIX_LENGTH = 25


def _safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` is non-empty and does not look like Spark output."""
    existing_names = Files(rows.sparkSession, path).names(path)
    if existing_names and not any(
        name.startswith(("_SUCCESS", "_temporary", "part-")) for name in existing_names
    ):
        raise FileExistsError(
            f"{path} is not the result of an earlier run and won't be replaced"
        )
    return rows.write.mode("overwrite")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet and read it back, so that downstream steps don't recompute it."""
    _safe_overwrite_writer(rows, path).parquet(
        path, partitionBy=list(partition_by) or None
    )
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as JSON Lines, preserving their order, and read them back."""
    _safe_overwrite_writer(rows, path).json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write a single column of preformatted lines as text."""
    _safe_overwrite_writer(lines_df, path).text(path)


def write_csv(rows: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write CSV part files, each with a header. Array columns are serialized as JSON."""
    json_cols = {
        name: F.to_json(name)
        for name, data_type in rows.dtypes
        if data_type.startswith("array")
    }
    _safe_overwrite_writer(rows.withColumns(json_cols), path).options(
        **CSV_OPTIONS
    ).csv(path, header=True, quoteAll=quote_all)


def write_report(spark: SparkSession, path: str, metrics: Mapping[str, Any]) -> None:
    """Log summary metrics and write them to a single JSON file."""
    log.info("%s: %s", path.rpartition("/")[2], json.dumps(metrics, ensure_ascii=False))
    Files(spark, path).write_json(path, metrics)


def write_documents(documents_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to a UTF-8 file named ``file_name`` and return the rows with ``stored_as`` added.

    A JSON manifest is written to ``folder``, and executors write the documents to its ``files`` subfolder.
    ``stored_as`` differs from ``file_name`` only for duplicate or invalid file names.
    """
    sanitized = F.regexp_replace("file_name", r"[/\\:\p{Cntrl}]", "-")
    truncated = F.concat(
        F.left(sanitized, F.lit(_NAME_AFFIX_LENGTH)),
        F.lit("~"),
        F.right(sanitized, F.lit(_NAME_AFFIX_LENGTH)),
    )
    safe_name = F.when(
        F.octet_length(sanitized) > _MAX_NAME_BYTES, truncated
    ).otherwise(sanitized)
    row_num = F.row_number().over(
        Window.partitionBy(safe_name).orderBy(*documents_df.columns)
    )
    named_df = materialize(
        documents_df.withColumn(
            "stored_as", F.concat_ws("~", F.nullif(row_num, F.lit(1)), safe_name)
        )
    )
    write_json(named_df.drop("content"), folder)

    spark = named_df.sparkSession
    target_uri = re.sub(
        r"\As3[an]:", "s3:", Files(spark, folder).uri(f"{folder}/files")
    )

    def write_files(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        fs, root = FileSystem.from_uri(target_uri)
        fs.create_dir(root)
        for batch in batches:
            for document in batch.to_pylist():
                # Attempts of the same task may run concurrently, so write to a temp file and rename it when complete.
                temp_path = f"{root}/.{uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(f"{document['content']}\n".encode())
                fs.move(temp_path, f"{root}/{document['stored_as']}")
            yield batch.select(["stored_as"])

    named_df.select("stored_as", "content").mapInArrow(
        write_files, "stored_as string"
    ).count()
    return named_df
