"""Read CSV files from the landing folder. Small files are read whole and large files are split across tasks."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.text import extract_first_group
from careatlas.sources.csv_ranges import read_record_blocks
from careatlas.sources.files import Files
from careatlas.sources.tables import CatalogLike, MissingInputError, read_table
from careatlas.vocabulary import SITES

# Maximum size of a file read into a single row. Not configurable, because larger files derive their IDs differently.
WHOLE_FILE_BYTES = 8 << 20

# File name pattern: the site code, either alone or followed by a separator.
_LANDED_NAME = rf"(?is)\A([{''.join(SITES)}])(?:[^\p{{L}}].*)?\.csv\z"


class LandedFiles(NamedTuple):
    """Landed data: ``files`` has the ``csv_files`` schema, and ``blocks`` holds the records of any large files."""

    files: DataFrame
    blocks: DataFrame | None = None


def read_landed_files(
    spark: SparkSession, data: CatalogLike, landing_folder: str | None = None
) -> LandedFiles:
    """Read the files under ``landing_folder`` if given, otherwise read the ``csv_files`` table."""
    if landing_folder:
        return read_landing_folder(spark, landing_folder)
    return LandedFiles(read_table(spark, data, "csv_files"))


def read_landing_folder(spark: SparkSession, folder: str) -> LandedFiles:
    """Read all files under ``folder``. As in Spark, names starting with ``.`` or ``_`` are skipped.

    The file ID is a hash of the name and content, so a redelivered file keeps its ID. ``site`` is the leading letter
    of a name such as ``a_1.csv`` or ``B-2.CSV``, and null for any other name. Large files without a site are not
    read; their size is used in place of their content.
    """
    if not Files(spark, folder).exists(folder):
        raise MissingInputError(f"The landing folder {folder} is absent")
    all_files_df = _with_name_and_site(
        spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    )
    large_df = all_files_df.filter(F.col("length") > WHOLE_FILE_BYTES)
    unmatched_df = large_df.filter(F.isnull("site")).withColumn(
        "content", F.encode(F.col("length").cast("string"), "utf-8")
    )
    unsplit_df = all_files_df.filter(F.col("length") <= WHOLE_FILE_BYTES).union(
        unmatched_df
    )
    files_df = unsplit_df.select(
        F.xxhash64("file_name", "content").alias("file_id"),
        "site",
        "file_name",
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )
    if large_df.filter(F.isnotnull("site")).isEmpty():
        return LandedFiles(files_df)

    # Spark pushes down filters on file metadata, so excluded files are never opened.
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    text_df = _with_name_and_site(
        text_df.withColumn("path", F.col("_metadata.file_path"))
    )
    large_text_df = text_df.filter(
        (F.col("_metadata.file_size") > WHOLE_FILE_BYTES) & F.isnotnull("site")
    )
    return LandedFiles(files_df, _with_name_and_site(read_record_blocks(large_text_df)))


def _with_name_and_site(rows: DataFrame) -> DataFrame:
    file_name = F.substring_index("path", "/", -1)
    return rows.withColumns(
        {
            "file_name": file_name,
            "site": F.lower(extract_first_group(file_name, _LANDED_NAME)),
        }
    )
