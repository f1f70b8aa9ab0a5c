"""Serving layout for the practitioner directory, clustered so that a query for one town reads only a few files.

A filter on ``lower(ville)`` can't be pushed down to the scan, so the store adds lowercase town and specialty columns
and is range-partitioned by them. A large town spans several files, while small towns share one. A small index maps
each town and specialty to its files. A query opens only those files, and Parquet statistics then skip the pages of
other towns.

Every town has most specialties, so a query by specialty alone would open nearly every file. Use a store clustered
``BY_SPECIALTY`` for those queries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careatlas.sources.files import Files
from careatlas.sources.stored import CommitLog
from careatlas.sources.tables import MissingInputError

KEYS = {"town_key": "ville", "specialty_key": "specialite_clean"}
BY_TOWN = tuple(KEYS)
BY_SPECIALTY = tuple(reversed(KEYS))

# Even a small dataset is split into MIN_FILES files, provided each gets at least MIN_ROWS_PER_FILE rows.
MIN_FILES = 32
MIN_ROWS_PER_FILE = 250
TARGET_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class LookupStore:
    """A committed version of a lookup store."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        directory_df: DataFrame,
        path: str,
        rows_per_file: int = TARGET_ROWS_PER_FILE,
        cluster_by: Sequence[str] = BY_TOWN,
    ) -> "LookupStore":
        """Write a new version with up to about ``rows_per_file`` rows per file. Readers see it only once committed."""
        if rows_per_file < 1:
            raise ValueError(f"A file holds at least one row, not {rows_per_file}")
        spark = directory_df.sparkSession
        n_rows = directory_df.count()
        rows_per_file = min(rows_per_file, max(n_rows // MIN_FILES, MIN_ROWS_PER_FILE))
        keyed_df = directory_df.withColumns(
            {key: F.lower(column) for key, column in KEYS.items()}
        )
        clustered_df = keyed_df.repartitionByRange(
            n_rows // rows_per_file + 1, *cluster_by, "row_id"
        ).sortWithinPartitions(*cluster_by)
        with CommitLog(spark, path).new() as folder:
            # Range boundaries are sampled, so cap the file size in case the sample is unrepresentative.
            clustered_df.write.option("maxRecordsPerFile", 2 * rows_per_file).parquet(
                f"{folder}/rows"
            )
            written_df = spark.read.schema(keyed_df.schema).parquet(f"{folder}/rows")
            index_df = written_df.groupBy(
                *KEYS, F.col("_metadata.file_name").alias("file")
            ).agg(
                F.count("*").alias("n_rows"),
                F.min("row_id").alias("first_row_id"),
                F.max("row_id").alias("last_row_id"),
            )
            index_df.orderBy(*cluster_by).write.parquet(f"{folder}/index")
            Files(spark, folder).write_json(
                f"{folder}/schema.json", keyed_df.schema.jsonValue()
            )
        return cls(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LookupStore":
        commits = CommitLog(spark, path).commits
        if not commits:
            raise MissingInputError(f"No lookup store has been built in {path}")
        return cls(spark, commits[-1].folder)

    def request(
        self, town: str | None = None, specialty: str | None = None
    ) -> DataFrame:
        """Return rows matching the optional town and specialty filters. Ignores case, but not accents or spaces."""
        predicate = (
            F.lit(True) if town is None else F.col("town_key") == F.lower(F.lit(town))
        )
        if specialty:
            predicate &= F.col("specialty_key") == F.lower(F.lit(specialty))
        files = self._index().filter(predicate).select("file").distinct().collect()
        schema = StructType.fromJson(
            Files(self.spark, self.folder).read_json(f"{self.folder}/schema.json")
        )
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/rows/{row.file}" for row in files)
        )
        return df.filter(predicate).drop(*KEYS)

    def towns(self) -> DataFrame:
        """Return per-town statistics and the number of files and rows a query scans, using only the index."""
        index_df = self._index().withColumn(
            "file_rows", F.sum("n_rows").over(Window.partitionBy("file"))
        )
        town_stats_df = index_df.groupBy("town_key").agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("specialty_key").alias("n_specialties"),
            F.min("first_row_id").alias("first_row_id"),
            F.max("last_row_id").alias("last_row_id"),
        )
        files_df = index_df.select("town_key", "file", "file_rows").distinct()
        scan_costs_df = files_df.groupBy("town_key").agg(
            F.count("*").alias("files_read"), F.sum("file_rows").alias("rows_read")
        )
        total_files = self._index().agg(F.count_distinct("file")).scalar()
        return town_stats_df.join(scan_costs_df, "town_key").withColumn(
            "files_total", total_files
        )

    def filters(self) -> DataFrame:
        """Return ``total`` matches and scan cost per town and specialty ('' is a wildcard), using only the index."""
        index_df = self._index().withColumn(
            "file_rows", F.sum("n_rows").over(Window.partitionBy("file"))
        )
        for key in KEYS:
            index_df = index_df.withColumn(
                key, F.explode(F.array_distinct(F.array(F.lit(""), key)))
            )
        files_df = index_df.groupBy(*KEYS, "file", "file_rows").agg(
            F.sum("n_rows").alias("n_rows")
        )
        return files_df.groupBy(*KEYS).agg(
            F.sum("n_rows").alias("total"),
            F.count("*").alias("files_read"),
            F.sum("file_rows").alias("rows_read"),
        )

    def _index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/index")
