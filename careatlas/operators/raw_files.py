"""Parse and audit landed CSV files, each with its own header."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.functions import csv_text
from careatlas.functions.text import null_to_empty
from careatlas.operators.joins import skew_aware_join
from careatlas.sources.schemas import get_column_aliases
from careatlas.sources.workspace import materialize
from careatlas.vocabulary import COORDINATES, LISTING_FIELDS


def deduplicate_new_files(
    files: DataFrame, loaded: DataFrame | None = None
) -> DataFrame:
    """Deduplicate files by ``file_id`` and exclude those already in ``loaded``.

    Duplicate and previously loaded files are detected from their ids alone. As long as those ids can be broadcast,
    only the content of duplicate files is shuffled.
    """
    file_ids = files.select("file_id", F.lit(False).alias("known"))
    if loaded is not None:
        file_ids = file_ids.union(loaded.select("file_id", F.lit(True)))
    delivery_counts = file_ids.groupBy("file_id").agg(
        F.count_if(~F.col("known")).alias("deliveries"), F.max("known").alias("known")
    )
    duplicate_ids = materialize(
        delivery_counts.filter(F.col("deliveries") + F.col("known").cast("int") > 1)
    )
    flagged = skew_aware_join(files, duplicate_ids, ["file_id"], spread_by="landed_at")
    unique_files = flagged.filter(F.isnull("known"))
    duplicate_files = flagged.filter(~F.col("known"))
    return unique_files.unionByName(duplicate_files.dropDuplicates(["file_id"])).select(
        *files.columns
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``content``, replacing it with ``header`` and ``records`` columns.

    Each record has a ``record_no``, ``values`` and, if invalid, a ``reason``. Repeated header rows are dropped. A file
    without a ``site`` is not parsed and yields a single bad record, numbered 0, whose value is the file name.
    """
    metadata_cols = [name for name in files.columns if name != "content"]
    has_site = F.isnotnull("site")
    placeholder_fields = F.lit(0).alias("record_no"), F.array("file_name").alias(
        "values"
    )
    rejected = F.array(
        F.struct(*placeholder_fields, F.lit("unknown_site").alias("reason"))
    )
    records = F.when(
        has_site, _validate_records(_drop_header_records(_split_lines()))
    ).otherwise(rejected)
    return (
        files.select(
            *metadata_cols,
            csv_text.records(null_to_empty(F.when(has_site, F.col("content")))).alias(
                "lines"
            ),
        )
        .withColumn("header", F.coalesce(csv_text.fields(F.get("lines", 0)), F.array()))
        .select(*metadata_cols, "header", records.alias("records"))
    )


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Parse large files that are split into blocks of records. Like ``parse_files``, but with one row per block.

    Only block metadata is grouped by file: the header, each block's record count excluding repeated headers, and a
    hash of its numbered records. ``file_id`` is derived from those hashes and the file name, so it is independent of
    block boundaries. If a file was delivered more than once, all but the lowest ``path`` are flagged ``is_repeat``.
    """
    line_hashes = F.transform(
        "lines", lambda line, index: F.xxhash64(F.col("before") + index, line)
    )
    digest = F.aggregate(
        line_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    tokenized = materialize(
        blocks.withColumns({"digest": digest, "lines": _split_lines()})
    )
    headers = (
        tokenized.filter(F.col("before") == 0)
        .select("path", F.get("lines", 0)["values"].alias("header"))
        .dropna()
    )
    with_header = (
        skew_aware_join(tokenized, materialize(headers), ["path"], spread_by="block")
        .withColumn("header", F.coalesce("header", F.array()))
        .withColumn("lines", _drop_header_records(F.col("lines"), F.col("before")))
    )

    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("before").rangeBetween(
        Window.unboundedPreceding, -1
    )
    block_metadata = (
        with_header.select(
            "path",
            "block",
            "before",
            "file_name",
            "digest",
            F.size("lines").alias("size"),
        )
        .withColumn(
            "n_earlier",
            F.coalesce(F.sum("size").over(preceding_window), F.lit(0)).cast("int"),
        )
        .withColumn(
            "file_id", F.xxhash64("file_name", F.bit_xor("digest").over(file_window))
        )
        .withColumn(
            "is_repeat",
            F.col("path") > F.min("path").over(Window.partitionBy("file_id")),
        )
        .select("block", "n_earlier", "file_id", "is_repeat")
    )
    with_metadata = skew_aware_join(
        with_header, materialize(block_metadata), ["block"], spread_by="block"
    )
    records = _validate_records(F.col("lines"), F.col("n_earlier")).alias("records")
    return with_metadata.select(
        "file_id", "site", "path", "block", "is_repeat", "header", records
    )


def select_new_blocks(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Drop blocks from duplicate deliveries and from files already in ``loaded``, without grouping blocks by file."""
    loaded_ids = (
        loaded.select("file_id")
        .distinct()
        .join(parsed.select("file_id").distinct(), "file_id")
    )
    flagged = skew_aware_join(
        parsed,
        materialize(loaded_ids.withColumn("known", F.lit(True))),
        ["file_id"],
        spread_by="block",
    )
    return flagged.filter(F.isnull("known") & ~F.col("is_repeat"))


def _split_lines() -> Column:
    def parse_line(line: Column, index: Column) -> Column:
        # An unclosed quote extends to the end of the file, so only the last record can have one.
        is_truncated = F.when(
            index == F.size("lines") - 1, csv_text.has_unclosed_quote(line)
        ).otherwise(False)
        return F.struct(
            csv_text.fields(line).alias("values"), is_truncated.alias("cut_off")
        )

    return F.transform("lines", parse_line)


def _drop_header_records(records: Column, line_offset: Column | int = 0) -> Column:
    def is_data_record(record: Column, index: Column) -> Column:
        return (index + line_offset > 0) & (
            record["cut_off"] | (record["values"] != F.col("header"))
        )

    return F.filter(records, is_data_record)


def _validate_records(records: Column, record_offset: Column | int = 0) -> Column:
    def validate_record(record: Column, index: Column) -> Column:
        n_fields = F.size(record["values"])
        n_expected = F.size("header")
        reason = (
            F.when(record["cut_off"], "unclosed_quote")
            .when(n_fields < n_expected, "too_few_fields")
            .when(n_fields > n_expected, "too_many_fields")
        )
        record_no = (index + record_offset + 1).alias("record_no")
        return F.struct(
            record_no, record["values"].alias("values"), reason.alias("reason")
        )

    return F.transform(records, validate_record)


def _explode_records(parsed: DataFrame) -> DataFrame:
    # inline_outer stops the optimizer from parsing each file a second time just to filter out empty ones.
    return parsed.select("file_id", "site", "header", F.inline_outer("records")).filter(
        F.isnotnull("record_no")
    )


def good_records(parsed: DataFrame) -> DataFrame:
    """Map valid records to the listing schema, using ``''`` for missing columns and the site as ``source``."""

    def extract_field(name: str) -> Column:
        values = (
            F.get("values", F.array_position("header", alias) - 1)
            for alias in get_column_aliases(name)
        )
        return F.coalesce(*values, F.lit(""))

    fields = (extract_field(name).alias(name) for name in LISTING_FIELDS)
    valid_records = _explode_records(parsed).filter(F.isnull("reason"))
    return valid_records.select(
        "file_id", "record_no", *fields, F.col("site").alias("source")
    )


def bad_records(parsed: DataFrame) -> DataFrame:
    """Return invalid records with their rejection reason and raw values."""
    return (
        _explode_records(parsed)
        .filter(F.isnotnull("reason"))
        .select("file_id", "record_no", "reason", "values")
    )


def with_record_counts(parsed: DataFrame) -> DataFrame:
    """Replace each file's ``records`` with ``good_records`` and ``bad_records`` counts."""
    bad_count = F.size(F.array_compact("records.reason")).cast("bigint")
    return parsed.withColumns(
        {"good_records": F.size("records") - bad_count, "bad_records": bad_count}
    ).drop("records")


def audit_files(files: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """Report delivery counts, good and bad record counts, and schema drift for each file, whole or in ``blocks``."""
    metadata_cols = ["file_id", "site", "header"]
    count_cols = ["good_records", "bad_records"]
    deliveries = with_record_counts(parse_files(files)).select(
        *metadata_cols, *count_cols
    )
    if blocks is not None:
        by_path = with_record_counts(parse_blocks(blocks)).groupBy(
            "path", *metadata_cols
        )
        deliveries = deliveries.union(by_path.agg(*map(F.sum, count_cols)).drop("path"))
    common_cols = [name for name in LISTING_FIELDS if name not in COORDINATES]
    expected_header = F.when(
        F.col("site") == "a", F.lit(list(LISTING_FIELDS))
    ).otherwise(F.lit([*common_cols, "source"]))
    audit_results = deliveries.select(
        "file_id",
        *count_cols,
        F.sort_array(F.array_except(expected_header, "header")).alias(
            "missing_columns"
        ),
        F.sort_array(F.array_except("header", expected_header)).alias("extra_columns"),
    )
    delivery_counts = audit_results.groupBy(*audit_results.columns).agg(
        F.count("*").alias("deliveries")
    )
    return delivery_counts.select("file_id", "deliveries", *audit_results.columns[1:])
