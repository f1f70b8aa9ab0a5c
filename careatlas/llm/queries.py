"""Queries that run each operator with its production settings on a full table in ``data_dir``."""

import logging
import secrets
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.llm import (
    bpe,
    chat,
    exact_dedup,
    packing,
    pseudonyms,
    quality,
    simhash,
    token_counts,
    token_store,
)
from careatlas.llm.arrays import ID_DTYPE
from careatlas.llm.decontamination import compute_contamination
from careatlas.llm.inverted_index import PositionalIndex
from careatlas.llm.merkle import build_manifest
from careatlas.llm.tokenizer import Vocabulary
from careatlas.sources.sizing import spread
from careatlas.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

CONTEXT_TOKENS = 1024
STORE_END_ID = 2
PACKING_END_ID = 0
QUALITY_THRESHOLD = 0.3
INSTRUCTION_LIMITS = packing.PackingLimits(
    tokens=CONTEXT_TOKENS, segments=8, loss_tokens=CONTEXT_TOKENS // 2
)

SECRET_CONFIG_KEY = "spark.careatlas.pseudonyms.secret"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"))


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus to a compressed token store and read back each document's offset, token count and checksum."""
    store_dir = f"{resolve_output_folder(spark, output)}/tokens"
    token_store.write_tokens(
        read_documents(spark, data_dir), store_dir, Vocabulary.load(), STORE_END_ID
    )
    n_tokens = (F.length("ids") / ID_DTYPE.itemsize).cast("bigint").alias("n_tokens")
    stored_df = token_store.read_documents(spark, store_dir)
    return stored_df.select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = token_counts.count_tokens(
        read_documents(spark, data_dir), Vocabulary.load()
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the Spark config, or a random per-application secret that is never exposed."""
    return spark.conf.get(SECRET_CONFIG_KEY, None) or _generate_secret(
        spark.sparkContext.applicationId
    )


@cache
def _generate_secret(application: str) -> str:
    log.warning(
        "%s is not set: the pseudonyms of %s can't be undone or reproduced",
        SECRET_CONFIG_KEY,
        application,
    )
    return secrets.token_hex(32)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with pseudonyms and list the findings."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    pseudonymized_df = pseudonyms.pseudonymize(
        docs, get_pseudonym_secret(spark), findings="findings"
    )
    return pseudonymized_df.withColumn("n_findings", F.size("findings").cast("bigint"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


# DuckDB SQL equivalent of ``exact_duplicate_groups``.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY text)
"""


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train on ``docs`` with the ``quality`` column of the ``labels`` table, holding out 20% for evaluation."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col("quality").alias("label")
    )
    return quality.train(docs, labels_df.filter(~_is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and its holdout flag."""
    docs = read_documents(spark, data_dir)
    score = train_quality_model(spark, docs, data_dir).score(spark)
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its connected component of near duplicates."""
    components_df = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pack_into_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into context-length sequences and return each piece's position, ``ids`` and checksum."""
    limits = packing.PackingLimits(tokens=CONTEXT_TOKENS, loss_tokens=CONTEXT_TOKENS)
    pieces_df = packing.pieces(
        packing.pack_documents(docs, Vocabulary.load(), PACKING_END_ID, limits)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return pack_into_pieces(read_documents(spark, data_dir)).drop("ids")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format and pack ``conversations``, capping loss tokens at half a sequence, and return each piece's position."""
    formatted_df = chat.format_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )
    sequences_df = packing.pack_conversations(
        formatted_df, Vocabulary.load(), INSTRUCTION_LIMITS
    )
    pieces_df = sequences_df.select(
        F.inline("segments"), "sequence_id", "n_tokens", "n_loss_tokens"
    )
    return pieces_df.withColumnsRenamed(
        {"doc_id": "conv_id", "doc_tokens": "conv_tokens"}
    )


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the tokenizer and return digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load()
    encoded_df = bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        "ids",
    )
    return (
        bpe.decode(encoded_df, vocabulary)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word overlap with the ``benchmark`` table and the benchmark items it matches."""
    index = PositionalIndex.build(read_documents(spark, data_dir))
    contamination_df = compute_contamination(
        index, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    summary_cols = F.size("item_ids").cast("bigint").alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *summary_cols, "contaminated"
    )


# DuckDB SQL equivalent of ``contaminated_documents``.
CONTAMINATED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[place:place + 9] FOR place IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS start,
           unnest([words[place:place + size - 1] FOR place IN generate_series(1, len(words))]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM places JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def verify_against_manifest(
    published_df: DataFrame, received_df: DataFrame
) -> DataFrame:
    """Build the manifest of ``published_df`` and verify each document in ``received_df`` with its Merkle proof."""
    sibling_hashes = F.array_join(
        F.transform("proof", lambda step: F.concat(step["left"], step["right"])), ""
    )
    results_df = (
        build_manifest(published_df)
        .verify(received_df)
        .withColumn("proof_sha256", F.sha2(sibling_hashes, 256))
    )
    return results_df.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )
