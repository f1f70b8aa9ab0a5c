"""Pipeline from raw documents to packed training sequences: filter, deduplicate, pseudonymize and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. Every stage except the last preserves the columns of ``docs``. See each stage's operator for how it
handles null texts, null IDs, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.llm import exact_dedup, pseudonyms, queries, simhash
from careatlas.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table."""
    return queries.train_quality_model(spark, docs, sf_dir).accepted(
        docs, queries.QUALITY_THRESHOLD
    )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the first of each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``, since replacing a month name can change the length."""
    pseudonymized_df = pseudonyms.pseudonymize(
        docs, queries.get_pseudonym_secret(spark)
    )
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return pseudonymized_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents. Return one row per piece with its token IDs, in sequence and position order."""
    return queries.pack_into_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", deduplicate_exact),
    ("near_dedup", deduplicate_near),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
