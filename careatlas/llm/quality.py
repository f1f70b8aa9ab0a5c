"""A quality classifier: random-indexing word vectors, pooled per document, feed a calibrated two-layer network."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.llm import network
from careatlas.llm.arrays import to_binary_array, flatten
from careatlas.llm.documents import texts, sanitize_text
from careatlas.llm.word_vectors import N_FEATURES, pooled, compute_word_vectors
from careatlas.sources.files import Files
from careatlas.sources.workspace import materialize, ship_library

TRAINING_ROWS = 40_000


@dataclass(frozen=True)
class QualityModel:
    """Fixed-size word vectors and network weights. Scores depend only on the input text."""

    vectors: np.ndarray
    network: network.Network

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for the full text. Nulls and texts with no words all get the same score."""
        predict_proba = self.network.probabilities
        return _apply_to_features(
            spark,
            self.vectors,
            lambda features: pa.array(predict_proba(features)),
            "double",
            text,
        )

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``threshold``, keeping all columns. Requires no shuffle."""
        return docs.filter(self.score(docs.sparkSession) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single ``.npz`` file to any filesystem that Spark can access."""
        buffer = BytesIO()
        np.savez(buffer, vectors=self.vectors, **asdict(self.network))
        Files(spark, path).write_bytes(path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        arrays = dict(np.load(BytesIO(Files(spark, path).read_bytes(path))))
        return cls(arrays.pop("vectors"), network.Network(**arrays))


def train(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all ``docs``, and the network on those with a ``label`` of 0 or 1, joined on ``doc_id``.

    The network is fitted on at most ``training_rows`` labelled documents, sampled by a hash of their id, which bounds
    the data that is broadcast and collected. Null, conflicting and unmatched labels are ignored, and duplicate rows
    count once. If either class is missing, as with empty input, all scores are the same: see ``network.fit``.
    """
    docs, vectors = texts(docs), compute_word_vectors(docs)
    valid_labels = labels.select(F.col("doc_id").cast("bigint"), "label").filter(
        F.col("label").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_key)
        .limit(training_rows)
    )

    def serialize_features(matrix: np.ndarray) -> pa.Array:
        return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * N_FEATURES)

    features = _apply_to_features(
        docs.sparkSession, vectors, serialize_features, "binary", "text"
    ).alias("features")
    examples = docs.join(F.broadcast(materialize(sampled_labels)), "doc_id").select(
        "doc_id", "label", features
    )
    # Deduplicate by doc_id so the training_rows limit holds even when different texts share an id.
    sample = (
        examples.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    values, _ = flatten(sample["features"].combine_chunks(), np.dtype(np.float32))
    return QualityModel(
        vectors,
        network.fit(values.reshape(-1, N_FEATURES), sample["label"].to_numpy(), seed),
    )


def _apply_to_features(
    spark: SparkSession,
    vectors: np.ndarray,
    func: Callable[[np.ndarray], pa.Array],
    return_type: str,
    text: Column | str,
) -> Column:
    """Apply ``func`` to the pooled word vectors of each text in an Arrow UDF."""
    ship_library(spark)
    broadcast_vectors = spark.sparkContext.broadcast(vectors)

    def process_batch(text_batch: pa.Array) -> pa.Array:
        return func(pooled(text_batch, broadcast_vectors.value))

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into every expression that uses the column.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_text(text)
    )
