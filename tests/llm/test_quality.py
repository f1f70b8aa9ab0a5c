"""Tests that the quality classifier trains without leaking held-out labels and scores every document."""

import math
import re
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careatlas.llm import network, quality, queries
from careatlas.llm.word_vectors import (
    DIMENSIONS,
    NUM_HASH_BUCKETS,
    pooled,
    compute_word_vectors,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows, generate_text

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def scores(spark, sample):
    return (
        queries.quality_scores(spark, sample)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


def test_held_out_accuracy(spark, sample, scores):
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.index
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    labelled = (
        spark.read.parquet(f"{sample}/labels.parquet")
        .toPandas()
        .join(scores, on="doc_id")
    )
    held_out = labelled[labelled.held_out]
    assert (held_out.predicted == held_out.quality).mean() >= 0.95
    assert (held_out.predicted[held_out.quality == 0] == 0).mean() >= 0.8


def test_held_out_labels_do_not_affect_scores(spark, sample, scores, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    is_held_out = F.col("doc_id").isin(scores.index[scores.held_out].tolist())
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = spark.read.parquet(f"{sample}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    new_scores = (
        queries.quality_scores(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert new_scores.score.tolist() == pytest.approx(scores.score.tolist())


def test_words_with_same_context_have_similar_vectors(spark):
    docs_df = documents(
        spark,
        list(
            enumerate(["the cat sleeps", "the dog sleeps", "prices rose sharply"] * 5)
        ),
    )
    vectors = compute_word_vectors(docs_df)
    cat, dog, rose = pooled(pa.array(["cat", " dog\n", "rose"]), vectors)[
        :, :DIMENSIONS
    ]
    assert cat @ dog > 0.7 and abs(cat @ rose) < 0.5
    assert np.array_equal(vectors, compute_word_vectors(docs_df.repartition(5)))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    classifier = network.fit(features[:2000], labels[:2000])
    assert (
        (classifier.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.95


def test_handles_edge_case_rows_and_labels(spark, output):
    good_rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(1000, 1040)]
    junk_rows = [
        (doc_id, generate_text(doc_id, 100).upper().replace(" ", "!! "))
        for doc_id in range(2000, 2040)
    ]
    labels = [
        *((doc_id, 1) for doc_id, _ in good_rows[:30]),
        *((doc_id, 0) for doc_id, _ in junk_rows[:30]),
    ]
    edge_case_labels = [
        (None, 1),
        (1035, None),
        (1036, 7),
        (500, 0),
        (500, 1),
        (123_456, 1),
        labels[0],
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + good_rows + junk_rows)
    model = quality.train(
        docs_df,
        spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA),
        training_rows=50,
    )

    scored_rows = docs_df.select("doc_id", "text", model.score(spark)).collect()
    assert sorted_rows(row[:2] for row in scored_rows) == sorted_rows(
        EDGE_CASE_ROWS + good_rows + junk_rows
    )
    assert all(0 <= score <= 1 for _, _, score in scored_rows)
    assert (
        len(
            {
                round(score, 9)
                for _, text, score in scored_rows
                if text in (None, "", " ")
            }
        )
        == 1
    )
    model.save(spark, output)
    accepted_df = quality.QualityModel.load(spark, output).accepted(docs_df, 0.3)
    assert accepted_df.dtypes == docs_df.dtypes
    assert {row.doc_id for row in accepted_df.collect()} & set(
        range(1000, 3000)
    ) == set(range(1000, 1040))


def hash_word_indices(text: str | None) -> list[int]:
    words = re.findall(
        rb"[A-Za-z\x80-\xff]+|\d+|[^\sA-Za-z\d\x80-\xff]+", (text or "").encode()
    )
    return [zlib.crc32(word) % NUM_HASH_BUCKETS for word in words]


def naive_vectors(texts: list[str | None], index_vectors: np.ndarray) -> np.ndarray:
    """Compute reference word vectors by random indexing, looping over adjacent word pairs."""
    contexts = np.zeros(index_vectors.shape)
    for left, right in (
        pair for text in texts for pair in pairwise(hash_word_indices(text))
    ):
        contexts[left] += index_vectors[right]
        contexts[right] += index_vectors[left]
    return index_vectors + [
        context / (math.hypot(*context) or 1) for context in contexts
    ]


def naive_score(
    text: str | None, vectors: np.ndarray, classifier: network.Network
) -> float:
    """Compute a reference score with unvectorized pooling and a forward pass through both layers."""
    indices = hash_word_indices(text)
    zeros = np.zeros(DIMENSIONS)
    pools = (
        sum((vectors[i] / len(indices) for i in pool), zeros)
        for pool in (indices, set(indices))
    )
    features = [
        *(value for pool in pools for value in pool),
        math.log(1 + len(indices)),
    ]
    inputs = [
        max(-6, min(6, (x - mean) / scale))
        for x, mean, scale in zip(features, classifier.mean, classifier.spread)
    ]
    activations = [
        max(0, math.sumprod([*inputs, 1], weights)) for weights in classifier.hidden.T
    ]
    return (
        1
        + math.tanh(
            math.sumprod([*activations, 1], classifier.output)
            / classifier.temperature
            / 2
        )
    ) / 2


def test_vectors_and_scores_match_reference_implementation(spark, no_docs):
    good_rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(1000, 1020)]
    rows = [
        *EDGE_CASE_ROWS,
        *good_rows,
        *(
            (-doc_id, text.replace(" ", " 1! ", doc_id % 7))
            for doc_id, text in good_rows
        ),
    ]
    labels = [
        (sign * doc_id, int(sign > 0)) for doc_id, _ in good_rows for sign in (1, -1)
    ]
    docs_df = documents(spark, rows)
    model = quality.train(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))

    # An empty corpus provides no context, so its word vectors are just the index vectors.
    vectors = naive_vectors([text for _, text in rows], compute_word_vectors(no_docs))
    assert np.allclose(model.vectors, vectors, atol=1e-6)
    for text, score in docs_df.select("text", model.score(spark)).collect():
        assert score == pytest.approx(
            naive_score(text, vectors, model.network), abs=1e-4
        )


def test_scores_default_to_one_half_without_labels(spark, odd_docs, no_docs):
    model = quality.train(no_docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert {score for score, in odd_docs.select(model.score(spark)).collect()} == {0.5}
    assert model.accepted(no_docs, 0.3).collect() == []
