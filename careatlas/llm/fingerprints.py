"""Document fingerprints using improved consistent weighted sampling (Ioffe, ICDM 2010).

A text is split on ASCII whitespace and ASCII-lowercased, and each term is weighted by 1 + ln(term frequency). The
probability that a sample matches between two texts equals their generalized Jaccard similarity: the sum of the minimum
weights divided by the sum of the maximum weights. A fingerprint is a sequence of these samples, 32 bits each.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.llm.arrays import (
    ID_DTYPE,
    to_binary_array,
    iter_balanced_ranges,
    flatten,
)
from careatlas.llm.documents import sanitize_text
from careatlas.sources.workspace import ship_library

NUM_SAMPLES = 128

_TEXT_BYTES_PER_BATCH = 6 << 20


def with_fingerprints(
    df: DataFrame,
    columns: Mapping[str, str] | None = None,
    n_samples: int = NUM_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Add or replace a binary ``fingerprint`` of the full ``text``, or one per output-to-input entry in ``columns``.

    A fingerprint depends only on the text, so equal texts have equal fingerprints in any table and no shuffle is
    needed. Multiple columns, such as revisions of a document, share the random draws for their terms. A null, empty or
    blank text has an all-zero fingerprint. All rows, including duplicates, and other columns are kept; no id is needed.
    """
    ship_library(df.sparkSession)
    columns = columns or {"fingerprint": "text"}

    def compute_fingerprints(*texts: pa.Array) -> pa.Array:
        signatures = np.zeros((len(texts[0]), len(texts), n_samples), ID_DTYPE)
        for start, stop in iter_balanced_ranges(
            sum(flatten(column)[1] for column in texts), _TEXT_BYTES_PER_BATCH
        ):
            encoded = pa.concat_arrays(
                [column[start:stop] for column in texts]
            ).dictionary_encode()
            indices = encoded.indices.to_numpy().reshape(len(texts), -1).T
            signatures[start:stop] = _compute_signatures(
                encoded.dictionary, n_samples, seed
            )[indices]
        return to_binary_array(
            signatures.ravel(), np.arange(len(signatures) + 1) * len(texts) * n_samples
        )

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into every expression that uses a fingerprint.
    packed = F.arrow_udf(compute_fingerprints, "binary").asNondeterministic()(
        *map(sanitize_text, columns.values())
    )
    packed_col = next(iter(columns))
    n_bytes = n_samples * ID_DTYPE.itemsize
    output_cols = {
        name: F.substring(packed_col, 1 + i * n_bytes, n_bytes)
        for i, name in enumerate(columns)
    }
    return df.withColumn(packed_col, packed).withColumns(output_cols)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints.

    The standard error is at most 0.5 / sqrt(n_samples). Two texts with no words score 1; null input returns null.
    """
    sample_bytes = ID_DTYPE.itemsize
    positions = F.sequence(
        F.lit(1), F.length(F.least(left, right)), F.lit(sample_bytes)
    )
    matches = F.filter(
        positions,
        lambda pos: F.substring(left, pos, sample_bytes)
        == F.substring(right, pos, sample_bytes),
    )
    return F.when(
        F.length(left) == F.length(right), F.size(matches) / F.size(positions)
    )


def _compute_signatures(texts: pa.Array, n_samples: int, seed: int) -> np.ndarray:
    """Compute signatures by drawing each sample once per distinct weighted term and taking each text's minimum draw."""
    text_ids, term_ids, hashes, log_weights = _extract_weighted_terms(texts, seed)
    nonempty_ids, starts = np.unique(text_ids, return_index=True)
    signatures = np.zeros((len(texts), n_samples), ID_DTYPE)
    # Positive floats sort like their bit patterns, so the minimum of a packed (draw, term) value also gives the argmin.
    draws = np.empty(len(hashes), [("term", "<u4"), ("draw", "<f4")])
    draws["term"] = np.arange(len(hashes))
    salts = _splitmix64(np.arange(1, 2 * n_samples + 1, dtype=np.uint64)).reshape(
        n_samples, 2
    )
    for sample, (step_salt, scale_salt) in enumerate(salts if len(term_ids) else ()):
        step, phase = _sample_gamma(hashes ^ step_salt)
        scale, _ = _sample_gamma(hashes ^ scale_salt)
        level = np.floor(log_weights / step + phase)
        draws["draw"] = scale * np.exp(step * (phase - level - 1))
        min_terms = np.minimum.reduceat(draws.view("<i8").take(term_ids), starts).view(
            draws.dtype
        )["term"]
        signatures[nonempty_ids, sample] = (
            _splitmix64(hashes[min_terms] + level[min_terms].astype(np.uint64)) >> 32
        )
    return signatures


def _extract_weighted_terms(
    texts: pa.Array, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel text and term indices sorted by text, and each (word, count) term's hash and log weight."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(token_lists.flatten(), "")
    words = token_lists.flatten().filter(is_word).dictionary_encode()
    text_ids = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    text_word_keys, counts = np.unique(
        text_ids << 32 | words.indices.to_numpy(), return_counts=True
    )
    terms = pa.array(counts << 32 | text_word_keys & 0xFFFFFFFF).dictionary_encode()
    term_counts, term_words = np.divmod(terms.dictionary.to_numpy(), 1 << 32)
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(word, seed) for word in vocabulary], np.uint64
    )
    log_weights = np.log1p(np.log(term_counts)).astype(np.float32)
    return (
        text_word_keys >> 32,
        terms.indices.to_numpy().astype(np.intp),
        hashes[term_words],
        log_weights,
    )


def _sample_gamma(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a Gamma(2, 1) variate per key, as the sum of two exponentials, and the ratio of the first to that sum.

    The ratio is uniform on (0, 1) and independent of the sum.
    """
    uniform = (
        (_splitmix64(keys).view(np.uint32) >> 9).view(np.int32).astype(np.float32) + 0.5
    ) * 2.0**-23
    exponential = -np.log(uniform)
    total = exponential[::2] + exponential[1::2]
    return total, exponential[::2] / total


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, using its published constants."""
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
    return keys ^ keys >> 31
