"""A byte-level BPE vocabulary, with helpers that split text at boundaries that preserve its token ids.

All token ids come from the ``tokenizers`` library. This module only avoids re-encoding repeated words.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from careatlas.llm.arrays import (
    ID_DTYPE,
    to_binary_array,
    flatten,
    concat_runs,
    sizes_to_offsets,
    slice_batches,
    split_runs,
)

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
TEXT_BYTES_PER_BATCH = 6 << 20

# Byte-level BPE pre-tokenization pattern (Radford et al., 2019), in Java regex syntax.
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_PRE_TOKEN_PATTERN = rf" ?\p{{L}}+|'(?:[stmd]|re|ve|ll)| ?\p{{N}}+| ?[^{_WHITESPACE_PATTERN}\p{{L}}\p{{N}}]+|{_WHITESPACE_PATTERN}+(?![^{_WHITESPACE_PATTERN}])|{_WHITESPACE_PATTERN}+"

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

_WORDS_PER_CALL = 256
_REMEMBERED_BYTES = 40 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. It is serialized with each task, so executors don't need the file."""

    definition: str = field(repr=False)
    added_tokens: tuple[str, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        )
        definition = path.read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a plain byte-level BPE, so its words can't be encoded on their own"
            )
        return cls(
            definition, tuple(token["content"] for token in config["added_tokens"])
        )

    def pieces(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        return _get_encoder(self).pieces()

    def pre_tokens(self, text: Column) -> Column:
        """Split text into pre-tokens, the words that BPE encodes independently.

        Text containing an added token, or a code point unassigned in the JVM's Unicode version, is split only at
        spaces, and ``tokenizers`` splits the parts further. Both paths produce the same token ids.
        """
        fallback_pattern = "|".join([r"\p{Cn}", *map(re.escape, self.added_tokens)])
        first_chars = "".join(re.escape(token[0]) for token in self.added_tokens)
        space_split = F.split(text, f"(?= [^{_WHITESPACE_PATTERN}{first_chars}])")
        return F.when(text.rlike(fallback_pattern), space_split).otherwise(
            F.regexp_extract_all(text, F.lit(_PRE_TOKEN_PATTERN), 0)
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word independently, returning token ids as little-endian 32-bit integers."""
        return _get_encoder(self).encode_words(words)

    def count_pieces(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word when encoded independently."""
        return _get_encoder(self).count_pieces(words)

    def piece_sizes(self) -> np.ndarray:
        """Return the byte length of each token, indexed by token id."""
        return _get_encoder(self).piece_sizes

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each full text, returning token ids as little-endian 32-bit integers."""
        return _get_encoder(self).encode_texts(texts)

    def encode_documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[pa.RecordBatch]:
        """Map (``doc_id``, ``text``) to (``doc_id``, ``ids``): little-endian token ids followed by ``end_id``."""
        for batch in slice_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            ids, offsets = flatten(self.encode_texts(batch["text"]), ID_DTYPE)
            terminated_ids = to_binary_array(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            chr(code_point) in model["vocab"] for code_point in _build_byte_decoder()
        )
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


def _build_byte_decoder() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes map to themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = (byte for byte in range(256) if byte not in printable)
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))


class _Encoder:
    """A per-process tokenizer instance with a size-bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(vocabulary.definition)
        self._library.no_truncation()
        self._library.no_padding()
        self.piece_sizes = np.array([len(piece) for piece in self.pieces()])
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(ord(token[0]) for token in vocabulary.added_tokens),
            ]
        ] = False
        self._words = self._ids = pa.array([], pa.binary())

    def pieces(self) -> list[bytes]:
        byte_decoder = _build_byte_decoder()
        tokens = map(
            self._library.id_to_token,
            range(max(self._library.get_vocab().values()) + 1),
        )
        return [
            (token or "").translate(byte_decoder).encode("latin-1") for token in tokens
        ]

    def count_pieces(self, words: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(len, self._encodings(words, _WORDS_PER_CALL)), ID_DTYPE, len(words)
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Concatenate words that BPE can't merge across, encode them together, and split the ids by byte offset."""
        content, offsets = flatten(words)
        can_concat = np.append(self._word_starts(content), False)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        can_concat[::_WORDS_PER_CALL] = False
        chunks = to_binary_array(content, offsets[np.append(~can_concat, True)])
        ids = np.concatenate(
            [
                np.empty(0, ID_DTYPE),
                *(
                    np.array(encoding.ids, ID_DTYPE)
                    for encoding in self._encodings(chunks, 16)
                ),
            ]
        )
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self.piece_sizes[ids]), offsets)
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        content, offsets = flatten(texts)
        words, word_offsets = split_runs(content, offsets, self._word_starts(content))
        return concat_runs(
            self._recall(words.dictionary).take(words.indices), word_offsets
        )

    def _encodings(self, texts: pa.Array, batch_size: int) -> Iterator:
        for start in range(0, len(texts), batch_size):
            batch = texts.slice(start, batch_size).cast(pa.string()).to_pylist()
            yield from self._library.encode_batch_fast(batch, add_special_tokens=False)

    def _word_starts(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces before a visible character, which always start a pre-token."""
        is_start = content == ord(" ")
        is_start[-1:] = False
        space_indices = np.flatnonzero(is_start)
        is_start[space_indices] = self._opens_word[content[space_indices + 1]]
        return is_start

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only cache misses.

        A full cache evicts its newest entries, since frequent words tend to appear early.
        """
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self.encode_words(uncached_words)])
        self._words, self._ids = pa.concat_arrays([self._words, uncached_words]), ids
        return ids.take(cache_indices)


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)
