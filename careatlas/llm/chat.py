"""Format conversations for training with a compiled chat template, and parse the formatted text back into turns."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careatlas.llm.documents import map_batches, sanitize_text
from careatlas.llm.templates import compile_template
from careatlas.operators.joins import skew_aware_join
from careatlas.operators.ordering import with_positions
from careatlas.sources.workspace import materialize, materialize_with_metrics

TURNS_PER_PART = 512

_ROWS_PER_BATCH = 1024
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)

_PART_SCHEMA = (
    "part bigint, text string, loss_spans array<struct<start: bigint, stop: bigint>>"
)
_DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
                    formatted_chars bigint"""


@dataclass(frozen=True)
class ChatFormat:
    """A chat ``template`` with its ``constants``, reserved control strings (``controls``) and parsing pattern.

    ``turn_pattern`` is a regular expression that matches one formatted turn, with named groups ``role`` and ``text``.
    """

    template: str
    controls: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, str | int | bool] = field(default_factory=dict)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs at least two characters, and no backslash"
            )

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        prefix_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join([r"\\", *prefix_patterns]), re.IGNORECASE)

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string (case-insensitive)."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def read_turns(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse formatted text into unescaped (role, text) turns."""
        matches = re.finditer(self.turn_pattern, formatted_text, re.DOTALL)
        return [
            (self.unescape(match["role"]), self.unescape(match["text"]))
            for match in matches
        ]


ROLE_HEADER_FORMAT = ChatFormat(
    template=r"""
        {{- bos -}}
        {%- for message in messages -%}
            {{- '<|' + message.role + '|>\n' -}}
            {%- if message.role == 'assistant' -%}
                {%- generation -%}{{- message.text -}}{%- endgeneration -%}
            {%- else -%}
                {{- message.text -}}
            {%- endif -%}
            {{- eos + '\n' -}}
        {%- endfor -%}
        {%- if add_generation_prompt -%}{{- '<|assistant|>\n' -}}{%- endif -%}
    """,
    controls=("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]"),
    turn_pattern=r"<\|(?P<role>.*?)\|>\n(?P<text>.*?)</s>\n",
    constants={"bos": "<s>", "eos": "</s>", "add_generation_prompt": False},
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = ROLE_HEADER_FORMAT,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    Each span (``start``, ``stop``) is a range of code points inside the template's generation markers. Roles and texts
    are escaped to prevent control string injection. A conversation with more than ``part_turns`` turns is never
    collected in one task: it is split into ``n_parts`` parts, numbered from 0, which concatenate to the full text.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then by role and text.
    Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored. Texts are never truncated, and empty input returns no rows.
    """
    render = compile_template(chat_format.template, chat_format.constants)

    def render_parts(parts: Iterable[dict]) -> Iterator[dict]:
        for part in parts:
            escaped = [
                (chat_format.escape(turn["role"]), chat_format.escape(turn["text"]))
                for turn in part["turns"]
            ]
            n_turns = part["n_turns"] or len(escaped)
            output = render(escaped, part["part"] * part_turns, n_turns)
            n_parts = -(-n_turns // part_turns)
            yield part | {
                "text": "".join(output.parts),
                "loss_spans": output.spans,
                "n_parts": n_parts,
            }

    return _map_rows(
        _split_into_parts(turns_df, part_turns),
        render_parts,
        f"conv_id bigint, {_PART_SCHEMA}, n_parts bigint",
    )


def compute_conversation_digests(
    formatted_df: DataFrame, chat_format: ChatFormat = ROLE_HEADER_FORMAT
) -> DataFrame:
    """Hash each conversation using only its formatted text and spans, to verify that formatting is lossless.

    ``turns_sha256`` covers the role and text of all ``n_turns`` turns, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text of all spans, and ``formatted_chars`` counts all code points. Parts must be
    hashed in order, so a multi-part conversation is streamed through one task, one part at a time. Single-part
    conversations are hashed map-side, without shuffling their text.
    """

    def compute_digests(rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            for part in parts:
                text, turns = part["text"], chat_format.read_turns(part["text"])
                loss_text = "".join(
                    chat_format.unescape(text[span["start"] : span["stop"]])
                    for span in part["loss_spans"]
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                for name, value in zip(counts, (turns, loss_text, text)):
                    counts[name] += len(value)
            yield dict(
                counts,
                conv_id=conv_id,
                turns_sha256=turns_hash.hexdigest(),
                loss_sha256=loss_hash.hexdigest(),
            )

    def digest_single_part_rows(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            yield from compute_digests([row]) if row.get("n_parts") == 1 else [row]

    partial_df = _map_rows(
        formatted_df, digest_single_part_rows, f"{_DIGEST_SCHEMA}, {_PART_SCHEMA}"
    )
    partial_df, n_pending = materialize_with_metrics(
        partial_df, F.count_if(F.isnull("n_turns"))
    )
    digests_df = partial_df.where(F.isnotnull("n_turns")).drop(
        "part", "text", "loss_spans"
    )
    if not n_pending:
        return digests_df
    sorted_df = (
        partial_df.where(F.isnull("n_turns"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return digests_df.union(_map_rows(sorted_df, compute_digests, _DIGEST_SCHEMA))


def _split_into_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Collect the sorted ``turns`` of each ``part``. ``n_turns`` is the conversation length, or null if single-part."""
    sort_keys = F.col("turn").isNull().alias("unnumbered"), F.col("turn")
    keyed_df = turns_df.select(
        # Wrap the id in a struct to make the join null-safe.
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias(
            "conversation"
        ),
        F.struct(
            *sort_keys,
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        ).alias("turn"),
    )
    counts_df = keyed_df.groupBy("conversation").agg(F.count("*").alias("n_turns"))
    joined_df = skew_aware_join(
        keyed_df,
        materialize(counts_df.where(F.col("n_turns") > part_turns)),
        ["conversation"],
        spread_by="turn",
    )
    single_part_df = joined_df.where(F.col("n_turns").isNull()).withColumn(
        "position", F.lit(0)
    )
    multi_part_df = with_positions(
        joined_df.where(F.col("n_turns").isNotNull()),
        ["turn"],
        ["conversation"],
        "position",
    )
    part = F.floor(F.col("position") / part_turns).alias("part")
    grouped = single_part_df.unionByName(multi_part_df).groupBy(
        "conversation.conv_id", part, "n_turns"
    )
    return grouped.agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def _map_rows(df: DataFrame, transform, schema: str) -> DataFrame:
    """Apply a generator function to each partition's rows as dictionaries, transferring them in Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        for output_rows in batched(transform(input_rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return map_batches(df, transform_batches, schema)
