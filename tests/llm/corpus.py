"""Test documents and helpers. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "row",
    "block",
    "words",
    "fingerprint",
    "recipe",
    "first",
    "lot",
    "run",
    "label",
    "a.b",
)

_SYLLABLES = "an ber ci do el fa go hi jun ka lé mo nu or pe qui ra st tu vö".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", ",", ".", ".\n"]) for word in words
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "two\tWORDS",
    "it's 'twas they'RE we'll've !'s 3'd",
    "trailing   \n\n  spaces \n",
    "no break    em line \x85next \x1c\x1f\x00 zero​width᠎ 　",
    "<|endoftext|>",
    "before\n <|endoftext|> after.<|endoftext|><|endoftext|>!! <|endof",
    "日本語のテキスト 🙂👩‍👩‍👧 ǅ İstanbul ÉCOLE é ٣٤٥ ½ Ⅷ",
    "a letter of a recent Unicode: a\U0001e290b, and none: a\U000e0fffb",
    "same " * 3000,
    "x" * 20_000,
    "!" * 5000 + " " * 5000 + "\n" * 3000,
    generate_text(0, 40_000),
    *(generate_text(seed, 30 * seed) for seed in range(1, 12)),
]

# Covers unordered, min/max int64, null and duplicate IDs, as well as fully duplicated rows.
EDGE_CASE_ROWS = [
    *(((i * 37) % 101 - 20, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (2**63 - 1, "the highest id"),
    (-(2**63), "the lowest id"),
    (None, "one"),
    (None, "no id at all"),
    (None, None),
    (500, "a repeated row"),
    (500, "a repeated row"),
    (500, "another text under the same id"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) rows, with ``CLASHING_COLUMNS`` added."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})
    )


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as deterministically sorted tuples, for order-insensitive comparison."""
    return sorted(map(tuple, rows), key=repr)
