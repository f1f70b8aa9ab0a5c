"""Unicode-aware string expressions. All of them run in the JVM."""

import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str

# All characters with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Word boundaries. Unlike Java's \b, these don't treat combining marks as letters.
WORD_CHARACTERS = r"\p{L}\p{N}_"
WORD_START_PATTERN = rf"(?<![{WORD_CHARACTERS}])"
WORD_END_PATTERN = rf"(?![{WORD_CHARACTERS}])"

_UNCASED_PATTERN = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase} ]"
_WORD_BREAK_MARKER = "\uffff "


def null_to_empty(text: Text) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Text) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def default_if_empty(text: Text, default: str) -> Column:
    """Replace null or an empty string with ``default``."""
    return F.coalesce(empty_to_null(text), F.lit(default))


def trim(text: Text) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only strips ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_whitespace(text: Text) -> Column:
    """Trim the string and replace each run of whitespace with a single space."""
    # The pattern skips single ASCII spaces, so most strings don't need to be rebuilt.
    return F.trim(F.regexp_replace(text, r"(?U)\s(?:\s+|(?<! ))", " "))


def lower_unaccent(text: Text) -> Column:
    """Lowercase and strip accents by dropping nonspacing marks after NFD normalization. Null becomes ``''``."""
    # Spark SQL has no Unicode normalization function, but it bundles ICU, whose normalizer covers every script.
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        null_to_empty(text),
        F.lit(False),
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.lower(
        F.when(has_non_ascii, F.regexp_replace(decomposed, r"\p{Mn}+", "")).otherwise(
            null_to_empty(text)
        )
    )


def fold(text: Text) -> Column:
    """Normalize for comparison: strip accents, lowercase and collapse whitespace. Null becomes ``''``."""
    return collapse_whitespace(lower_unaccent(text))


def fold_without_whitespace(text: Text) -> Column:
    """Normalize like ``fold``, but remove all whitespace."""
    return F.regexp_replace(lower_unaccent(text), r"(?U)\s+", "")


def title_case(text: Text) -> Column:
    """Lowercase each letter that follows a cased letter and capitalize the rest, as in ``O'Neil El-Amrani``."""
    # initcap only splits words on spaces, so insert a temporary word break after each non-space uncased character.
    with_breaks = F.regexp_replace(text, _UNCASED_PATTERN, f"$0{_WORD_BREAK_MARKER}")
    return F.replace(F.initcap(with_breaks), F.lit(_WORD_BREAK_MARKER))


def capitalize(text: Text) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def build_alternation_pattern(words: Iterable[str]) -> str:
    """Build a longest-match regex for ``words``, grouped by first character so that most positions fail fast."""
    branches = []
    for first_char, group in groupby(
        sorted(set(words), reverse=True), key=lambda word: word[:1]
    ):
        suffixes = "|".join(re.escape(word[1:]) for word in group)
        branches.append(f"{re.escape(first_char)}(?:{suffixes})")
    return "|".join(branches) or "(?!)"


def extract_first_group(text: Text, pattern: str) -> Column:
    """Extract capture group 1 from the first match of ``pattern``, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def first_matching_rule(*rule_results: Column) -> Column:
    """Return a struct of the first non-null result (``value``) and its 1-based rule number (``rule_no``)."""
    return F.coalesce(
        *(
            F.when(
                result.isNotNull(),
                F.struct(result.alias("value"), F.lit(rule_no).alias("rule_no")),
            )
            for rule_no, result in enumerate(rule_results, start=1)
        )
    )
