"""Column expressions for cleaning and parsing free-text addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas.functions.text import (
    WHITE_SPACE,
    WORD_CHARACTERS,
    WORD_END_PATTERN,
    WORD_START_PATTERN,
    Text,
    build_alternation_pattern,
    extract_first_group,
    default_if_empty,
    null_to_empty,
    title_case,
    trim,
)
from careatlas.vocabulary import UNSPECIFIED

COUNTRY = "maroc"

# Stems of the specialty names that sites append to addresses.
SPECIALTY_STEMS = """
    gynécolog chirurgi cardiolog dermatolog pédiatr ophtalmolog psychiatr neurologu radiolog urologu généraliste
    dentiste orthopédi pneumolog rhumatolog endocrinolog gastro médecin stomatolog anesthési oncolog nephrog
    infectiolog
""".split()

# District names that follow "quartier" or "Q.", and those that start with a neighbourhood prefix such as "Hay".
NAMED_DISTRICT_PATTERN = (
    rf"(?iU){WORD_START_PATTERN}q(?:uartier)?\.?\s+([a-zÀ-Ÿ][a-zÀ-Ÿ\s-]{{2,20}})"
)
PREFIXED_DISTRICT_PATTERN = rf"(?iU){WORD_START_PATTERN}((?:hay|cité|cite|sidi|lotissement)\s+[a-zÀ-Ÿ][a-zÀ-Ÿ\s]{{2,20}}?)(?:\s*[,/\d]|\n?\z)"

# Matches a sequence of words starting at a stem. A match that ends before the end of the string is captured so the
# replacement can restore it. Consuming it keeps the search linear, however many stems it contains.
_WORDS_PATTERN = rf"[{WORD_CHARACTERS}\s,/-]*+"
_SPECIALTY_SUFFIX_PATTERN = rf"(?iU)(?={build_alternation_pattern(SPECIALTY_STEMS)})(?:{_WORDS_PATTERN}\z|({_WORDS_PATTERN}))"


def strip_separators(text: Text) -> Column:
    """Strip leading and trailing spaces and commas."""
    return F.btrim(text, F.lit(" ,"))


def remove_country(address: Text) -> Column:
    """Remove all whole-word occurrences of the country name."""
    return F.regexp_replace(
        address, f"(?i){WORD_START_PATTERN}{COUNTRY}{WORD_END_PATTERN}", ""
    )


def _remove_town(address: Column, town: Column) -> Column:
    town_pattern = F.concat(
        F.lit("(?iu)"), F.regexp_replace(town, r"\p{Punct}", r"\\$0")
    )
    no_match_pattern = F.lit(r"\A(?!)")
    is_unknown = F.lower(town).isin("", UNSPECIFIED.lower())
    return F.regexp_replace(
        address, F.when(is_unknown, no_match_pattern).otherwise(town_pattern), ""
    )


def clean_address(address: Text, standardized_town: Column) -> Column:
    """Return the street address, with the country, town, trailing specialty names and postal code removed."""
    street = F.regexp_replace(
        _remove_town(remove_country(address), standardized_town),
        _SPECIALTY_SUFFIX_PATTERN,
        "$1",
    )
    street = trim(F.rtrim(street, F.lit(WHITE_SPACE + ",.-")))
    street = trim(F.regexp_replace(street, r"(?U),\s*+\d{5}\z", ""))
    return default_if_empty(
        strip_separators(F.regexp_replace(street, r"(?U),\s*+,", ",")), UNSPECIFIED
    )


def extract_named_district(address: Text) -> Column:
    """Extract an explicitly labelled district, as in ``Q. des Fleurs``, or null if there is none."""
    return title_case(trim(extract_first_group(address, NAMED_DISTRICT_PATTERN)))


def extract_prefixed_district(address: Text) -> Column:
    """Extract a district that starts with a neighbourhood prefix, as in ``Hay Amal``, or null if there is none."""
    district = extract_first_group(address, PREFIXED_DISTRICT_PATTERN)
    return title_case(trim(F.regexp_replace(district, r"(?U)\A(\S+)\s+", "$1 ")))


def is_usable_address(address: Text) -> Column:
    """Check that the address is not null, blank or the placeholder value."""
    return ~trim(null_to_empty(address)).isin("", UNSPECIFIED)


def is_address_missing(address: Text, town: Text) -> Column:
    """Check whether the address is unusable or contains only the town name."""
    return ~is_usable_address(address) | trim(address).eqNullSafe(trim(town))
