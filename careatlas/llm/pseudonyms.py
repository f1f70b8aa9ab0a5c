"""Replace PII in text with format-preserving pseudonyms, using only built-in Spark functions.

Candidates are matched by regex at every possible start position, so an invalid match cannot mask a valid one. Valid,
non-overlapping matches are selected from left to right, and each is mapped to another valid value of its format by a
permutation keyed on a secret. Equal values therefore get the same pseudonym across documents and runs, distinct values
get distinct pseudonyms, and no lookup table is built or shuffled.

======== ============================================== ===========================================================
kind     matches                                        preserves
======== ============================================== ===========================================================
card     13 to 19 digits that pass the Luhn check       first digit and grouping; the check digit is valid
iban     an IBAN that passes the mod-97 check           country and grouping; the check digits are valid
ssn      an issuable US social security number          validity as an issuable number
date     a valid date in the years 1900 to 2099         its format; a date maps to the same date in every format
ip       four octets up to 255                          the number of digits in each octet
ipv6     a global or local address, optionally with ::  the first character and the grouping
phone    9 to 15 digits, after + or in national groups  all but the last nine digits, and the punctuation
email    an address in any script                       the top-level domain, script, case and punctuation
secret   an access key, or a password or token's value  its name or prefix; hexadecimal stays hexadecimal
======== ============================================== ===========================================================

For countries with variable-length phone numbers, digits directly after a number are indistinguishable from it and are
replaced along with it.
"""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.llm.documents import let
from careatlas.llm.feistel import FeistelCipher, build_range_table

# A replacement character always comes from the original's first matching class and the same block of 128 code points.
_DIGIT_CLASSES = ("[0-9]",)
_ALPHANUMERIC_CLASSES = (
    r"\p{Nd}",
    r"\p{Ll}",
    r"\p{Lu}",
    r"[\p{Lo}\p{Lm}\p{Lt}]",
    r"\p{M}",
)
_HEX_AWARE_CLASSES = (
    r"\p{Nd}",
    "[a-f]",
    "[A-F]",
    r"[\p{Ll}&&[^a-f]]",
    r"[\p{Lu}&&[^A-F]]",
    *_ALPHANUMERIC_CLASSES[3:],
)
_PRINTABLE_ASCII = "".join(map(chr, range(33, 127)))

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_NUM_MONTHS = 12 * (_LAST_DAY.year - _FIRST_DAY.year + 1)

# Days 1-12 of a month are "early": the day could be mistaken for a month number. All other days are "late".
_NUM_EARLY_DAYS = 12 * _NUM_MONTHS
_NUM_LATE_DAYS = (_LAST_DAY - _FIRST_DAY).days + 1 - _NUM_EARLY_DAYS

# Formats are tried in order, so 03/04/2020 is parsed as April and 12/25/2020 as December.
_DATE_FORMATS = (
    *("yyyy-MM-dd", "yyyy/MM/dd"),
    *("dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy", "dd-MM-yyyy", "MM-dd-yyyy"),
    *("d.M.yyyy", "d/M/yyyy", "M/d/yyyy"),
    *("d MMMM yyyy", "MMMM d, yyyy", "d MMM yyyy", "MMM d, yyyy"),
)
_MONTH_NAMES = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = (
    f"(?:{'|'.join(f'{name[:3]}(?:{name[3:]})?' for name in _MONTH_NAMES)})"
)

# The text between the day and the year in French, Spanish and German dates, in month order.
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
_SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
_GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
)
_MONTH_PHRASES = [
    *(f" {name} " for name in _FRENCH_MONTHS.split()),
    *(f" de {name} de " for name in _SPANISH_MONTHS.split()),
    *(f". {name} " for name in _GERMAN_MONTHS.split()),
]

# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB MA PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}

# Calling codes of countries with fixed-length phone numbers, keyed by the number of digits after the code.
_PHONE_LENGTHS = {
    8: "45 47 216",
    9: "27 31 33 34 41 48 61 212 351",
    10: "1 7 30 44 52 90 91",
}

_ACCESS_KEY_PREFIX = "AKIA"


def pseudonymize(
    docs: DataFrame, secret: str, findings: str | None = None
) -> DataFrame:
    """Replace PII throughout the ``text`` column, preserving all rows and other columns.

    Null text stays null, text without PII is unchanged, and addresses and credentials are replaced in full regardless
    of length. If ``findings`` is set, a column with that name is added or overwritten. It lists the ``kind`` and
    ``pseudonym`` of each replacement in order, without the original values. Keys derived from the secret appear in the
    query plan, so treat event logs as being as sensitive as the secret.
    """
    result = _replace_pii(F.col("text"), secret, backwards=False)
    if findings is None:
        return docs.withColumn("text", result["text"])
    result_df = docs.withColumn(findings, result)
    return result_df.withColumns(
        {"text": result_df[findings]["text"], findings: result_df[findings]["findings"]}
    )


def restore(docs: DataFrame, secret: str) -> DataFrame:
    """Reverse ``pseudonymize``. Dates are restored to the same day, but padding or abbreviation may differ.

    This fails only if a pseudonym and the digits immediately before it happen to form another valid value.
    """
    return docs.withColumn(
        "text", _replace_pii(F.col("text"), secret, backwards=True)["text"]
    )


def _replace_pii(text: Column, secret: str, backwards: bool) -> Column:
    """Return a struct of the rewritten ``text`` and its ``findings``."""
    if not secret:
        raise ValueError("Pseudonyms need a secret")
    candidate_pattern = rf"{_START_BOUNDARY_PATTERN}(?=({'|'.join(pii_format.shape for pii_format in _PII_FORMATS.values())}))"

    def detect_kind(value: Column) -> Column:
        def match_kind(kind: str, pii_format: _PiiFormat) -> Column:
            return F.when(
                value.rlike(rf"\A(?:{pii_format.shape})\z")
                & pii_format.is_valid(value),
                kind,
            )

        return F.coalesce(*(match_kind(*entry) for entry in _PII_FORMATS.items()))

    def replace_candidate(candidate: Column, overlap: Column) -> Column:
        """Rewrite a candidate's text segment as its pseudonym, if selected, and the remaining text in ``rest``."""
        kind = F.when(overlap == 0, candidate.kind)
        pseudonyms = (
            F.when(
                kind == name,
                _PII_FORMATS[name].replace(
                    candidate.value, FeistelCipher(secret, name, backwards)
                ),
            )
            for name in _PII_FORMATS
        )
        rest = F.substr(
            candidate.stretch,
            F.when(kind.isNull(), overlap).otherwise(F.length(candidate.value)) + 1,
        )
        return F.struct(
            kind.alias("kind"),
            F.coalesce(*pseudonyms).alias("pseudonym"),
            rest.alias("rest"),
        )

    def rewrite_segments(values: Column, segments: Column) -> Column:
        def build_candidate(value: Column, index: Column) -> Column:
            return F.struct(
                value.alias("value"),
                detect_kind(value).alias("kind"),
                segments[index + 1].alias("stretch"),
            )

        def assemble_result(parts: Column) -> Column:
            new_segments = F.transform(
                parts, lambda part: F.concat_ws("", part.pseudonym, part.rest)
            )
            new_text = F.concat(
                F.substr(segments[0], F.lit(2)), F.array_join(new_segments, "")
            )
            findings = F.transform(
                F.filter(parts, lambda part: part.kind.isNotNull()),
                lambda part: part.dropFields("rest"),
            )
            return F.struct(
                F.when(F.size(findings) > 0, new_text).otherwise(text).alias("text"),
                findings.alias("findings"),
            )

        parts = let(
            F.transform(values, build_candidate),
            lambda candidates: F.zip_with(
                candidates, _compute_overlap_lengths(candidates), replace_candidate
            ),
        )
        return let(parts, assemble_result)

    def split_and_rewrite(values: Column) -> Column:
        segments = F.when(
            F.size(values) > 0, F.split(F.concat(F.lit("\n"), text), candidate_pattern)
        )
        return let(segments, lambda segments: rewrite_segments(values, segments))

    # Cheap prefilter: every format contains one of these characters or the access key prefix.
    may_match = text.rlike("[0-9@=:]") | text.contains(_ACCESS_KEY_PREFIX)
    return let(
        F.when(
            may_match, F.regexp_extract_all(text, F.lit(candidate_pattern), 1)
        ).otherwise(F.array()),
        split_and_rewrite,
    )


def _compute_overlap_lengths(candidates: Column) -> Column:
    """Return, for each candidate, how many characters from its start are covered by a previously selected match."""

    def update_state(acc: Column, candidate: Column) -> Column:
        covered_length = F.when(
            (acc.reach == 0) & candidate.kind.isNotNull(), F.length(candidate.value)
        ).otherwise(acc.reach)
        # Appending to a string is much cheaper than appending to an array, which Spark copies element by element.
        overlaps = F.concat(acc.trail, F.lit(" "), acc.reach.cast("string"))
        return F.struct(
            F.greatest(covered_length - F.length(candidate.stretch), F.lit(0)).alias(
                "reach"
            ),
            overlaps.alias("trail"),
        )

    initial_state = F.struct(F.lit(0).alias("reach"), F.lit("").alias("trail"))
    return _matches(
        F.aggregate(candidates, initial_state, update_state).trail, r"\d+"
    ).cast("array<int>")


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` in ``text`` with the corresponding element of ``replacements``."""
    segments = F.split(text, pattern)
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )


def _permute_characters(
    value: Column, cipher: FeistelCipher, classes: Sequence[str], where: str = ""
) -> Column:
    """Jointly permute the characters in ``classes`` that satisfy the lookaround ``where``, leaving others unchanged."""
    pattern = f"[{''.join(classes)}]{where}"

    def get_alphabet(character: Column) -> Column:
        matched_class = F.coalesce(
            *(F.when(character.rlike(char_class), char_class) for char_class in classes)
        )
        return F.regexp_extract_all(_code_point_block(character), matched_class, 0)

    def permute(characters: Column, alphabets: Column) -> Column:
        lower_bound = F.lit(1).cast("bigint").alias("low")
        ranges = F.transform(
            alphabets,
            lambda alphabet: F.struct(
                lower_bound, F.size(alphabet).cast("bigint").alias("size")
            ),
        )
        positions = cipher.permute(
            F.zip_with(
                alphabets,
                characters,
                lambda alphabet, char: F.array_position(alphabet, char),
            ),
            ranges,
        )
        return F.zip_with(
            alphabets,
            positions,
            lambda alphabet, position: F.element_at(alphabet, position.cast("int")),
        )

    replacements = let(
        _matches(value, pattern),
        lambda chars: let(
            F.transform(chars, get_alphabet),
            lambda alphabets: permute(chars, alphabets),
        ),
    )
    return _replace_matches(value, pattern, replacements)


def _code_point_block(character: Column) -> Column:
    """Return the block of 128 code points containing ``character``, which holds letters of the same script."""
    block_start = F.ascii(character).bitwiseAND(-128)
    hex_codes = F.transform(
        F.sequence(block_start, block_start + 127),
        lambda code: F.lpad(F.hex(code), 8, "0"),
    )
    return F.when(block_start == 0, _PRINTABLE_ASCII).otherwise(
        F.decode(F.unhex(F.array_join(hex_codes, "")), "UTF-32")
    )


def _luhn_remainder(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.reverse(_matches(number, "[0-9]")), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _permute_card(value: Column, cipher: FeistelCipher) -> Column:
    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), 10).cast("string"),
        )

    payload = _permute_characters(
        F.left(value, F.length(value) - 1), cipher, _DIGIT_CLASSES, where=r"(?<!\A.)"
    )
    return let(payload, append_check_digit)


def _iban_check_digits(iban: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    characters = _matches(
        F.concat(account, F.substring(iban, 1, 2), F.lit("00")), "[0-9A-Z]"
    )
    return F.format_string(
        "%02d", 98 - F.aggregate(characters, F.lit(0), update_remainder)
    )


def _is_valid_iban(value: Column) -> Column:
    return _iban_check_digits(value, F.substr(value, F.lit(5))) == F.substring(
        value, 3, 2
    )


def _permute_iban(value: Column, cipher: FeistelCipher) -> Column:
    account = _permute_characters(
        F.substr(value, F.lit(5)), cipher, _ALPHANUMERIC_CLASSES
    )
    return let(
        account,
        lambda new_account: F.concat(
            F.substring(value, 1, 2),
            _iban_check_digits(value, new_account),
            new_account,
        ),
    )


def _is_valid_ssn(value: Column) -> Column:
    return value.rlike(r"\A(?!000|666|9)...-(?!00)..-(?!0000)")


def _permute_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN. Valid areas are 1-899 except 666, so areas above 666 are shifted down by one while permuting."""
    area, group, serial = (F.split(value, "-")[index].cast("int") for index in range(3))
    fields = F.array(area - (area > 666).cast("int"), group, serial)
    permuted = cipher.permute(fields, build_range_table([(1, 898), (1, 99), (1, 9999)]))

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + (parts[0] >= 666).cast("int"),
            parts[1],
            parts[2],
        )

    return let(permuted, format_ssn)


def _is_early_day(day: Column) -> Column:
    return F.dayofmonth(day) <= 12


def _date_to_index(day: Column) -> Column:
    """Return the zero-based index of an early day among all early days, or of a late day among all late days."""
    month_index = 12 * (F.year(day) - _FIRST_DAY.year) + F.month(day) - 1
    late_index = F.datediff(day, F.lit(_FIRST_DAY)) - 12 * (month_index + 1)
    return F.when(
        _is_early_day(day), 12 * month_index + F.dayofmonth(day) - 1
    ).otherwise(late_index)


def _early_day_from_index(index: Column) -> Column:
    return F.date_add(
        F.add_months(F.lit(_FIRST_DAY), (index / 12).cast("int")), index % 12
    )


def _late_day_from_index(index: Column) -> Column:
    """Return the late day at ``index``. Estimating from the mean month length is accurate to within one month."""
    estimated_month = (index * _NUM_MONTHS / _NUM_LATE_DAYS).cast("int")
    candidates = F.transform(
        F.sequence(estimated_month, estimated_month + 2),
        lambda n_months: F.date_add(F.lit(_FIRST_DAY), index + 12 * n_months),
    )
    return F.get(
        F.filter(
            candidates, lambda day: ~_is_early_day(day) & (_date_to_index(day) == index)
        ),
        0,
    )


def _detect_date_format(value: Column) -> Column:
    return F.get(
        F.filter(
            F.lit(list(_DATE_FORMATS)),
            lambda fmt: F.try_to_timestamp(value, fmt).isNotNull(),
        ),
        0,
    )


def _month_phrase_index(value: Column) -> Column:
    """Return the zero-based index of the date's month phrase in ``_MONTH_PHRASES``."""
    position = F.array_position(
        F.lit(_MONTH_PHRASES), F.regexp_extract(value, r"\A\d+(?:er)?(\D+)", 1)
    )
    return (F.nullifzero(position) - 1).cast("int")


def _parse_date(value: Column) -> Column:
    year, day_of_month = (
        F.regexp_substr(value, F.lit(pattern)) for pattern in (r"\d+\z", r"\A\d+")
    )
    phrase_date = F.concat(
        year,
        F.lit("-"),
        (_month_phrase_index(value) % 12 + 1).cast("string"),
        F.lit("-"),
        day_of_month,
    )
    return F.coalesce(
        F.try_to_timestamp(value, _detect_date_format(value)).cast("date"),
        phrase_date.try_cast("date"),
    )


def _permute_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute early and late days separately, so an unambiguously month-first date stays unambiguous."""

    def permute_day(day: Column) -> Column:
        domain_size = F.when(_is_early_day(day), _NUM_EARLY_DAYS).otherwise(
            _NUM_LATE_DAYS
        )
        permuted_index = cipher.permute_below(_date_to_index(day), domain_size).cast(
            "int"
        )
        return let(
            permuted_index,
            lambda index: F.when(
                _is_early_day(day), _early_day_from_index(index)
            ).otherwise(_late_day_from_index(index)),
        )

    def format_date(day: Column) -> Column:
        phrase = let(
            _month_phrase_index(value),
            lambda index: F.lit(_MONTH_PHRASES)[index - index % 12 + F.month(day) - 1],
        )
        phrase_format = F.format_string("d'%s'yyyy", phrase)
        return F.call_function(
            "date_format", day, F.coalesce(_detect_date_format(value), phrase_format)
        )

    return let(let(_parse_date(value), permute_day), format_date)


def _parse_octets(value: Column) -> Column:
    return F.split(value, r"\.").cast("array<int>")


def _permute_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    permuted = cipher.permute_within(
        _parse_octets(value), [(0, 9), (10, 99), (100, 255)]
    )
    return F.array_join(permuted.cast("array<string>"), ".")


def _permute_ipv6(value: Column, cipher: FeistelCipher) -> Column:
    return _permute_characters(value, cipher, _HEX_AWARE_CLASSES, where=r"(?<!\A.)")


def _permute_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute only the last nine digits, so a number stays linkable with and without its country code."""
    return _permute_characters(value, cipher, _DIGIT_CLASSES, where=r"(?!(?:\D*\d){9})")


def _permute_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the local part and domain separately, so addresses that share a domain still do."""
    parts = F.split(F.regexp_replace(value, r"\.[^.]+\z", ""), "@")
    permuted = F.transform(
        parts, lambda part: _permute_characters(part, cipher, _ALPHANUMERIC_CLASSES)
    )
    return F.concat_ws(
        ".", F.array_join(permuted, "@"), F.substring_index(value, ".", -1)
    )


def _permute_secret(value: Column, cipher: FeistelCipher) -> Column:
    label = F.regexp_extract(value, r"\A(?:[^=:]*[=:]|....)", 0)
    return F.concat(
        label,
        _permute_characters(
            F.substr(value, F.length(label) + 1), cipher, _HEX_AWARE_CLASSES
        ),
    )


def _build_number_pattern(*patterns: str) -> str:
    """Build a regex matching any of ``patterns``, except within a longer word or a decimal or dotted number."""
    return rf"(?<!\d\.)(?:{'|'.join(patterns)})(?![0-9A-Za-z]|\.\d)"


def _build_alternation(alternatives: str) -> str:
    return f"(?:{'|'.join(alternatives.split())})"


class _PiiFormat(NamedTuple):
    """The regex, replacement function and additional validity check for one kind of PII."""

    shape: str
    replace: Callable[[Column, FeistelCipher], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull


_START_BOUNDARY_PATTERN = "(?<![0-9A-Za-z])"
_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"
_FIRST_HEXTET_PATTERN = r"(?:[23]\p{XDigit}|[fF][c-fC-F])\p{XDigit}{2}"
_HEXTET_PATTERN = r"(?::\p{XDigit}{1,4})"
_PHONE_DIGIT_PATTERN = r"(?:[ .()-]{0,2}\d)"
_MAILBOX_CHAR_PATTERN = r"[\p{L}\p{M}\p{Nd}._%+-]"

# A credential value is either quoted or ends at whitespace, a closing quote or the next label. To avoid false positives
# in prose, an unquoted value must follow an equals sign with no surrounding spaces, or be long and contain a digit.
_CREDENTIAL_KEYWORD_PATTERN = (
    "(?i:passw(?:or)?d|secret(?:[_-]?key)?|token|(?:api|access|private)[_-]?key)"
)
_CREDENTIAL_LABEL_PATTERN = (
    rf"(?:[a-z]++(?=[A-Z]))?{_CREDENTIAL_KEYWORD_PATTERN}[\"']? *+[=:]"
)
_UNQUOTED_CHAR_PATTERN = rf"(?:(?!{_START_BOUNDARY_PATTERN}{_CREDENTIAL_LABEL_PATTERN})(?:[^\s\"']|(?<=\w)[\"'](?=\w)))"
_QUOTED_VALUE_PATTERN = "|".join(
    rf"{quote}(?:[^{quote}\\\n]|\\.)++{quote}" for quote in "\"'"
)
_CREDENTIAL_VALUE_PATTERN = rf" *+(?:{_QUOTED_VALUE_PATTERN})|(?<=\S=)(?!=)[\"']?{_UNQUOTED_CHAR_PATTERN}{{4,}}+| *+[\"']?(?=(?:(?!\d){_UNQUOTED_CHAR_PATTERN})*+\d){_UNQUOTED_CHAR_PATTERN}{{6,}}+"

# Every unbounded quantifier is possessive or repeats a single character, so no input makes the regex engine recurse.
_PII_FORMATS = {
    "email": _PiiFormat(
        rf"(?:(?<!{_MAILBOX_CHAR_PATTERN}){_MAILBOX_CHAR_PATTERN}++|{_MAILBOX_CHAR_PATTERN}{{1,64}}+)@[\p{{L}}\p{{M}}\p{{Nd}}.-]+\.[\p{{L}}\p{{M}}]{{2,}}+",
        _permute_email,
    ),
    "secret": _PiiFormat(
        rf"{_ACCESS_KEY_PREFIX}[A-Z\d]{{16}}(?![0-9A-Za-z])|{_CREDENTIAL_LABEL_PATTERN}(?:{_CREDENTIAL_VALUE_PATTERN})",
        _permute_secret,
    ),
    "iban": _PiiFormat(
        r"(?=[A-Z]{2}\d\d)"
        + _build_number_pattern(
            *(
                rf"{_build_alternation(countries)}\d\d(?: ?[A-Z\d]){{{length - 4}}}"
                for length, countries in _IBAN_LENGTHS.items()
            ),
            r"....[A-Z\d]{11,30}",
            r"....(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?",
        ),
        _permute_iban,
        _is_valid_iban,
    ),
    # A card number can't start at a year followed by four more groups, or at the end of a hyphenated number.
    "card": _PiiFormat(
        _build_number_pattern(
            r"[1-9]\d{12,18}",
            r"(?!(?:19|20)\d\d(?:[ -]\d{4}){4}(?!\d)|(?<=\d-)\d{4} )[1-9]\d{3}(?:[ -]\d{4}){3}",
            r"[1-9]\d{3}[ -]\d{6}[ -]\d{4,5}",
        ),
        _permute_card,
        lambda value: _luhn_remainder(value) == 0,
    ),
    "ssn": _PiiFormat(
        _build_number_pattern(r"\d{3}-\d\d-\d{4}"), _permute_ssn, _is_valid_ssn
    ),
    "date": _PiiFormat(
        r"\d{4}-\d\d-\d\d(?!\d)|"
        + _build_number_pattern(
            r"\d{4}/\d\d/\d\d",
            r"(?:\d\d?[./-]){2}\d{4}",
            rf"(?:\d\d? {_MONTH_PATTERN}|{_MONTH_PATTERN} \d\d?,) \d{{4}}",
            rf"\d\d?(?:er)?(?:\Q{r'\E|\Q'.join(_MONTH_PHRASES)}\E)\d{{4}}",
        ),
        _permute_date,
        lambda value: _parse_date(value).between(_FIRST_DAY, _LAST_DAY),
    ),
    "ip": _PiiFormat(
        _build_number_pattern(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
        _permute_ipv4,
        lambda value: F.array_max(_parse_octets(value)) <= 255,
    ),
    "ipv6": _PiiFormat(
        _build_number_pattern(
            rf"{_FIRST_HEXTET_PATTERN}(?:{_HEXTET_PATTERN}{{7}}|{_HEXTET_PATTERN}{{0,5}}:{_HEXTET_PATTERN}{{1,6}})"
        ),
        _permute_ipv6,
    ),
    "phone": _PiiFormat(
        _build_number_pattern(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
            r"0\d(?:(?:[ .-]\d\d){4}|\d{8})",
            *(
                rf"\+{_build_alternation(codes)}(?: ?\(0\))?+{_PHONE_DIGIT_PATTERN}{{{length}}}"
                for length, codes in _PHONE_LENGTHS.items()
            ),
            rf"\+[1-9]{_PHONE_DIGIT_PATTERN}{{8,14}}",
        ),
        _permute_phone,
    ),
}
