"""Column expressions for CSV content stored in a column, for files whose header isn't known in advance.

Dialect: fields are comma-delimited; a double quote opens a quoted field only at the start of the field and is
escaped by doubling; quoted fields may contain line breaks; records end in LF or CRLF. The patterns never
backtrack, so a file of any length is parsed in a single pass.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas.functions.text import Text

BYTE_ORDER_MARK = "\ufeff"

# The same dialect for Spark's CSV source, which by default escapes with a backslash or NUL and trims values on write.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+{_UNQUOTED_TEXT_PATTERN}'
_RECORD_PATTERN = (
    rf"(?:\A{BYTE_ORDER_MARK})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)


def records(content: Text) -> Column:
    """Split file content into records, dropping the byte-order mark, line terminators and empty lines."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 1), "")


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?+(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def fields(record: Text) -> Column:
    """Split a record into an array of unquoted field values."""
    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
        ),
        _unquote,
    )


def has_unclosed_quote(record: Text) -> Column:
    """Check whether the record ends inside a quoted field."""
    return F.regexp_like(
        record, F.lit(rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z')
    )


def to_csv_record(*values: Column) -> Column:
    """Serialize the values as a single CSV record."""
    return F.to_csv(F.struct(*values), CSV_OPTIONS)
