"""Parse CSV text into typed values. Malformed input yields null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep long quoted fields from overflowing the regex engine's stack.
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf",({_QUOTED_PATTERN}(?=,|\z)|[^,]*+)"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = (
    r"\A([+-]?)(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z"
)
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
_MAX_LONG_DIGITS = 19


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping empty lines and any byte-order mark."""
    return F.array_remove(
        F.split(F.regexp_replace(text, r"\A\x{FEFF}", ""), r"\r?\n"), ""
    )


def first_line(text: Column) -> Column:
    """Return the first line that ``split_lines`` would, without splitting the whole text."""
    line = F.regexp_extract(text, r"(?s)\A\x{FEFF}?+(?:\r?\n)*+(.*?)(?:\r?\n|\z)", 1)
    return F.nullif(line, F.lit(""))


def split_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, unquoted but not trimmed."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def missing_to_null(field: Column) -> Column:
    """Replace an empty field or a missing-value token with null."""
    return F.when(~field.isin(*MISSING_TOKENS), field)


def parse_integer(field: Column) -> Column:
    """Parse a decimal or scientific number, truncating toward zero; null if malformed or over 64 bits."""
    text = F.trim(field)
    digits = F.when(text.rlike(_INTEGER_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN), _integer_part(text)
    )
    return digits.try_cast("long")


def parse_timestamp(field: Column, fractions: bool = False) -> Column:
    """Parse ``yyyy-MM-dd``, optionally with ``HH:mm:ss`` after a space or T; null if invalid.

    With ``fractions``, the seconds may have up to six decimal places, as they do in exported CSV.
    """
    text = F.trim(field)
    fraction_pattern = r"(\.[0-9]{1,6})?" if fractions else ""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}({_TIME_PATTERN}{fraction_pattern})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_timestamp_as(field: Column, pattern: str) -> Column:
    """Parse a timestamp with the given Spark datetime pattern; null if invalid."""
    text = F.trim(field)
    is_parseable = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.when(is_parseable, F.to_timestamp_ntz(text, F.lit(pattern)))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unquoted).otherwise(field)


def _integer_part(number: Column) -> Column:
    # Shift the decimal point in the string, since casting to double loses the last digits of a
    # large id and casting to decimal rounds 0.999... up to 1.
    sign, whole, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PATTERN, i) for i in range(1, 5)
    )
    digits = F.regexp_replace(F.concat(whole, fraction), r"\A0+", "")
    shift = F.coalesce(exponent.try_cast("double"), F.lit(0.0))
    width = F.length(digits) - F.length(fraction) + shift
    return F.when((digits == "") | (width <= 0), "0").when(
        width <= _MAX_LONG_DIGITS,
        F.concat(sign, F.rpad(digits, width.cast("int"), "0")),
    )
