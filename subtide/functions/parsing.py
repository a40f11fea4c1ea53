"""Strict parsers for string columns. Each returns null for invalid input and never raises."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from subtide.functions.columns import Expression, as_column
from subtide.functions.measures import MONEY

# Accepted field formats. Spark's built-in casts would also accept "1e3", " 7 " or "2024-1".
_INTEGER_PATTERN = r"-?[0-9]{1,9}"
_AMOUNT_PATTERN = r"-?[0-9]{1,8}(\.[0-9]{1,2})?"
_ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Group 1 captures the text from the end of the previous match to the next unquoted number; group 2 captures the number.
_NEXT_JSON_NUMBER_PATTERN = rf'\G((?:{_JSON_STRING_PATTERN}|[^"0-9-]++)*+)({_JSON_NUMBER_PATTERN})(?=\s*+[,}}\]])'


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_integer(text: Expression) -> Column:
    """Parse an integer of up to nine digits."""
    return _cast_if_matches(as_column(text), _INTEGER_PATTERN, "int")


def parse_money(text: Expression) -> Column:
    """Parse an amount with up to two decimal places and no currency symbol or thousands separator."""
    return _cast_if_matches(as_column(text), _AMOUNT_PATTERN, MONEY)


def parse_day(text: Expression, date_format: str | None = None) -> Column:
    """Parse a valid yyyy-MM-dd date from the start of a string, ignoring any time component.

    If `date_format` is given (a Spark pattern such as `MM/dd/yyyy[ HH:mm]`), the entire string must match it instead.
    """
    if date_format:
        return F.try_to_timestamp(as_column(text), F.lit(date_format)).cast("date")
    return _cast_if_matches(
        F.substring(as_column(text), 1, len("yyyy-MM-dd")), _ISO_DATE_PATTERN, "date"
    )


def empty_as_null(text: Expression) -> Column:
    """Convert empty strings to null. Whitespace is preserved."""
    return F.nullif(as_column(text), F.lit(""))


def strip(text: Expression) -> Column:
    """Strip all leading and trailing Unicode whitespace; `trim` removes only spaces."""
    return F.regexp_replace(as_column(text), r"(?U)\A\s+|\s+\z", "")


def _flat_json_pattern(key: str) -> str:
    """Build a regex that fully matches a small JSON object of unescaped strings and ints, capturing `key`'s string."""
    unescaped_chars = r'[^"\\\x00-\x1f]*+'
    escaped_key = re.escape(key)
    other_field = rf'"(?!{escaped_key}"){unescaped_chars}": ?(?:"{unescaped_chars}"|-?(?:0|[1-9][0-9]*+))'
    return rf'\A\{{(?:{other_field}, ?){{0,32}}+"{escaped_key}": ?"({unescaped_chars})"(?:, ?{other_field}){{0,32}}+\}}\z'


def _parse_json_field(document: Column, key: str) -> Column:
    """Parse a JSON field, working around Spark's parser ignoring trailing content and reformatting numbers.

    Both workarounds use the document's hash as a sentinel, since the document cannot contain it. The document is
    wrapped in an array that must end with the sentinel, and each number is parsed as a sentinel-delimited string.
    """
    sentinel, quote = F.md5(document), F.lit('"')
    number_replacement = F.concat(F.lit('$1"'), sentinel, F.lit("$2<"), sentinel, quote)
    with_quoted_numbers = F.regexp_replace(
        document, F.lit(_NEXT_JSON_NUMBER_PATTERN), number_replacement
    )
    wrapped_json = F.concat(
        F.lit("["), with_quoted_numbers, F.lit(f',{{"{key}":"'), sentinel, F.lit('"}]')
    )
    values = F.from_json(
        wrapped_json, f"array<struct<`{key}`:string>>", _STRICT_JSON_OPTIONS
    )[key]

    def get_value_if_valid(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2) & (F.get(parsed, 1) == sentinel), F.get(parsed, 0)
        )

    # Use a higher-order function to reference the values three times while parsing the JSON only once.
    value = F.transform(F.array(values), get_value_if_valid)[0]
    # Numbers nested in an object or array still have the added quotes; a scalar number does not.
    end_marker = F.concat(F.lit("<"), sentinel)
    return reduce(
        F.replace,
        [F.concat(end_marker, quote), end_marker, F.concat(quote, sentinel), sentinel],
        value,
    )


def extract_json_field(document: Expression, key: str) -> Column:
    """Extract a top-level field as a string, or return null unless the document is exactly one valid JSON object.

    Strings are unescaped and numbers are returned verbatim. JSON parsing is the most expensive per-event step, so it is
    only a fallback: documents that cannot contain the key, even escaped, are skipped, and flat ones use a regex.
    """
    document = as_column(document)
    matches = F.regexp_extract_all(document, F.lit(_flat_json_pattern(key)), 1)
    may_contain_key = document.contains(f'"{key}"') | document.contains("\\u")
    return F.when(
        may_contain_key, F.coalesce(F.get(matches, 0), _parse_json_field(document, key))
    )
