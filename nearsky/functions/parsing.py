"""Lenient parsers for raw text. Malformed values become null instead of failing the job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

MISSING_MARKER = "NA"

_NON_NUMERIC_PATTERN = "[^0-9.eE +-]"
_DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# RFC 4180. Possessive quantifiers prevent backtracking on long or malformed lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_VALID_CSV_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AND_COMMA = rf'\G"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces.

    A cast alone would also accept ``NaN``, ``Infinity``, ``0x1p3`` and ``5d``. Validating the
    characters first rejects those and avoids an exception inside the cast for every ``NA``.
    """
    looks_numeric = ~text.rlike(_NON_NUMERIC_PATTERN) & (text != "")
    value = when(looks_numeric, text).try_cast("double")
    return nullif(nullif(value, lit(math.inf)), lit(-math.inf)) + 0.0


def parse_day(text: Column) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, ignoring any trailing time; null if invalid."""
    return when(text.rlike(_DATE_PREFIX_PATTERN), substring(text, 1, 10)).try_cast(
        "date"
    )


def parse_flag(text: Column) -> Column:
    """Parse an exact ``Yes`` or ``No`` as a boolean; any other value becomes null."""
    return when(text == "Yes", True).when(text == "No", False)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, or return null if its quoting is malformed. Unescape each with ``field_text``."""
    extracted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_CSV_LINE), extracted_fields
    )


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field from ``split_fields``. Empty fields become null."""
    return nullif(replace(field, lit('""'), lit('"')), lit(""))
