"""Column expressions that read CSV text the way the drop files are written.

They take and return ``Column`` objects only, so the same rules apply to a
column of lines in a batch job and to an array element inside a higher-order
function (``F.transform``) in the streaming ingest.

Field rules: fields split at commas outside double quotes; a field enclosed
in double quotes loses them and a doubled quote inside becomes one; an empty
field, quoted or not, is NULL. Typed values that do not parse become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a leading comma: runs of ordinary characters or quoted
# segments (an unclosed quote runs to the end of the line). Possessive
# quantifiers keep matching linear on long lines.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'

# An optionally signed integer with no blanks.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A year-month-day date with one- or two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

BYTE_ORDER_MARK = "﻿"


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def is_blank(text: Column) -> Column:
    return text == ""


def split_fields(text: Column) -> Column:
    """Array of raw fields (quotes still on) of one CSV line."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner quotes; '' to NULL."""
    enclosed = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(F.substring(field, 2, 2 ** 31 - 1), '"$', "")
    value = F.when(enclosed, F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(value != "", value)


def field_values(fields: Column) -> Column:
    """The split fields unquoted, empty ones NULL."""
    return F.transform(fields, unquote)


def value_at(values: Column, index: int) -> Column:
    """Value ``index`` (0-based) of unquoted values, NULL when the line is shorter."""
    return F.get(values, index)


def parse_long(text: Column) -> Column:
    """Signed integer text to bigint; anything else (or overflow) is NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_date(text: Column) -> Column:
    """Year-month-day text to a date; invalid or other layouts give NULL."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def header_names(line: Column) -> Column:
    """Header line normalised: BOM and CR removed, names unquoted, comma-joined."""
    text = F.regexp_replace(strip_line_end(line), "^" + BYTE_ORDER_MARK, "")
    names = F.transform(F.split(text, ",", -1), lambda n: F.regexp_replace(n, '^"(.*)"$', "$1"))
    return F.array_join(names, ",")
