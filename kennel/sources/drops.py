"""Nightly CSV drop files, read under the declared schemas.

A drop file arrives as lines (``drop_file``, ``line_no``, ``feed``, ``line``,
``received_at``): line 1 is a header, skipped whatever it says; blank lines
give no row; a trailing carriage return is not data. Fields bind by position
to the feed's declared columns: missing fields are NULL, surplus fields are
ignored, ids and dates that do not parse are NULL, strings are kept exactly.

The same rules are exposed as column expressions over a line (``typed_values``,
``line_problem``) so that the streaming ingest can apply them per file inside
a single row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.functions.parsing import (field_values, header_names, is_blank, parse_date,
                                      parse_long, split_fields, strip_line_end, value_at)

ID, DATE, TEXT = "id", "date", "text"


@dataclass(frozen=True)
class FeedSpec:
    """A feed's declared columns (name, kind) in file order and its gate column."""

    name: str
    columns: tuple[tuple[str, str], ...]
    gate_column: str

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def header(self) -> str:
        return ",".join(self.names)


ACTIVITY_FEED = FeedSpec("pet_activities", (("pet_id", ID), ("date", DATE),
                                            ("activity_type", TEXT), ("duration_minutes", TEXT)),
                         "date")
HEALTH_FEED = FeedSpec("pet_health", (("pet_id", ID), ("visit_date", DATE), ("issue", TEXT),
                                      ("resolution", TEXT)), "pet_id")
REGISTRY_FEED = FeedSpec("users", (("owner_id", ID), ("pet_id", ID), ("owner_age_group", TEXT),
                                   ("pet_type", TEXT)), "pet_id")
FEEDS = {f.name: f for f in (ACTIVITY_FEED, HEALTH_FEED, REGISTRY_FEED)}

FIELDS_PER_LINE = 4

REASON_FIELD_COUNT = "field_count"
REASON_BAD_ID = "bad_id"
REASON_BAD_DATE = "bad_date"


def _typed(raw: Column, kind: str) -> Column:
    if kind == ID:
        return parse_long(raw)
    if kind == DATE:
        return parse_date(raw)
    return raw


def typed_values(values: Column, spec: FeedSpec) -> dict[str, Column]:
    """Column name -> typed value, binding unquoted ``values`` by position."""
    return {name: _typed(value_at(values, i), kind) for i, (name, kind) in enumerate(spec.columns)}


def gate_value(values: Column, spec: FeedSpec) -> Column:
    """The parsed value of the feed's gate column."""
    return typed_values(values, spec)[spec.gate_column]


def line_problem(values: Column, spec: FeedSpec) -> Column:
    """Why a data line does not fit the schema, or NULL when it fits.

    'field_count' when it has other than four fields, else 'bad_id' when a
    non-empty id field does not parse, else 'bad_date' likewise for a date.
    Empty fields alone are not a problem.
    """
    bad = {ID: F.lit(False), DATE: F.lit(False)}
    for i, (_, kind) in enumerate(spec.columns):
        if kind in bad:
            raw = value_at(values, i)
            bad[kind] = bad[kind] | (raw.isNotNull() & _typed(raw, kind).isNull())
    return (F.when(F.size(values) != FIELDS_PER_LINE, F.lit(REASON_FIELD_COUNT))
            .when(bad[ID], F.lit(REASON_BAD_ID))
            .when(bad[DATE], F.lit(REASON_BAD_DATE)))


def by_feed(feed: Column, make) -> Column:
    """CASE over the three feeds of ``make(spec)``."""
    expr = None
    for spec in FEEDS.values():
        expr = (F.when(feed == spec.name, make(spec)) if expr is None
                else expr.when(feed == spec.name, make(spec)))
    return expr


def with_values(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without CR), ``is_data`` and unquoted ``values``.

    The field array is computed once per line; the typed readers and checks
    all refer to it.
    """
    text = strip_line_end(F.col("line"))
    return (lines.withColumn("text", text)
            .withColumn("is_data", (F.col("line_no") > 1) & ~is_blank(F.col("text")))
            .withColumn("values", field_values(split_fields(F.col("text")))))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, with their text and unquoted values."""
    text = strip_line_end(F.col("line"))
    return with_values(lines.where((F.col("line_no") > 1) & ~is_blank(text)))


LINE_PLACE = ("drop_file", "line_no")


def rows_from_values(parsed: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = LINE_PLACE) -> DataFrame:
    """Typed ``spec`` rows (those of the ``keep`` columns that are there, then the
    declared columns) from lines that already carry their unquoted ``values``."""
    values = typed_values(F.col("values"), spec)
    place = [c for c in keep if c in parsed.columns]
    return (parsed.where(F.col("feed") == spec.name)
            .select(*place, *[v.alias(k) for k, v in values.items()]))


def drop_rows(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed rows of every ``spec`` file: (drop_file, line_no, declared columns)."""
    return rows_from_values(data_lines(lines.where(F.col("feed") == spec.name)), spec)


def parsed_drop_lines(lines: DataFrame) -> DataFrame:
    """Data lines of all feeds with unquoted ``values`` and ``gate_null``.

    This is the one place the text is split; jobs that read the lines more
    than once materialise it.
    """
    rows = data_lines(lines)
    gate_null = by_feed(F.col("feed"), lambda s: gate_value(F.col("values"), s).isNull())
    return rows.select("drop_file", "line_no", "feed", "values", gate_null.alias("gate_null"))


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: its feed and its header line normalised for comparison."""
    return (lines.where(F.col("line_no") == 1)
            .select("drop_file", "feed", header_names(F.col("line")).alias("found")))
