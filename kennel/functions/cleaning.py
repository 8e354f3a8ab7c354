"""Column expressions behind the cleaning rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Comparisons are exact: no trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label given to log rows that carry no activity label; health visits have none.
HEALTH_LABEL = "Health"

# Short activity labels and the canonical labels they stand for.
CANONICAL_LABELS = {"Walk": "Walking", "Play": "Playing", "Rest": "Resting"}

# The labels the report expects; anything else passes through unchanged.
ALLOWED_LABELS = ("Walking", "Playing", "Resting", "Health")

# Duration text meaning "not recorded".
DURATION_SENTINEL = "-"

# Duration recorded for every row labelled Health.
HEALTH_DURATION = "0"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_label(label: str | Column, default: str = HEALTH_LABEL) -> Column:
    """A NULL label becomes ``default``."""
    return F.coalesce(_col(label), F.lit(default))


def canonical_label(label: str | Column, mapping: dict[str, str] | None = None) -> Column:
    """Exact short labels become their canonical form; all else is unchanged."""
    mapping = CANONICAL_LABELS if mapping is None else mapping
    c = _col(label)
    expr = None
    for short, full in mapping.items():
        expr = (F.when(c == short, F.lit(full)) if expr is None
                else expr.when(c == short, F.lit(full)))
    return c if expr is None else expr.otherwise(c)


def clean_label(label: str | Column) -> Column:
    """Cleaning steps 1 and 2: NULL to Health, then short labels expanded."""
    return canonical_label(default_label(label))


def sentinel_to_null(value: str | Column, sentinel: str = DURATION_SENTINEL) -> Column:
    """A value equal to ``sentinel`` becomes NULL."""
    return F.nullif(_col(value), F.lit(sentinel))


def conditional_override(value: str | Column, condition: Column, replacement: str) -> Column:
    """Rows meeting ``condition`` get ``replacement`` whatever they held."""
    return F.when(condition, F.lit(replacement)).otherwise(_col(value))


def clean_duration(duration: str | Column, cleaned_label: Column) -> Column:
    """Cleaning steps 3 and 4: dash to NULL, then Health rows get '0'."""
    return conditional_override(sentinel_to_null(duration), cleaned_label == HEALTH_LABEL,
                                HEALTH_DURATION)


def blank_if_null(value: str | Column) -> Column:
    """Cleaning step 5 for free-text columns: NULL becomes ''."""
    return F.coalesce(_col(value), F.lit(""))


def year_month(date: str | Column) -> Column:
    """Month key 'yyyy-MM' with a four-digit year; NULL for a NULL date."""
    return F.date_format(_col(date), "yyyy-MM")


def numeric_minutes(duration: str | Column) -> Column:
    """Opt-in numeric reading of duration text.

    Leading and trailing blanks are ignored; text that is not a decimal number
    gives NULL instead of failing.
    """
    text = F.regexp_replace(_col(duration), r"^\s+|\s+$", "")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent. Excludes forms a double parser would also accept, such
# as 'NaN', 'Infinity', '1.5d' or hexadecimal.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
