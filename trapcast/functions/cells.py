"""Column expressions that turn raw feed text into numbers.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and
never call Python per row. With ANSI mode on, a bad cast fails the job, so every cast below is
guarded by :func:`is_decimal`; the strict variants raise on purpose with the offending value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.config import ReadingPreset

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# An optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# The trace token after trimming.
TRACE_TOKEN = "T"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c: str | Column) -> Column:
    """True when the text is a decimal number (no exponent, no spaces)."""
    return col(c).rlike(DECIMAL_PATTERN)


def is_missing(c: str | Column, tokens: tuple[str, ...], trim: bool = True) -> Column:
    """True when the cell is one of the missing tokens (after trimming, if asked)."""
    value = F.trim(col(c)) if trim else col(c)
    return value.isin(*tokens)


def sentinel_to_null(c: str | Column, tokens: tuple[str, ...] = ("M", "-")) -> Column:
    """Null for a missing token after trimming; any other cell exactly as delivered."""
    return F.when(~is_missing(c, tokens, trim=True) | col(c).isNull(), col(c))


def trace_to_value(c: str | Column, trace_value: float, tokens: tuple[str, ...] = ("M", "-")) -> Column:
    """Rain or snow text to a number: trace is ``trace_value``, missing and junk are null."""
    t = F.trim(col(c))
    return (
        F.when(t == TRACE_TOKEN, F.lit(trace_value))
        .when(t.isin(*tokens), F.lit(None).cast("double"))
        .when(is_decimal(t), t.cast("double"))
    )


def measure_state(c: str, preset: ReadingPreset) -> tuple[Column, Column]:
    """``(value, malformed)`` of one measure cell under a preset.

    ``value`` is the cell as a double: null for a missing token, the preset's trace value for a
    trace token in a trace column, else the trimmed text as a number. ``malformed`` is true when
    the cell is present but none of those. A null cell is missing, not malformed.
    """
    raw = F.col(c)
    trimmed = F.trim(raw)
    missing = is_missing(raw, preset.missing_tokens, trim=preset.trim_before_missing)
    trace = (
        (trimmed == TRACE_TOKEN) if c in preset.trace_columns and preset.trace_value is not None
        else F.lit(False)
    )
    number = is_decimal(trimmed)
    value = (
        F.when(raw.isNull() | missing, F.lit(None).cast("double"))
        .when(trace, F.lit(preset.trace_value).cast("double"))
        .when(number, trimmed.cast("double"))
    )
    malformed = raw.isNotNull() & ~missing & ~trace & ~number
    return value, malformed


def require(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """``df``, or a job failure naming the column and text where a check is true.

    ``checks`` has a condition for each column. They are a filter, as Spark leaves out columns that
    nothing reads, and with them any failure in their expressions.
    """
    found = None
    for c, bad in checks.items():
        error = F.raise_error(F.concat(F.lit(f"cannot read {c}: '"), F.coalesce(F.col(c).cast("string"), F.lit("NULL")), F.lit("'")))
        found = F.when(bad, error) if found is None else found.when(bad, error)
    return df if found is None else df.where(found.otherwise(F.lit(True)))


def strict_double(c: str, value: Column, malformed: Column) -> Column:
    """The cleaned value, or a job failure naming the column and the text it could not read."""
    return F.when(
        malformed,
        F.raise_error(F.concat(F.lit(f"not a number in {c}: '"), F.col(c), F.lit("'"))),
    ).otherwise(value)
