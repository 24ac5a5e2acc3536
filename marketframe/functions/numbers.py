"""Numeric cleaning: NaN handling, rounding and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketframe.functions.dates import strip_blank

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent.  No thousands separators, hex, NaN or infinity words.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.when(~F.isnan(c), c)


def round_half_away(c: Column) -> Column:
    """Round to a whole number, halves away from zero, as BIGINT.

    NULL and NaN give NULL; values outside the BIGINT range give NULL instead
    of failing the job.
    """
    return F.round(nan_to_null(c), 0).try_cast("bigint")


def is_finite(c: Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def parse_plain_decimal(text: Column) -> Column:
    """The double value of a plain decimal text, else NULL.

    White space around the text is ignored.  Text that is not a plain decimal,
    or whose value overflows a double, gives NULL.
    """
    trimmed = strip_blank(text)
    value = trimmed.try_cast("double")
    return F.when(trimmed.rlike(PLAIN_DECIMAL) & is_finite(value), value)
