"""Number tokens of sample strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_decimal(token: Column) -> Column:
    """True when the token is a plain decimal number (no NaN, no infinity)."""
    return token.rlike(DECIMAL_RE)


def to_double(token: Column) -> Column:
    """The token as a double when it is a decimal number, else null."""
    return F.when(is_decimal(token), token.try_cast("double"))
