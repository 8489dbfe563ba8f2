"""Validation and parsing of numbers written as text in raw input lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional fraction and an optional exponent, with white
# space allowed around it. NaN, infinities, hex and any other spelling are not numbers.
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

# An integer: optional sign and digits, with white space allowed around it.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

# Leading or trailing white space (spaces, tabs, carriage returns, line feeds and the like).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """``text`` without leading and trailing white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def is_number(text: Column) -> Column:
    """True when ``text`` is spelled as a number (it may still overflow to infinity)."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def is_integer(text: Column) -> Column:
    """True when ``text`` is spelled as an integer."""
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def is_finite(value: Column) -> Column:
    """True for a double that is neither NaN nor infinite (false for null)."""
    return F.coalesce(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), F.lit(False))


def to_double(text: Column) -> Column:
    """``text`` as a double, null when it does not parse."""
    return strip_space(text).try_cast("double")


def to_long(text: Column) -> Column:
    """``text`` as a 64-bit integer when it is spelled as one and fits, else null."""
    return F.when(is_integer(text), strip_space(text).try_cast("bigint"))


def to_int(text: Column) -> Column:
    """``text`` as a 32-bit integer when it is spelled as one and fits, else null."""
    return F.when(is_integer(text), strip_space(text).try_cast("int"))
