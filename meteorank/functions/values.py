"""Column expressions that validate and convert reading values.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.  Invalid input yields null rather than an
error, which keeps ANSI mode from failing a whole job on one dirty record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only: the accepted form of an integer reading.
INT_TEXT = r"^[+-]?[0-9]+\z"

# A decimal number with optional fraction and exponent, or NaN / Infinity, optionally signed,
# with surrounding white space allowed: the accepted form of a floating-point reading.
FLOAT_TEXT = (r"^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*$")

TMIN = "TMIN"
TMAX = "TMAX"
TEMPERATURE_ELEMENTS = (TMIN, TMAX)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_value(text: Column | str) -> Column:
    """The text as a signed 32-bit integer, or null if it is not one exactly.

    Leading or trailing spaces, decimals, exponents, non-ASCII digits and values
    outside -2147483648..2147483647 all give null.
    """
    t = _col(text)
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def float_value(text: Column | str) -> Column:
    """The text as a double when it is a decimal number, NaN or Infinity; else null."""
    t = _col(text)
    return F.when(t.rlike(FLOAT_TEXT), F.trim(t, F.lit(" \t\n\r\f\u000b")).try_cast("double"))


def year_value(date_text: Column | str) -> Column:
    """The year of an observation date: its first four characters as an optionally signed
    ASCII integer, or null.  ``1884-03-02`` gives 1884 and ``xx`` gives null."""
    head = F.substring(_col(date_text), 1, 4)
    return F.when(head.rlike(INT_TEXT), head.try_cast("int"))


def date_value(date_text: Column | str) -> Column:
    """Eight ASCII digits that form a real date ``yyyyMMdd`` from year 0001 on, or null."""
    t = _col(date_text)
    dashed = F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
    return F.when(t.rlike(r"^[0-9]{8}\z") & ~t.startswith("0000"), dashed.try_cast("date"))


def truncated_mean(total: str, count: str) -> Column:
    """Integer mean of two integral columns, named, truncated toward zero (-7 over 2
    gives -3.0), as a double.  Null when the count is zero.  Uses integral ``div``, so
    it stays exact for sums beyond the 53 bits a double holds."""
    return F.when(F.col(count) > 0,
                  F.expr(f"`{total}` div `{count}`").cast("double"))


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Fractional mean as a double; null when the count is zero."""
    total, count = _col(total), _col(count)
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def number_text(value: Column | str) -> Column:
    """A double written as ``12.0``, ``-3.0``, ``1.0E7`` or ``1.0E-4``."""
    return _col(value).cast("string")
