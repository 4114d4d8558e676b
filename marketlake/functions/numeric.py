"""Lenient number parsing that never raises under ANSI mode.

Every rule reads its input exactly once, so rules chain into one
expression without repeating work, and an expression the optimizer
copies into a pushed-down filter stays linear.  Conditional rules use
``regexp_extract`` (no match gives '', which casts to null), ``nullif``
(whose first argument Spark evaluates once) and clamping.  Rules come as
SQL-text functions (``*_sql``) for ``transform_columns`` and as Column
helpers over a column name.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, functions as F

from marketlake.functions.text import ident, sql_str, trim_sql

_DECIMAL = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Plain decimal numbers with an optional exponent.  Spark's cast would also
# accept suffixes such as ``1d``, hex floats, ``NaN`` or ``Infinity``.
NUMBER_PATTERN = rf"^[+-]?{_DECIMAL}$"
# The same, but only values that are not negative (a negative zero is zero).
NON_NEGATIVE_PATTERN = r"^(\+?" + _DECIMAL + r"|-(0+\.?0*|\.0+)([eE][+-]?[0-9]+)?)$"


def plain_number_sql(e: str) -> str:
    return f"try_cast(regexp_extract({e}, {sql_str(NUMBER_PATTERN)}, 0) AS double)"


def plain_non_negative_sql(e: str) -> str:
    return f"try_cast(regexp_extract({e}, {sql_str(NON_NEGATIVE_PATTERN)}, 0) AS double)"


def finite_sql(e: str) -> str:
    # the patterns exclude NaN; overflow such as 1e400 gives an infinity
    return f"nullif(nullif({e}, double('inf')), double('-inf'))"


def truncate_sql(e: str) -> str:
    return f"try_cast({e} AS bigint)"


def non_negative_sql(e: str) -> str:
    return f"nullif(greatest({e}, -1), -1)"


def in_range_sql(e: str, lo: int, hi: int) -> str:
    lo, hi = int(lo), int(hi)
    return f"nullif(nullif(least(greatest({e}, {lo - 1}), {hi + 1}), {lo - 1}), {hi + 1})"


# Ordered steps for ``transform_columns``.
NUMBER_STEPS = (trim_sql, plain_number_sql, finite_sql)
INTEGER_STEPS = (*NUMBER_STEPS, truncate_sql)
NON_NEGATIVE_STEPS = (trim_sql, plain_non_negative_sql, finite_sql)
COUNT_STEPS = (*INTEGER_STEPS, non_negative_sql)


def in_range_step(lo: int, hi: int):
    """A step that nulls whole numbers outside ``lo..hi``."""
    return partial(in_range_sql, lo=lo, hi=hi)


def _chain(c: str, steps) -> Column:
    e = ident(c)
    for step in steps:
        e = step(e)
    return F.expr(e)


def number(c: str) -> Column:
    """Text to double; malformed or non-finite text gives null.

    ``12,50``, ``R$ 30.00``, ``abc``, ``inf`` and ``1e400`` all give null.
    """
    return _chain(c, NUMBER_STEPS)


def integer(c: str) -> Column:
    """``number`` truncated toward zero (``3.9`` gives 3, ``-0.5`` gives 0)."""
    return _chain(c, INTEGER_STEPS)


def non_negative_number(c: str) -> Column:
    """``number``, null when negative; zero stays."""
    return _chain(c, NON_NEGATIVE_STEPS)
