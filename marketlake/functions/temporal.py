"""Timestamp parsing for wall-clock text with no zone.

Each step reads its input once: the month-first form is rewritten to ISO
text, an ISO pattern whose year part lists the allowed years extracts the
value ('' when the text does not match), and ``try_cast`` rejects
impossible dates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, functions as F

from marketlake.functions.text import ident, sql_str, trim_sql

# Accepted forms: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss, yyyy-MM-dd
# (midnight) and MM/dd/yyyy HH:mm.
ISO_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
US_FORM = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"
US_AS_ISO = "$3-$1-$2 $4:$5:00"

DEFAULT_YEARS = (2000, 2025)


def iso_form_for_years(years: tuple[int, int]) -> str:
    """ISO_FORM whose year must be one of the years in the inclusive range."""
    listed = "|".join(f"{y:04d}" for y in range(int(years[0]), int(years[1]) + 1))
    return ISO_FORM.replace("^[0-9]{4}", f"^({listed})", 1)


def parse_timestamp_sql(e: str, years: tuple[int, int] = DEFAULT_YEARS) -> str:
    rewritten = f"regexp_replace({e}, {sql_str(US_FORM)}, {sql_str(US_AS_ISO)})"
    extracted = f"regexp_extract({rewritten}, {sql_str(iso_form_for_years(years))}, 0)"
    return f"try_cast({extracted} AS timestamp_ntz)"


def timestamp_steps(years: tuple[int, int] = DEFAULT_YEARS) -> tuple:
    """Ordered steps for ``transform_columns``: trim, then parse within the years."""
    return (trim_sql, partial(parse_timestamp_sql, years=years))


def clean_timestamp(c: str, years: tuple[int, int] = DEFAULT_YEARS) -> Column:
    """Text in an accepted form with a year in ``years`` to ``timestamp_ntz``, else null."""
    return F.expr(parse_timestamp_sql(trim_sql(ident(c)), years))


def year_month(c: str) -> Column:
    """``yyyy-MM`` bucket of a timestamp; null stays null."""
    return F.expr(f"date_format({ident(c)}, 'yyyy-MM')")
