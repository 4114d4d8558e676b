"""The column rules written as portable SQL text (DuckDB dialect).

These render the same rules as ``text``, ``numeric`` and ``temporal`` for
the SQL twins of the jobs, which state each job's result independently
of Spark.  Regular expressions are the same strings in both engines.
"""

from __future__ import annotations

from marketlake.functions.numeric import NUMBER_PATTERN
from marketlake.functions.temporal import DEFAULT_YEARS, ISO_FORM, US_FORM
from marketlake.functions.text import ANY_WS, EDGE_WS, NULL_TOKENS


def q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def tokens_sql(c: str) -> str:
    listed = ", ".join(q(t) for t in NULL_TOKENS)
    return f"CASE WHEN {c} IN ({listed}) THEN NULL ELSE {c} END"


def trim_sql(c: str) -> str:
    return f"nullif(regexp_replace({c}, {q(EDGE_WS)}, '', 'g'), '')"


def title_sql(c: str) -> str:
    collapsed = f"regexp_replace({trim_sql(c)}, {q(ANY_WS)}, ' ', 'g')"
    return (f"array_to_string(list_transform(string_split({collapsed}, ' '), "
            f"lambda w: upper(w[1]) || lower(w[2:])), ' ')")


def number_sql(c: str) -> str:
    t = trim_sql(c)
    v = f"CASE WHEN regexp_full_match({t}, {q(NUMBER_PATTERN)}) THEN try_cast({t} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def integer_sql(c: str) -> str:
    return f"try_cast(trunc({number_sql(c)}) AS BIGINT)"


def non_negative_sql(v: str) -> str:
    return f"CASE WHEN {v} >= 0 THEN {v} END"


def timestamp_sql(c: str, years: tuple[int, int] = DEFAULT_YEARS) -> str:
    t = trim_sql(c)
    ts = (f"try_cast(CASE WHEN regexp_full_match({t}, {q(ISO_FORM)}) THEN {t} "
          f"WHEN regexp_full_match({t}, {q(US_FORM)}) "
          f"THEN regexp_replace({t}, {q(US_FORM)}, '\\3-\\1-\\2 \\4:\\5:00') END AS TIMESTAMP)")
    return f"CASE WHEN year({ts}) BETWEEN {years[0]} AND {years[1]} THEN {ts} END"


def raw_sql(table: str, columns, with_order: bool = True) -> str:
    """A raw view with missing-value markers turned into null."""
    cols = (["load_seq"] if with_order else []) + [f"{tokens_sql(c)} AS {c}" for c in columns]
    return f"SELECT {', '.join(cols)} FROM {table}"
