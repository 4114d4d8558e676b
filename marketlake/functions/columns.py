"""Apply per-column rules in one projection."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from marketlake.functions.text import ident

Step = Callable[[str], str]


def transform_columns(df: DataFrame, rules: Mapping[str, Sequence[Step]],
                      output: Sequence[str] | None = None) -> DataFrame:
    """Rewrite named columns by chaining their steps; other columns pass through.

    A step maps the SQL text of its input to the SQL text of its output.
    The chain for each column becomes one expression and all columns one
    projection.  Steps read their input once, so chaining repeats no work.
    ``output`` picks and orders the final columns.
    """
    exprs = []
    for c in (output if output is not None else df.columns):
        e = ident(c)
        for step in rules.get(c, ()):
            e = step(e)
        exprs.append(f"{e} AS {ident(c)}")
    return df.selectExpr(*exprs)
