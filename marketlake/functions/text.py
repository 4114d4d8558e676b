"""Text normalisation rules.

Each rule is written twice: as ``*_sql(expr) -> str``, a function from the
SQL text of its input to the SQL text of its output, and as a helper
taking a column name and returning a ``Column``.  ``transform_columns``
chains the text forms into one expression per column, so a whole cleaner
costs one projection and a handful of JVM calls to plan.  Every rule
reads its input once, so chaining never repeats work.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Cell values that mean "missing" in the source CSV files: the default
# missing-value markers of the common CSV readers, matched exactly
# (case-sensitive, untrimmed).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# White space as Python's str.strip() sees it: the Unicode White_Space
# characters plus the information separators U+001C to U+001F.  Written
# out so that Java regexes and RE2 (DuckDB) read the same class.
WS_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_WS = f"^{WS_CLASS}+|{WS_CLASS}+$"
ANY_WS = f"{WS_CLASS}+"


def ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_str(value: str) -> str:
    """A Spark SQL string literal (raw form, so backslashes stay)."""
    if "'" in value:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "r'" + value + "'"


# ---- rules as SQL text ----

def tokens_sql(e: str, tokens=NULL_TOKENS) -> str:
    listed = ", ".join(sql_str(t) for t in tokens)
    return f"CASE WHEN {e} IN ({listed}) THEN NULL ELSE {e} END"


def trim_sql(e: str) -> str:
    # nullif evaluates its first argument once
    return f"nullif(regexp_replace({e}, {sql_str(EDGE_WS)}, ''), '')"


def collapse_sql(e: str) -> str:
    return f"regexp_replace({e}, {sql_str(ANY_WS)}, ' ')"


def title_sql(e: str) -> str:
    return f"initcap({collapse_sql(trim_sql(e))})"


def upper_sql(e: str) -> str:
    return f"upper({trim_sql(e)})"


def lower_sql(e: str) -> str:
    return f"lower({trim_sql(e)})"


def location_code_sql(e: str, prefix: str = "BR-") -> str:
    return f"concat({sql_str(prefix)}, {e})"


def fill_default_sql(e: str, label: str) -> str:
    return f"coalesce({e}, {sql_str(label)})"


# ---- the same rules as Column helpers over a column name ----

def null_tokens_to_null(c: str, tokens=NULL_TOKENS) -> Column:
    """Null when the value is exactly one of the missing-value markers."""
    return F.expr(tokens_sql(ident(c), tokens))


def trim_ws(c: str) -> Column:
    """Strip outer white space (any Unicode space, tab, CR, LF); blank gives null.

    Spark's ``trim`` removes only the space character, which leaves the
    tabs and CR/LF found around source values.
    """
    return F.expr(trim_sql(ident(c)))


def collapse_ws(c: str) -> Column:
    """Replace every inner run of white space with one space."""
    return F.expr(collapse_sql(ident(c)))


def title_words(c: str) -> Column:
    """Trim, collapse white space and capitalise each space-separated word.

    Accents stay; hyphens and apostrophes start no word, so
    ``mogi-guacu d'oeste`` becomes ``Mogi-guacu D'oeste``.
    """
    return F.expr(title_sql(ident(c)))


def upper_code(c: str) -> Column:
    """Trim then upper-case (state codes)."""
    return F.expr(upper_sql(ident(c)))


def lower_label(c: str) -> Column:
    """Trim then lower-case (status and type labels)."""
    return F.expr(lower_sql(ident(c)))


def location_code(state: str, prefix: str = "BR-") -> Column:
    """Country prefix plus a cleaned state; null when the state is null.

    ``concat`` (not ``concat_ws``) keeps the null.
    """
    return F.expr(location_code_sql(ident(state), prefix))


def fill_default(c: str, label: str) -> Column:
    """Replace null with a fixed label."""
    return F.expr(fill_default_sql(ident(c), label))
