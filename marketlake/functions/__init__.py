"""Column rules used by the cleaners: text, numbers and times.

Rules are built from Spark SQL functions, so they stay inside whole-stage
code generation.  Each comes as a Column helper over a column name and as
a SQL-text step for ``transform_columns``.  Null in gives null out unless
a rule says otherwise.
"""

from marketlake.functions.text import (
    NULL_TOKENS, null_tokens_to_null, trim_ws, collapse_ws, title_words,
    upper_code, lower_label, location_code, fill_default,
    tokens_sql, trim_sql, collapse_sql, title_sql, upper_sql, lower_sql,
    location_code_sql, fill_default_sql,
)
from marketlake.functions.numeric import (
    NUMBER_PATTERN, NON_NEGATIVE_PATTERN, NUMBER_STEPS, INTEGER_STEPS, NON_NEGATIVE_STEPS,
    COUNT_STEPS, number, integer, non_negative_number, plain_number_sql,
    plain_non_negative_sql, finite_sql, truncate_sql, non_negative_sql, in_range_sql,
    in_range_step,
)
from marketlake.functions.temporal import (
    parse_timestamp_sql, iso_form_for_years, timestamp_steps, clean_timestamp, year_month,
    DEFAULT_YEARS,
)
from marketlake.functions.columns import transform_columns

__all__ = [
    "NULL_TOKENS", "null_tokens_to_null", "trim_ws", "collapse_ws", "title_words",
    "upper_code", "lower_label", "location_code", "fill_default",
    "tokens_sql", "trim_sql", "collapse_sql", "title_sql", "upper_sql", "lower_sql",
    "location_code_sql", "fill_default_sql",
    "NUMBER_PATTERN", "NON_NEGATIVE_PATTERN", "NUMBER_STEPS", "INTEGER_STEPS",
    "NON_NEGATIVE_STEPS", "COUNT_STEPS", "number", "integer", "non_negative_number",
    "plain_number_sql", "plain_non_negative_sql", "finite_sql", "truncate_sql",
    "non_negative_sql", "in_range_sql", "in_range_step",
    "parse_timestamp_sql", "iso_form_for_years", "timestamp_steps", "clean_timestamp",
    "year_month", "DEFAULT_YEARS", "transform_columns",
]
