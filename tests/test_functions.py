"""Column rules: trimming, names, numbers and times."""

from pyspark.sql import functions as F

from marketlake.functions import (
    COUNT_STEPS, INTEGER_STEPS, NON_NEGATIVE_STEPS, NUMBER_STEPS, in_range_step, location_code,
    timestamp_steps, title_sql, transform_columns, trim_sql, upper_sql,
)
from marketlake.sources.raw import apply_null_tokens


def _one_col(spark, values, rules):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r.x for r in transform_columns(df, {"x": rules}).collect()]


def test_null_tokens_exact_match(spark):
    df = spark.createDataFrame([("NA",), ("null",), ("",), ("Na",), (" NA",)], "x string")
    assert [r.x for r in apply_null_tokens(df).collect()] == [None, None, None, "Na", " NA"]


def test_trim_unicode_whitespace(spark):
    got = _one_col(spark, ["\tok\r\n", "  ", None, " a b　"], (trim_sql,))
    assert got == ["ok", None, None, "a b"]


def test_title_words(spark):
    got = _one_col(spark, ["SÃO \t joão do  meriti", "mogi-guacu d'oeste", "  "], (title_sql,))
    assert got == ["São João Do Meriti", "Mogi-guacu D'oeste", None]


def test_location_code(spark):
    df = spark.createDataFrame([(" sp ",), ("BR-SP",), ("",)], "s string")
    df = transform_columns(df, {"s": (upper_sql,)})
    assert [r.c for r in df.select(location_code("s").alias("c")).collect()] == \
        ["BR-SP", "BR-BR-SP", None]


def test_numbers(spark):
    got = _one_col(spark, [" 5 ", "1e3", "1,5", "1d", "inf", "1e400", "R$ 30.00", "nan", "-2.5"],
                   NUMBER_STEPS)
    assert got == [5.0, 1000.0, None, None, None, None, None, None, -2.5]


def test_integers_truncate_toward_zero(spark):
    got = _one_col(spark, ["3.9", "-0.5", "abc", "2.0", "-3.7"], INTEGER_STEPS)
    assert got == [3, 0, None, 2, -3]


def test_non_negative_and_counts(spark):
    assert _one_col(spark, ["0", "-0", "-0.001", "12.5", "-3", "1e400"], NON_NEGATIVE_STEPS) \
        == [0.0, -0.0, None, 12.5, None, None]
    assert _one_col(spark, ["12.7", "-3", "-0.5", "0", "x"], COUNT_STEPS) == [12, None, 0, 0, None]
    assert _one_col(spark, ["0", "1", "5.9", "6", "4.6", "cinco", "-1"],
                    (*INTEGER_STEPS, in_range_step(1, 5))) == [None, 1, 5, None, 4, None, None]


def test_timestamps_forms_and_year_window(spark):
    values = ["1999-12-31 23:59:59", "2000-01-01", "2025-12-31 23:59:59", "2026-01-01",
              "2017-02-30 10:00:00", "2021-13-01 00:00:00", "0000-00-00 00:00:00",
              "01/05/2021 02:47", "2021-01-05T10:00:00", "sem data", "2021-1-5 10:00:00"]
    got = [None if v is None else v.isoformat(sep=" ")
           for v in _one_col(spark, values, timestamp_steps())]
    assert got == [None, "2000-01-01 00:00:00", "2025-12-31 23:59:59", None, None, None, None,
                   "2021-01-05 02:47:00", "2021-01-05 10:00:00", None, None]


def test_rules_stay_in_codegen(spark):
    df = spark.createDataFrame([("1",)], "x string")
    plan = transform_columns(df, {"x": INTEGER_STEPS})._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert F is not None
