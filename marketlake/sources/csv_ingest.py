"""CSV ingestion into the raw layer.

A source file is read with a header as all-text columns; quoted fields may
hold commas, doubled quotes and line breaks.  Large sources are read in splits.
Where a line may begin inside a quoted field, the number of quotation marks
before it tells; only sources whose quotation marks are ambiguous are left to one
task per file.  The row's position in its source, by file name and then within
the file, is kept as ``load_seq`` so that "first" keeps its meaning after any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.functions.text import ident
from marketlake.session import materialize
from marketlake.sources.layers import Lake, counts_frame
from marketlake.sources.raw import apply_null_tokens

ORDER = "load_seq"
ROWS_PER_TASK = 1 << 33     # generated ids count a task's rows in their lower 33 bits
ONE_TASK_BYTES = 128 << 20  # sources up to this size are read whole, without a look at their lines
QUOTED_FIELD = '(^|,)"[^"]*"(?=,|$)'    # once doubled quotes are taken away


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def one_record_a_line(spark: SparkSession, path: str) -> bool:
    """Whether every line of the files holds a whole record.

    Doubled quotes and then whole quoted fields are taken away; a quotation mark
    that is left may open a field that ends on another line.  Blank lines and
    stray carriage returns also count as doubtful.
    """
    line = F.regexp_replace("value", '""|\r$', "")
    rest = F.regexp_replace(line, QUOTED_FIELD, "$1")
    doubtful = rest.contains('"') | line.contains("\r") | (F.trim(line) == "")
    return spark.read.text(path, lineSep="\n").where(doubtful).isEmpty()


def _located_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the files, stored with their split, their order in it and what their task read before them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add to each line how many quotation marks its task read before it, and how many lines after an even and an odd number.

        Blank lines are not counted: outside a field they are no records.
        """
        quotes = even = odd = 0
        for batch in batches:
            value = batch.column("value")
            own = pc.count_substring(value, '"').to_numpy(zero_copy_only=False).astype(np.int64)
            before = quotes + np.cumsum(own) - own
            filled = pc.not_equal(value, "").to_numpy(zero_copy_only=False)
            evens, odds = (filled & (before % 2 == rest) for rest in (0, 1))
            counts = (before, even + np.cumsum(evens) - evens, odd + np.cumsum(odds) - odds)
            quotes, even, odd = quotes + int(own.sum()), even + int(evens.sum()), odd + int(odds.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.int64()) for c in counts)],
                                             names=[*batch.schema.names, "_quotes", "_even", "_odd"])

    text = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"))
    # stored first: another reading might cut the files into other splits
    return materialize(text.mapInArrow(count, "value string, _file string, _block bigint, _row bigint, "
                                              "_quotes bigint, _even bigint, _odd bigint"), "located-lines")


def _records_in_splits(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    """The records of files with quoted line breaks and their positions, or None if a quotation mark is ambiguous.

    A line begins inside a field if an odd number of quotation marks comes before it
    in its file.  Tasks count them from their own start; one row per split then
    tells what came before.  Only records of several lines are shuffled.
    """
    lines = _located_lines(spark, path)
    own, filled = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))), F.col("value") != ""
    in_file = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    in_all = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)    # one row per split
    earlier = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    splits = (lines.groupBy("_file", "_block")
              .agg(F.min("_quotes").alias("_first"), F.sum(own).alias("_own"),
                   *(F.struct(F.min(name).alias("first"), F.count_if(filled & (F.col("_quotes") % 2 == rest)).alias("starts"))
                     .alias(f"{name}_lines") for rest, name in enumerate(("_even", "_odd"))))
              .withColumn("_shift", (earlier("_own", in_file) + F.col("_first")) % 2)
              .withColumn("_lines", F.when(F.col("_shift") == 0, F.col("_even_lines")).otherwise(F.col("_odd_lines")))
              .select("_file", "_block", "_shift",
                      (earlier("_lines.starts", in_file) - F.col("_lines.first")).alias("_in_file"),
                      (earlier("_lines.starts", in_all) - F.col("_lines.first")
                       - F.dense_rank().over(Window.orderBy("_file"))).alias("_in_all")))     # each file has a header
    inside = (F.col("_quotes") + F.col("_shift")) % 2
    starts = F.when(F.col("_shift") == 0, F.col("_even")).otherwise(F.col("_odd")) - inside
    placed = (lines.join(F.broadcast(splits), ["_file", "_block"]).where((inside == 1) | filled)
              .select("value", "_block", "_row", (inside == 1).alias("_inside"), ((inside + own) % 2 == 1).alias("_open"),
                      (F.col("_in_file") + starts == 0).alias("_header"), (F.col("_in_all") + starts).alias(ORDER)))
    whole = F.concat(F.when(F.col("_inside"), '"x').otherwise(""), "value", F.when(F.col("_open"), 'x"').otherwise(""))
    rest = F.regexp_replace(F.regexp_replace(whole, '""', ""), QUOTED_FIELD, "$1")
    looked = placed.agg(F.max(rest.contains('"') | rest.contains("\r")).alias("doubtful"),
                        F.count_distinct(F.when(F.col("_header"), F.col("value"))).alias("headers")).first()
    if looked.doubtful or looked.headers != 1:
        return None
    rows, several = placed.where(~F.col("_header")), F.col("_inside") | F.col("_open")
    joined = (rows.where(several).groupBy(ORDER)
              .agg(F.array_sort(F.collect_list(F.struct("_block", "_row", "value"))).alias("_parts"))
              .select(F.array_join("_parts.value", "\n").alias("value"), ORDER))
    record = F.from_csv("value", ", ".join(f"{ident(c)} string" for c in columns),
                        {"escape": '"', "multiLine": "true", "lineSep": "\n"})
    return rows.where(~several).select("value", ORDER).union(joined).select(record.alias("_record"), ORDER).select("_record.*", ORDER)


def read_source_csv(spark: SparkSession, path: str, multiline: bool | None = None) -> DataFrame:
    """One CSV file (or folder of them) as all-text rows with a load position.

    The position counts the records before a row in the whole source: files in
    the order of their paths, whatever tasks read them.  ``multiline`` says
    whether records may go on over several lines; by default large sources are
    looked at to find out.
    """
    large = False
    if multiline is None:
        p, files = _file_system(spark, path)
        large = files.getContentSummary(p).getLength() > ONE_TASK_BYTES
        multiline = not large or not one_record_a_line(spark, path)
    header = spark.read.csv(path, header=True, inferSchema=False, multiLine=multiline,
                            escape='"').schema
    if large and multiline:
        records = _records_in_splits(spark, path, header.names)
        if records is not None:
            return apply_null_tokens(records)
    schema = StructType([StructField(f.name, StringType(), True) for f in header.fields])
    df = spark.read.csv(path, header=True, schema=schema, multiLine=multiline, escape='"',
                        mode="PERMISSIVE", enforceSchema=False)
    row = F.monotonically_increasing_id()
    if multiline and len(df.inputFiles()) < 2:     # one file in one split
        return apply_null_tokens(df).withColumn(ORDER, row)
    # stored first: another reading might cut the files into other splits
    located = materialize(df.select("*", F.col("_metadata.file_path").alias("_file"),
                                    F.col("_metadata.file_block_start").alias("_block"),
                                    row.bitwiseAND(F.lit(ROWS_PER_TASK - 1)).alias("_row")), "located-rows")
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)   # one row per split
    splits = (located.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .select("_file", "_block", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    placed = located.join(F.broadcast(splits), ["_file", "_block"]).withColumn(
        ORDER, F.col("_before") + F.col("_row") - F.col("_first"))
    return apply_null_tokens(placed.select(*df.columns, ORDER))


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """The first n rows in load order (all rows when fewer); not a sample.

    Planned as a take-ordered step: each task keeps its own first n rows.
    """
    return df.orderBy(ORDER).limit(n)


def ingest_raw_layer(spark: SparkSession, sources: Mapping[str, str], lake_root: str,
                     multiline: bool | None = None,
                     row_caps: Mapping[str, int] | None = None) -> DataFrame:
    """Load each listed source file into the raw layer; report rows per table.

    A listed file that does not exist is skipped: it gives no row and its
    old raw table stays as it was.  ``row_caps`` optionally keeps only the
    first n rows of a source (no cap by default).
    """
    lake = Lake(spark, lake_root)
    rows = []
    for table, path in sources.items():
        p, files = _file_system(spark, path)
        if not files.exists(p):
            continue
        df = read_source_csv(spark, path, multiline)
        if row_caps and table in row_caps:
            df = first_rows(df, row_caps[table])
        cols = [ORDER] + [c for c in df.columns if c != ORDER]
        rows.append((table, lake.write("raw", table, df.select(*cols))))
    return counts_frame(spark, rows, "table_name string, row_count bigint")
