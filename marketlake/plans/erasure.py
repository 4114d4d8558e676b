"""Erasing people who asked to be forgotten from every layer of a stored lake.

The raw rows that stay are first stored beside the layers.  From then on the
erasure can be completed from them: a stop at any later point is made good by the
next call, and one before leaves the lake as it was.  The tables of the
layers are then replaced, and the stored copies emptied, so that no file of the
lake holds an erased row.  Copies outside the lake, such as source files, exports and
intermediate tables in the checkpoint folder, are for their owners to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from marketlake.functions import DEFAULT_YEARS
from marketlake.plans import reports
from marketlake.plans.pipeline import (
    CLEAN_ORDER, build_model_layer, build_reports_layer, clean_tables_from, run_concurrently,
)
from marketlake.sources.layers import Lake, counts_frame
from marketlake.sources.raw import RAW_TABLES

PERSON = "customer_unique_id"
PERSONAL = ("buyers", "purchases", "purchase_lines", "payments", "reviews")
CLEANED = (*PERSONAL, "geo_points")     # geo points only because the cleaners' counts are stored together
STORED = {"raw": RAW_TABLES, "clean": CLEAN_ORDER, "model": ("order_customers", "order_products", "sales"),
          "reports": tuple(reports.STORED_REPORTS)}
STAGE, STARTED = "erasure", "started"
LISTS = {"people": PERSON, "accounts": "customer_id", "orders": "order_id"}     # stored ids to erase, and their column
COUNTS = "layer string, table_name string, rows_before bigint"


class StoredIds:
    """Distinct ids, stored with a list of their short hashes.

    The list takes four bytes an id, so Spark can send it to all tasks even for
    a million ids.  Only rows whose hash is listed are then shuffled, to compare the ids.
    """

    def __init__(self, lake: Lake, name: str, rows: DataFrame):
        self.column = LISTS[name]
        lake.write(STAGE, name, rows.select(F.col(self.column).cast("string")).na.drop().distinct())
        self.ids = lake.read(STAGE, name)
        lake.write(STAGE, f"{name}_hashes", self.ids.select(F.hash(self.column).alias("_hash")).distinct())
        self.hashes = lake.read(STAGE, f"{name}_hashes")

    def _look_up(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self.hashes, F.hash(self.column) == F.col("_hash"), how)

    def rows_with(self, rows: DataFrame) -> DataFrame:
        return self._look_up(rows, "left_semi").join(self.ids, self.column, "left_semi").select(*rows.columns)

    def rows_without(self, rows: DataFrame) -> DataFrame:
        """All other rows, also those without an id."""
        same_hash = self._look_up(rows, "left_semi").join(self.ids, self.column, "left_anti")
        return self._look_up(rows, "left_anti").unionByName(same_hash)


def remaining_rows(lake: Lake, people: StoredIds) -> dict[str, DataFrame]:
    """The raw rows that stay of each table with rows of people, given the people to erase.

    A buyer account goes with all its rows if any of them names such a person,
    and a purchase with all its rows, lines, payments and reviews if any of its
    rows names such an account.  Rows without the id in question stay.
    """
    raw = {t: lake.read("raw", t) for t in PERSONAL}
    accounts = StoredIds(lake, "accounts", people.rows_with(raw["buyers"].select(PERSON, "customer_id")))
    orders = StoredIds(lake, "orders", accounts.rows_with(raw["purchases"].select("customer_id", "order_id")))
    return {"buyers": accounts.rows_without(people.rows_without(raw["buyers"])),
            "purchases": orders.rows_without(accounts.rows_without(raw["purchases"])),
            **{t: orders.rows_without(raw[t]) for t in ("purchase_lines", "payments", "reviews")}}


def _row_counts(lake: Lake) -> list[tuple[str, str, int]]:
    tables = [(layer, table) for layer, names in STORED.items() for table in names]
    counted = run_concurrently({at: (lambda at=at: lake.read(*at).count()) for at in tables})
    return [(*at, rows) for at, rows in counted]


def _started(lake: Lake) -> list[tuple[str, str, int]]:
    """Row counts from before an erasure that was stopped, or nothing."""
    try:
        return [tuple(row) for row in lake.read(STAGE, STARTED).collect()]
    except AnalysisException:       # never written, or stopped while writing
        return []


def _complete(lake: Lake, years: tuple[int, int]) -> None:
    """Replace every table that held people by one built from the stored remaining rows."""
    staged = {t: lake.read(STAGE, t) for t in PERSONAL}
    run_concurrently({t: (lambda t=t: lake.write("raw", t, staged[t])) for t in PERSONAL})
    clean_tables_from(lake.spark, lake.layer_root("raw"), lake, years, CLEANED)
    build_model_layer(lake.spark, lake.root)
    build_reports_layer(lake.spark, lake.root)
    lake.write(STAGE, STARTED, lake.spark.createDataFrame([], COUNTS))
    for table, rows in staged.items():
        lake.write(STAGE, table, lake.spark.createDataFrame([], rows.schema))


def erase_people(spark: SparkSession, root: str, people: DataFrame,
                 years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Erase everyone in the customer_unique_id column of ``people`` from a lake made by refresh_lake.

    All layers end as a refresh from the remaining raw rows would leave them.
    Returns layer, table_name, rows_before and rows_after of every stored table;
    after a stop, rows_before are those from before the stopped call.  Erasing the
    same people again changes nothing.  Nothing else may write to the lake meanwhile.
    """
    lake = Lake(spark, root)
    asked = StoredIds(lake, "people", people)       # stored, as people may be read from the lake itself
    before = _started(lake)
    if before:
        _complete(lake, years)
    before = before or _row_counts(lake)
    if not asked.rows_with(lake.read("raw", "buyers").select(PERSON)).isEmpty():
        remaining = remaining_rows(lake, asked)
        run_concurrently({t: (lambda t=t: lake.write(STAGE, t, remaining[t])) for t in PERSONAL})
        lake.write(STAGE, STARTED, spark.createDataFrame(before, COUNTS).coalesce(1))
        _complete(lake, years)
    for name, column in LISTS.items():
        lake.write(STAGE, name, spark.createDataFrame([], f"{column} string"))
        lake.write(STAGE, f"{name}_hashes", spark.createDataFrame([], "_hash int"))
    after = [rows for *_, rows in _row_counts(lake)]
    return counts_frame(spark, [(*row, rows) for row, rows in zip(before, after)], f"{COUNTS}, rows_after bigint")
