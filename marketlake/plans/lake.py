"""Lazy wiring from a folder of raw extracts to clean tables and sales.

Nothing here runs a job: each function returns a DataFrame whose plan
reads the raw Parquet tables, so Catalyst prunes columns and pushes
filters into the scans of whatever the caller finally asks for.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions import DEFAULT_YEARS
from marketlake.plans import clean, model
from marketlake.sources.raw import read_raw


def _memo(method):
    """Build a table's plan once per lake object; later calls reuse it."""
    @functools.wraps(method)
    def wrapper(self):
        key = method.__name__
        if key not in self._plans:
            self._plans[key] = method(self)
        return self._plans[key]
    return wrapper


class RawLake:
    """Clean and model tables derived on demand from one raw folder.

    Each table's plan is built once per object, so a job that uses the
    same table twice shares one plan (and Spark may reuse its exchanges).
    """

    def __init__(self, spark: SparkSession, root: str,
                 years: tuple[int, int] = DEFAULT_YEARS):
        self.spark = spark
        self.root = root
        self.years = years
        self._plans: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.root, table)

    # clean layer
    @_memo
    def buyers(self) -> DataFrame:
        return clean.clean_buyers(self.raw("buyers"))

    @_memo
    def merchants(self) -> DataFrame:
        return clean.clean_merchants(self.raw("merchants"))

    @_memo
    def purchases(self) -> DataFrame:
        return clean.clean_purchases(self.raw("purchases"), self.years)

    @_memo
    def lines(self) -> DataFrame:
        return clean.clean_purchase_lines(self.raw("purchase_lines"), self.years)

    @_memo
    def payments(self) -> DataFrame:
        return clean.clean_payments(self.raw("payments"))

    @_memo
    def reviews(self) -> DataFrame:
        return clean.clean_reviews(self.raw("reviews"), self.years)

    @_memo
    def category_names(self) -> DataFrame:
        return clean.clean_category_names(self.raw("category_names"))

    @_memo
    def products(self) -> DataFrame:
        return clean.clean_products(self.raw("products"), self.category_names())

    @_memo
    def geolocation(self) -> DataFrame:
        return clean.clean_geolocation(self.raw("geo_points"))

    # model layer
    @_memo
    def order_customers(self) -> DataFrame:
        return model.order_customers(self.purchases(), self.buyers())

    @_memo
    def order_products(self) -> DataFrame:
        return model.order_products(self.lines(), self.products())

    @_memo
    def full_sales(self) -> DataFrame:
        return model.sales_fact(self.order_products(), self.order_customers(), self.merchants())

    def sales(self, *columns: str) -> DataFrame:
        """Sales with at least the named columns, or with all of them if none is named.

        Only the tables that add a named column are joined.  Each has one row
        per key, so leaving a table out keeps the rows as they are.
        """
        if not columns:
            return self.full_sales()
        wanted = set(columns)
        sold = (self.order_products() if wanted & set(model.PRODUCT_COLUMNS)
                else model.rollup_lines(self.lines()))
        if wanted & set(model.SALES_BUYER_COLUMNS):
            sold = model.with_purchases(sold, self.order_customers())
        elif wanted & {*model.PURCHASE_COLUMNS, "year_month"}:
            sold = model.with_purchases(sold, self.purchases())
        if wanted & set(model.MERCHANT_COLUMNS):
            sold = model.with_merchants(sold, self.merchants())
        return sold
