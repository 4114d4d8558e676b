"""Ids in a shorter form for shuffles.

Most ids are 32 hexadecimal digits, which are random and don't compress in a
shuffle.  Their 16 bytes take half the space.  Other ids keep their own bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

ID_COLUMNS = ("customer_id", "customer_unique_id", "order_id", "product_id", "seller_id", "review_id")


def _packed(name: str) -> Column:
    """16 bytes mean hexadecimal digits; other ids of 16 bytes and more get one byte more."""
    text, own = F.col(name), F.col(name).cast("binary")
    return (F.when(text.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(text))
            .when(F.octet_length(own) < 16, own)
            .otherwise(F.concat(own, F.lit(b"\0"))))


def _text(name: str) -> Column:
    packed = F.col(name)
    size = F.octet_length(packed)
    return (F.when(size == 16, F.lower(F.hex(packed)))
            .when(size < 16, packed.cast("string"))
            .otherwise(F.substring(packed, F.lit(1), size - 1).cast("string")))


def pack_ids(df: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Ids as bytes that are equal where the ids are; their order may differ."""
    return df.withColumns({c: _packed(c) for c in columns if c in df.columns})


def unpack_ids(df: DataFrame) -> DataFrame:
    """The ids as text again."""
    return df.withColumns({c: _text(c) for c in ID_COLUMNS if c in df.columns})
