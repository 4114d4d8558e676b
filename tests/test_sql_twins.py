"""Each job with a SQL twin gives the same rows as DuckDB over the raw tables."""

import math

import duckdb
import pytest
from marketlake.plans import (
    audit, clean, model,
)
from marketlake.streaming import jobs as streaming
from marketlake.sources.raw import RAW_TABLES

# Streaming jobs must end equal to these batch twins.
STREAM_TWINS = {
    "stream_order_status_counts": streaming.STREAM_ORDER_STATUS_COUNTS_SQL,
    "stream_late_arrivals": streaming.STREAM_LATE_ARRIVALS_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return tuple(v) if isinstance(v, list) else v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def _assert_same(got, expected):
    """Equal rows; numbers may differ by what rounding to six places hides, on either side of its edges."""
    exact = lambda row: [v for v in row if not isinstance(v, float)]
    order = lambda rows: sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), key=lambda r: (
        [(x is None, str(x)) for x in exact(r)], [str(_norm(x)) for x in r if isinstance(x, float)]))
    got, expected = order(got), order(expected)
    assert len(got) == len(expected)
    for own, other in zip(got, expected):
        for a, b in zip(own, other, strict=True):
            assert _norm(a) == _norm(b) or (isinstance(a, float) and b is not None and abs(a - b) < 1e-6), (own, other)


def _duck(folder):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_small(small):
    return _duck(small)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return _duck(odd)


def test_late_arrivals_batch_twin(spark, small, duck_small):
    from marketlake.functions import timestamp_steps, transform_columns
    from marketlake.sources.raw import read_raw
    from marketlake.streaming.late import late_arrivals
    raw = transform_columns(
        read_raw(spark, small, "purchases").select("load_seq", "order_id",
                                                   "order_purchase_timestamp"),
        {"order_purchase_timestamp": timestamp_steps()})
    late, _ = late_arrivals(raw, 3 * 86400, block_rows=50)
    expected = duck_small.execute(STREAM_TWINS["stream_late_arrivals"]).fetchall()
    assert _sorted(late.collect()) == _sorted(expected)
