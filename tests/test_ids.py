"""Ids come back from their short form unchanged."""

from pyspark.sql import functions as F

from marketlake.functions.ids import pack_ids, unpack_ids

HEX = "0123456789abcdef0123456789abcdef"


def test_short_ids_are_equal_only_where_the_ids_are(spark):
    ids = [None, "", "a", HEX, HEX.upper(), HEX[:30], HEX + "00", HEX + "\n", HEX[:-1] + "g", HEX[:16], HEX[:16] + "\0", HEX[:15],
           HEX[:15] + "\0", "\x01#Eg", "é" * 8, "é" * 16, " " + HEX[:31]]
    rows = spark.createDataFrame([(i, i, n) for n, i in enumerate(ids)], "order_id string, other string, n int")
    packed = pack_ids(rows)
    assert [r.order_id for r in unpack_ids(packed).orderBy("n").collect()] == ids
    assert packed.select("order_id").distinct().count() == len(ids)
    assert packed.where(F.col("other") == HEX).select(F.octet_length("order_id")).first()[0] == 16
