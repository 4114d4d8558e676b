"""Archives come back as written; damaged ones are refused."""

import random
import struct

import pytest
import zstandard

from marketlake.llm import warc


def record(i, payload, refers_to=None, url="http://a/é\r\nX: y"):
    return {"record_id": i, "url": url, "payload": payload, "refers_to": refers_to, "date": "2024-01-01T00:00:00Z"}


def test_round_trip_with_dictionary(tmp_path):
    """Made-up pages, enough of them to train a dictionary."""
    rng = random.Random(1)
    rows = [record(str(i), f"<html><p>{rng.random()} some common words {i}</p></html>".encode() * 9) for i in range(900)]
    rows += [record("r 1", b"", "0"), record("big", rng.randbytes(3 << 20)), record("empty", b"", url=None)]
    done = warc.write_archive(rows[:800], iter(rows[800:]), str(tmp_path))
    data = open(done["path"], "rb").read()
    assert struct.unpack("<I", data[:4])[0] == warc.DICTIONARY_MAGIC and done["records"] == 903
    got = list(warc.read_archive(done["path"]))
    assert [g["record_id"] for g in got] == [r["record_id"] for r in rows]
    for g, r in zip(got, rows):
        revisit = r["refers_to"] is not None
        assert (g["payload"], g["refers_to"]) == (None if revisit else r["payload"], r["refers_to"])
        assert g["payload_bytes"] == len(r["payload"]) and g["payload_digest"] == warc.sha1(r["payload"])


def test_damage_is_refused(tmp_path):
    good = warc.build_record(record("1", b"payload"))
    for bad in (good[:-1], good.replace(b"Content-Length: 7", b"Content-Length: 8"), good.replace(b"payload\r", b"paYload\r"),
                good.replace(b"WARC-Date", b"Date"), b"junk"):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    path = tmp_path / "cut.warc.zst"
    path.write_bytes(zstandard.compress(good) + zstandard.compress(good)[:-3])
    with pytest.raises(ValueError):
        list(warc.read_archive(str(path)))
    path.write_bytes(zstandard.compress(good) + b"no frame at all, long enough")
    with pytest.raises(ValueError):
        list(warc.read_archive(str(path)))


def test_equal_pages_are_stored_once(spark):
    rows = [(1, "u1", "same"), (5, "u5", "same"), (3, "u3", "same"), (9, None, None), (8, "u", ""), (None, "n", "same"),
            (4, "u4", "other"), (4, "u4", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.read_archives(warc.archive_pages(pages)).collect()
    assert len(got) == len(rows)
    assert {(r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in got} == set([
        ("1", "revisit", "5", 4), ("5", "response", None, 4), ("3", "revisit", "5", 4), ("9", "response", None, 0),
        ("8", "revisit", "9", 0), ("", "revisit", "5", 4), ("4", "response", None, 5), ("4", "response", None, 5)])
    large = warc.read_archives(warc.archive_pages(pages, min_bytes=5))
    assert large.where("record_type = 'revisit'").count() == 0
    assert warc.read_archives(warc.archive_pages(pages.limit(0))).count() == 0
