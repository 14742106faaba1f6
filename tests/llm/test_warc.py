import gzip
import hashlib

import pytest

from lexitally.llm.warc import BREAK, body_of, chunked, page_records, parse, read_pages, write_pages


def test_chunked_bodies_round_trip():
    for body in [b"", b"x", b"ab\r\n\r\ncd" * 5000]:
        assert body_of(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(body)) == body
    assert body_of(b"HTTP/1.1 200 OK\r\n\r\n5\r\nplain") == b"5\r\nplain"
    with pytest.raises(ValueError):
        body_of(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n9\r\nabc\r\n0\r\n\r\n")


def test_pages_come_back_whole(spark, tmp_path):
    big = ("é<p>\r\n\r\nWARC/1.1\r\n</p>" * 300).encode()  # made up to look like the start of a record
    pages = {1: big, 2: b"small", 3: None, 4: big, 5: b"small", 6: b"z" * 999, 7: b"z" * 999, 8: big, 9: b"\xff\x00" * 40_000}
    rows = [(i, f"http://a.example/ {i}" if i % 2 else None, p, "extra") for i, p in pages.items()] + [(None, "u", b"lost", "extra")]
    df = spark.createDataFrame(rows, "record_id bigint, uri string, payload binary, record_type string")
    write_pages(df.repartition(3), f"{tmp_path}/a", segment_bytes=1000)
    got = {int(r.record_id): r for r in read_pages(spark, f"{tmp_path}/a").collect()}
    assert got.keys() == pages.keys()
    for i, payload in pages.items():
        if i in (1, 4):
            assert (got[i].record_type, got[i].refers_to, got[i].payload) == ("revisit", "8", None)
        else:
            assert (got[i].record_type, got[i].refers_to, bytes(got[i].payload)) == ("response", None, payload or b"")


def test_rows_that_repeat_an_id_come_back_whole(spark, tmp_path):
    rows = [(1, b"a" * 50_000), (1, b"b" * 50_000), (2, b"c" * 3000), (2, b"c" * 3000), (3, b"small"), (3, b"small")]
    spark.createDataFrame(rows, "record_id bigint, payload binary").selectExpr("*", "'u' uri").repartition(3).write.parquet(f"{tmp_path}/p")
    write_pages(spark.read.parquet(f"{tmp_path}/p"), f"{tmp_path}/a", segment_bytes=1000)
    read = read_pages(spark, f"{tmp_path}/a").collect()
    held = {r.record: bytes(r.payload) for r in read if r.record_type == "response"}
    assert len({r.record for r in read}) == 6
    assert sorted((int(r.record_id), held[r.original or r.record]) for r in read) == sorted(rows)
    assert [(r.record_id, r.refers_to) for r in read if r.record_type == "revisit"] == [("2", "2")]


def test_missing_or_wrong_segments_leave_no_payload(spark, tmp_path):
    cut = {n: page_records(n, "u", b"y" * 500, None, "2026-01-01T00:00:00Z", 200) for n in "12345"}
    del cut["1"][1], cut["2"][-1], cut["3"][0]
    cut["4"][-1] = cut["4"][-1].replace(b"Total-Length: ", b"Total-Length: 9")
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"".join(r + BREAK * 2 for records in cut.values() for r in reversed(records))))
    got = {r.record_id: r.payload for r in read_pages(spark, str(tmp_path)).collect()}
    assert got == {"1": None, "2": None, "3": None, "4": None, "5": b"y" * 500}


def test_archives_are_plain_records():
    record = page_records("7", "http://a.example/", b"hello", None, "2026-01-01T00:00:00Z", 1000)[0]
    (fields, block), = parse(gzip.compress(record + BREAK * 2))
    assert fields["warc-type"] == "response" and hashlib.sha1(body_of(block)).hexdigest() == hashlib.sha1(b"hello").hexdigest()


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "record_id bigint, uri string, payload binary")
    write_pages(none, f"{tmp_path}/a")
    assert read_pages(spark, f"{tmp_path}/a").count() == 0
