"""Archives written as one gzip stream, made seekable and read back."""

import gzip
import hashlib
from pathlib import Path

import pytest

from logwarden.llm import warc

PAGES = "page_id bigint, url string, html string, record_type string"
LONG = "é" * 600  # 1200 bytes


def archived(spark, folder, rows, **options):
    pages = spark.createDataFrame(rows, PAGES).repartition(2)
    warc.write_archives(warc.page_records(pages), f"{folder}/old", **options)
    return warc.normalise_archives(spark, f"{folder}/old", f"{folder}/new")


def test_round_trip(spark, scratch_dir):
    rows = [(1, "http://a/", LONG, "x"), (3, "http://a b/\n", LONG, "x"), (2, None, LONG, "x"), (4, "u", "short", "x"), (5, "u", "short", "x"),
            (6, "u", None, "x"), (7, "u", "WARC/1.1\r\n\r\n\r\n\r\n" + "y" * 3_000_000, "x"), (None, "u", "no id", "x")]
    found = {r.record_id: r for r in warc.read_records(archived(spark, scratch_dir, rows), stretch=100).collect()}
    assert len(found) == len(rows)
    for page, _, html, _ in rows:
        record = found[f"<urn:page:{'' if page is None else page}>"]
        payload = (html or "").encode()
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == "sha1:" + hashlib.sha1(payload).hexdigest()
        revisit = page in (1, 2)
        assert record.record_type == ("revisit" if revisit else "response")
        assert record.refers_to == ("<urn:page:3>" if revisit else None)
        assert record.payload == (b"" if revisit else payload)
    assert found["<urn:page:3>"].target_uri == "http://a%20b/%20"


def test_every_record_is_a_member_of_its_own(spark, scratch_dir):
    index = archived(spark, scratch_dir, [(i, "u", f"page {i}", "x") for i in range(30)], records_per_file=4).collect()
    assert len(index) == 30
    for row in index:
        data = Path(row.archive.removeprefix("file:")).read_bytes()[row.offset:row.offset + row.length]
        assert row.record_id.encode() in gzip.decompress(data)


def test_repeated_rows_and_empty_tables(spark, scratch_dir):
    twice = warc.read_records(archived(spark, f"{scratch_dir}/a", [(1, "u", LONG, "x")] * 2)).collect()
    assert [r.record_type for r in twice] == ["response", "response"]
    assert archived(spark, f"{scratch_dir}/b", []).collect() == []


def test_cut_off_archive_is_an_error(spark, scratch_dir):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 500\r\n\r\ntoo short"
    folder = Path(scratch_dir, "cut")
    folder.mkdir()
    folder.joinpath("a.warc.gz").write_bytes(gzip.compress(record))
    with pytest.raises(Exception, match="ends inside record"):
        warc.normalise_archives(spark, str(folder), f"{scratch_dir}/new")
