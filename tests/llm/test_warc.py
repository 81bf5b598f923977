"""Archives round-trip every page; damaged archives are refused."""

from __future__ import annotations

import hashlib
import io
import base64
import struct

import pytest

from airshed.llm import warc

# Pages made up for the tests.
PAGES = [(5, "http://a.org/x", "<p>same</p>"), (2, "http://a.org/\r\ny z", "<p>same</p>"), (7, None, None),
         (3, "http://b.org", ""), (4, "http://b.org/1", "\r\n\r\n漢字 \0"), (9, "u", "x" * 300_000),
         (2, "http://a.org/\r\ny z", "<p>same</p>"), (None, "n", "<p>same</p>"), (None, "m", "only")]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(pages, f"file://{scratch}/a", b"")
    archives.write.parquet(f"{scratch}/list")
    rows = warc.read_archives(spark.read.parquet(f"{scratch}/list")).collect()
    assert len(rows) == len(PAGES)
    contents = {}
    for i, _, html in PAGES:
        contents.setdefault(html or "", []).append(i)
    by_id = {}
    for i, _, html in PAGES:
        by_id.setdefault(i, set()).add(html or "")
    for r in rows:
        html = next(h for h in by_id[r.page_id]
                    if base64.b32encode(hashlib.sha1(h.encode()).digest()).decode() == r.payload_digest)
        first = min((i for i in contents[html] if i is not None), default=None)
        assert r.payload_bytes == len(html.encode())
        assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == first else ("revisit", first))
        assert r.payload is None if r.refers_to is not None else bytes(r.payload).decode() == html


def archive(dictionary=b""):
    out = io.BytesIO()
    records = [warc.write_record(i, f"http://a/{i}", (f"<p>{i}</p>" * i).encode(), None) for i in range(50)]
    assert warc.write_archive(out, iter(records), dictionary, 1 << 30) == 50
    return out.getvalue(), records


def test_dictionary_is_read_from_the_archive():
    sample = [warc.write_record(i, f"http://a/{i}", str(i * 7919).encode() * 20, None) for i in range(2000)]
    dictionary = warc.zstandard.train_dictionary(4096, sample).as_bytes()
    data, records = archive(dictionary)
    assert struct.unpack("<I", data[:4])[0] == warc.DICTIONARY_MAGIC
    assert list(warc.read_archive(io.BytesIO(data))) == records
    assert len(data) - len(dictionary) < len(archive()[0])


@pytest.mark.parametrize("damage", [lambda d: d[:-5], lambda d: d[4:], lambda d: d[:6]])
def test_damaged_archives_are_refused(damage):
    with pytest.raises(warc.ArchiveError):
        list(warc.read_archive(io.BytesIO(damage(archive()[0]))))


@pytest.mark.parametrize("old,new", [(b"WARC/1.1", b"WARC/9.9"), (b"\r\n\r\n\r\n", b"\r\n\r\n"),
                                     (b"<p>", b"<q>"), (b"Content-Length: 5", b"Content-Length: 6")])
def test_damaged_records_are_refused(old, new):
    record = warc.write_record(1, "u", b"<p>1\r\n", None)
    if old in record:
        with pytest.raises(warc.ArchiveError):
            warc.parse_record(record.replace(old, new))


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    archives = warc.write_archives(none, f"file://{scratch}/b", b"")
    assert warc.read_archives(archives).count() == 0
