"""WARC round trip, and recovery from archives damaged on purpose for the test."""

import gzip
import hashlib

from tests.conftest import data_dir
from vendlens.llm import warc
from vendlens.llm.warc import archived_pages, read_archives, read_records, write_archives


def test_round_trip_with_revisits(spark, scratch_dir):
    long, tricky = "é" * 80, "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 2
    pages = [(5, "u", long), (3, "u\r\nX: y", long), (9, None, long), (1, "u", None), (2, "u", ""), (4, "u", "short"),
             (6, "u", "short"), (7, "u", tricky), (8, "u", "long " * 50_000)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    write_archives(df, f"{scratch_dir}/archives")
    got = {int(r.id): r for r in read_archives(spark, f"{scratch_dir}/archives").collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        assert got[page].payload_bytes == len(payload)
        assert got[page].payload_digest == hashlib.sha256(payload).hexdigest()
        first = "3" if page in (5, 9) else None
        assert (got[page].type, got[page].refers_to) == ("revisit" if first else "response", first)
        assert bytes(got[page].content) == (b"" if first else payload)


def record(n, size=None):
    body = f"body {n}".encode()
    head = f"WARC/1.1\r\nWARC-Record-ID: <urn:page:{n}>\r\nContent-Length: {size or len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def kept(data):
    """Bodies that were read, and the bytes that were given up."""
    found = list(read_records(data))
    return [c for *_, fields, c in found if fields], b"".join(data[a:b] for a, b, fields, _ in found if not fields)


def test_compressed_pages_in_plain_records(spark, scratch_dir):
    page = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n" + gzip.compress(b"<p>made up for the test</p>")
    head = ("WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\n"
            f"WARC-Payload-Digest: sha1:MADEUP\r\nContent-Length: {len(page)}\r\n\r\n")
    whole = head.encode() + page + b"\r\n\r\n"
    assert kept(whole + record(1) + whole) == ([page, b"body 1", page], b"")
    assert kept(gzip.compress(whole) + whole) == ([page, page], b"")
    with open(f"{scratch_dir}/crawl.warc", "wb") as file:
        file.write(whole)
    assert [(r.type, bytes(r.content)) for r in read_archives(spark, scratch_dir).collect()] == [("response", page)]


def test_archived_pages_return_a_row_for_each_page(spark):
    source = data_dir("odd")
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{source}/pages.parquet").collect()}
    first = {}
    for page in sorted(pages):
        if len(pages[page]) >= 100:
            first.setdefault(pages[page], page)
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, source).collect()}
    assert got == {i: (len(p), hashlib.sha256(p).hexdigest(), *(
        ("revisit", first[p]) if first.get(p, i) != i else ("response", None))) for i, p in pages.items()}


def test_many_revisits_give_the_same_archives(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "BROADCAST_REVISITS", 0)
    test_round_trip_with_revisits(spark, scratch_dir)


def test_damaged_numbers_in_headers_are_damaged_records(spark, scratch_dir):
    revisit = "WARC/1.1\r\nWARC-Type: revisit\r\nPayload-Length: {}\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    with open(f"{scratch_dir}/made-up.warc", "w", newline="") as file:
        file.write("".join(revisit.format(n) for n in ("12", "12x4", "-1", "9" * 40, "²")))
    got = [(r.type, r.payload_bytes) for r in read_archives(spark, scratch_dir).collect()]
    assert got == [("revisit", 12), *[("damaged", 0)] * 4]


def test_reader_goes_on_after_damage():
    good = [record(i) for i in range(4)]
    assert kept(b"".join(good)) == ([b"body 0", b"body 1", b"body 2", b"body 3"], b"")
    wrong = record(9, size=99)
    assert kept(good[0] + wrong + good[1]) == ([b"body 0", b"body 1"], wrong)
    assert kept(b"noise" + good[0] + good[1][:-9]) == ([b"body 0"], b"noise" + good[1][:-9])
    members = [gzip.compress(r) for r in good]
    broken = members[1][:20] + b"\xff\xff" + members[1][22:]
    assert kept(members[0] + broken + members[2] + good[3]) == ([b"body 0", b"body 2", b"body 3"], broken)
    older = good[2].replace(b"WARC/1.1", b"WARC/1.0")
    assert kept(broken + older + members[3]) == ([b"body 2", b"body 3"], broken)
    assert kept(wrong + members[1]) == ([b"body 1"], wrong)
    assert kept(good[0] + members[1]) == ([b"body 0", b"body 1"], b"")
    assert kept(b"") == ([], b"")
