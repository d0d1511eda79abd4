"""Archives written and read back: payloads come back whole, repeated ones through their first page."""

import gzip
import hashlib
from pathlib import Path

from tickwise.llm.warc import parse_archive, read_archives, resolved_records, write_archives

#: Made-up pages; one holds what looks like a record, one is larger than a gzip size field's last byte allows.
PAGES = ["a" * 200, "short", "short", "a" * 200, None, "é漢\r\n\r\nWARC/1.1\r\n" * 20, "a" * 200, "", "x" * (17 << 20), "é漢\r\n\r\nWARC/1.1\r\n" * 20]
SCHEMA = "page_id long, url string, html string, digest int"


def test_round_trip_with_revisits(spark, workdir):
    rows = [(i, f"http://a.example/x y\r\n{i}", html, 1) for i, html in enumerate(PAGES)]
    rows += [(None, None, "a" * 200, 1), (20, None, "b" * 100, 1), (20, None, "b" * 100, 1), (21, "", "b" * 100, 1), (22, "", "b" * 99, 1), (23, "", "b" * 99, 1)]
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{workdir}/web")
    records = read_archives(spark, f"{workdir}/web")
    refers = {3: "0", 6: "0", 9: "5", 21: "20"}
    want = []
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        want.append((page and str(page) if page != 0 else "0", len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if page in refers else "response", refers.get(page)))
    assert sorted(map(tuple, resolved_records(records).collect()), key=str) == sorted(want, key=str)
    kept = {r["page_id"]: bytes(r["payload"]) for r in records.collect()}
    assert kept["5"].decode() == PAGES[5] and kept["9"] == b""


def test_files_are_plain_gzip_archives(spark, workdir):
    write_archives(spark.createDataFrame([(i, "u", f"page {i}", 1) for i in range(9)], SCHEMA), f"{workdir}/web", date="2026-01-02T03:04:05Z")
    files = [path.read_bytes() for path in Path(f"{workdir}/web").glob("part-*")]
    plain = b"".join(gzip.decompress(content) for content in files)
    assert plain.count(b"WARC-Date: 2026-01-02T03:04:05Z\r\n") == 9
    assert sorted(record["payload"] for record in parse_archive(plain)) == [f"page {i}".encode() for i in range(9)]


def test_no_pages(spark, workdir):
    write_archives(spark.createDataFrame([], SCHEMA), f"{workdir}/web")
    assert resolved_records(read_archives(spark, f"{workdir}/web")).count() == 0
