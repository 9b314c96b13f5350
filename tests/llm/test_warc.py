"""Web archives: round trips, copies, foreign and damaged files."""

import gzip
import hashlib
import random
from collections import defaultdict

from marketfold.llm import warc

DATE = "2024-12-31T00:00:00Z"


def expected(rows):
    largest = defaultdict(list)
    for page_id, _, html in rows:
        largest[html or ""].append(-1 if page_id is None else page_id)
    found = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        top = max(largest[html or ""])
        revisit = len(payload) >= 1000 and top >= 0 and page_id != top
        found.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", top if revisit else None,
                      None if revisit else payload))
    return found


def archived(spark, tmp_path, rows):
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, record_type string").repartition(3)
    return warc.archive_pages(spark, pages, str(tmp_path), DATE)


def test_pages_come_back(spark, tmp_path):
    rnd = random.Random(2)
    bodies = ["", "a" * 999, "é" * 500, "b" * 1000, "WARC/1.1\r\n\r\n" * 90, "".join(rnd.choices("<p>abc é\r\n", k=3_000_000))]
    rows = [(k, f"http://x.example/{k}", rnd.choice(bodies)) for k in range(200)]
    rows += [(500, None, None), (501, "http://x.example/a b\r\nX: 1", "c" * 1200), (None, "u", "c" * 1200), (None, "u", "d" * 1200), (None, "v", "d" * 1200),
             (502, "u", "e" * 1200), (502, "v", "e" * 1200), (3, "u", "e" * 1200)]
    files = archived(spark, tmp_path, rows)
    found = warc.read_records(files, range_bytes=20_000)
    found = [(r.page, r.payload_bytes, r.payload_digest, r.record_type, r.original, r.payload and bytes(r.payload) if r.payload is not None else None)
             for r in found.withColumns({"page": warc.page_of("record_id"), "original": warc.page_of("refers_to")}).collect()]
    assert sorted(found, key=repr) == sorted(expected(rows), key=repr)
    # one record by itself, through the index
    file = max(files.collect(), key=lambda f: f.records)
    start, size, kind, record_id = warc.read_index(file.path)[1]
    (record,) = warc.read_range(file.path, start, start + size)
    assert (record[0], record[2]) == (record_id, kind)


def test_no_pages(spark, tmp_path):
    files = archived(spark, tmp_path, [])
    assert files.count() == 0 and warc.read_records(files).count() == 0


def test_foreign_and_damaged_files(spark, tmp_path):
    record = lambda k: (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:{k}>\r\nContent-Length: 30\r\n\r\n"
                        f"HTTP/1.1 200 OK\r\n\r\npage {k:06d}\r\n\r\n").encode()
    whole = b"".join(map(record, range(5)))
    packed = gzip.compress(whole)
    members = b"".join(gzip.compress(record(k)) for k in range(5))
    noise = gzip.compress(random.Random(1).randbytes(5000))
    for name, data in {"whole": packed, "members": members, "short": gzip.compress(whole[:-60]), "cut": packed[:-30], "noise": noise, "empty": b""}.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(data)
    files = spark.createDataFrame([(str(p),) for p in tmp_path.glob("*.warc.gz")], "path string")
    split = {r.path.rsplit("/", 1)[-1].split("-")[0]: (r.records, r.complete) for r in warc.split_members(files, f"{tmp_path}/split").collect()}
    assert split["whole"] == split["members"] == (5, True) and split["empty"] == (0, True)
    assert split["short"] == (4, False) and not split["cut"][1] and split["noise"] == (0, False)
