"""WARC archives: exact round trips, and recovery from damage made for the test."""

from __future__ import annotations

import gzip
import hashlib
import io
import os

import pytest

from cinerate.llm.warc import read_archives, record, salvage, write_archives

DATE = "2024-01-02T03:04:05Z"


def archive(compress, n=6):
    """Made-up records of varied sizes, each with its start."""
    parts = [record(i, f"http://a.example/{i}", bytes([65 + i]) * (300 * i + 1), None, DATE) for i in range(n)]
    parts = [gzip.compress(p) if compress else p for p in parts]
    return b"".join(parts), [sum(map(len, parts[:i])) for i in range(n + 1)]


def ids(entries):
    return [int(e["record_id"][10:-1]) for e in entries if "problem" not in e]


def gaps(entries):
    return [(e["start"], e["end"]) for e in entries if "problem" in e]


@pytest.mark.parametrize("compress", [True, False])
def test_damage_costs_only_the_damaged_records(compress):
    data, starts = archive(compress)
    entries = list(salvage(io.BytesIO(data)))
    assert (ids(entries), gaps(entries)) == ([0, 1, 2, 3, 4, 5], [])
    assert [e["start"] for e in entries] == starts[:-1]

    broken = bytearray(data)
    broken[starts[3] - 20] ^= 0xFF  # within the third payload or its checksum
    entries = list(salvage(io.BytesIO(broken)))
    assert (ids(entries), gaps(entries)) == ([0, 1, 3, 4, 5], [(starts[2], starts[3])])

    cut = data[:starts[2] + 30] + data[starts[4]:-15]  # a hole over two records, and the end is missing
    entries = list(salvage(io.BytesIO(cut)))
    hole = starts[4] - starts[2] - 30
    assert (ids(entries), gaps(entries)) == ([0, 1, 4], [(starts[2], starts[2] + 30), (starts[5] - hole, len(cut))])

    junk = b"junk \x1f\x8b\x08 WARC/1.0\r\n junk" + data
    entries = list(salvage(io.BytesIO(junk)))
    assert (ids(entries), gaps(entries)) == ([0, 1, 2, 3, 4, 5], [(0, len(junk) - len(data))])


def test_other_archives():
    plain, _ = archive(False)
    assert ids(salvage(io.BytesIO(gzip.compress(plain)))) == [0, 1, 2, 3, 4, 5]  # one member for all records
    assert list(salvage(io.BytesIO(b""))) == []
    assert gaps(salvage(io.BytesIO(b"no archive"))) == [(0, 10)]
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 3\r\n\r\na:b\r\n\r\n"
    (entry,) = salvage(io.BytesIO(info))
    assert (entry["record_type"], entry["payload"]) == ("warcinfo", b"a:b")
    # a damaged page that quotes a record: the quoted one isn't taken for real
    quoting = record(9, "http://a.example/9", b"WARC/1.1\r\n" + info, None, DATE)
    (entry,) = salvage(io.BytesIO(quoting.replace(b"warcinfo", b"warcinfa")))
    assert (entry["start"], entry["end"], entry["problem"]) == (0, len(quoting), "wrong digest")


def test_pages_survive_the_round_trip(spark, tmp_path):
    long = "é" * 500 + "\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a.example/1", long), (2, "http://a.example/2\r\nX: y", long), (3, None, long), (3, "again", long),
             (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", ""), (8, "u", "x" * 999), (9, "u", "x" * 999),
             (10, "u", "y" * 200_000), (11, "u", "x" * 1000), (12, "u", "x" * 1000)]
    folder = f"file:{tmp_path}/archive"
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, digest string")
    assert write_archives(table.repartition(3), folder) == len(pages)
    entries = read_archives(spark, folder).collect()
    assert not any(e.problem for e in entries)
    found = sorted((int(e.record_id[10:-1]), e.record_type, e.refers_to and int(e.refers_to[10:-1]), e.payload_bytes,
                    e.payload_digest) for e in entries)
    holder = {1: 3, 2: 3, 11: 12}
    assert found == sorted((i, "revisit" if i in holder else "response", holder.get(i), len((t or "").encode()),
                            hashlib.sha1((t or "").encode()).hexdigest()) for i, _, t in pages)
    assert {e.payload for e in entries} == {None, *((t or "").encode() for _, _, t in pages)}

    # overwrite a few bytes of one file: the rest is still read, and the gap is listed
    name = sorted(n for n in os.listdir(tmp_path / "archive") if n.endswith(".gz"))[0]
    with open(tmp_path / "archive" / name, "r+b") as file:
        file.seek(40)
        file.write(b"\0" * 9)
    entries = read_archives(spark, folder).collect()
    assert [(e.start, e.record_type) for e in entries if e.problem] == [(0, None)]
    assert sum(e.problem is None for e in entries) == len(pages) - 1


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "archive")
    assert write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), folder) == 0
    assert read_archives(spark, folder).collect() == []
