import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from isobar.llm.warc import archived_pages, read_archives, record, write_archives


def test_round_trip(spark):
    big, other = "é" * 600, "x" * 999
    rows = [(1, "http://a b", big), (2, None, big), (3, "u", big), (4, "u", other), (5, "u", other), (6, "u", None),
            (7, "u", ""), (3, "u", big), (None, "u", big), (8, "u", "WARC/1.1\r\n\r\n" * 200), (9, "u", "z" * 300000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, kept string")
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = html == big and page in (1, 2)
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in archived_pages(spark, pages).collect())
    assert archived_pages(spark, pages.limit(0)).count() == 0


def test_payloads_come_back_from_many_small_ranges(spark, tmp_dir):
    rows = [(i, f"http://p/{i}", f"{i} " * (i * 37 % 900)) for i in range(300)]
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), tmp_dir)
    found = read_archives(files, split_bytes=3000)
    assert found.select(F.spark_partition_id()).distinct().count() > 1
    got = found.collect()
    assert all(r.problem is None for r in got)
    assert sorted(r.payload.decode() for r in got if r.record_type == "response") == sorted(h for _, _, h in rows)


@pytest.mark.parametrize("split_bytes", [64 << 20, 700, 150, 40])
def test_records_behind_damage_are_recovered(spark, tmp_dir, split_bytes):
    # damaged on purpose for the test: overwritten bytes, a cut member and junk between records
    members = [record("response", f"urn:page:{i}", "u", "d", bytes([i]) * 500, "") for i in range(6)]
    damaged = members[0] + members[1][:40] + b"\0" * 20 + members[1][60:] + members[2] + b"junk" + members[3] + members[4][:50] + members[5]
    plain = [zlib.decompress(m, 31) for m in members]
    files = []
    for name, data in (("a.warc.gz", damaged), ("b.warc", plain[0] + plain[1][:-30] + plain[2]), ("c.warc.gz", members[0][:60])):
        with open(f"{tmp_dir}/{name}", "wb") as out:
            out.write(data)
        files.append((f"{tmp_dir}/{name}", len(data)))
    got = read_archives(spark.createDataFrame(files, "path string, size long"), split_bytes).collect()
    good = sorted((os.path.basename(r.path), r.record_id) for r in got if r.problem is None)
    assert [r[1][-1] for r in good if "a.w" in r[0]] == ["0", "2", "3", "5"]
    assert [r[1][-1] for r in good if "b.w" in r[0]] == ["0", "2"]
    gaps = {(os.path.basename(r.path), r.position): r.gap_bytes for r in got if r.problem}
    start = len(members[0])
    assert gaps["a.warc.gz", start] == len(members[1])
    assert gaps["b.warc", len(plain[0])] == len(plain[1]) - 30
    assert gaps["c.warc.gz", 0] == 60 and len(gaps) == 5 == sum(r.problem is not None for r in got)


def test_damage_from_a_range_border_to_the_end_is_logged(spark, tmp_dir):
    # damaged on purpose for the test: everything behind the first record is overwritten
    whole = record("response", "urn:page:1", "u", "d", b"a" * 500, "")
    with open(f"{tmp_dir}/a.warc.gz", "wb") as out:
        out.write(whole + b"\0" * 1000)
    files = spark.createDataFrame([(f"{tmp_dir}/a.warc.gz", len(whole) + 1000)], "path string, size long")
    got = read_archives(files, split_bytes=len(whole)).collect()
    assert sorted((r.position, r.gap_bytes) for r in got if r.problem) == [(len(whole), 1000)]
    assert [r.record_id for r in got if r.problem is None] == ["urn:page:1"]
