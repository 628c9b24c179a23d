"""Archive reading against a brute-force CSV reader written here, over the stored archive lines."""

import math
import re
from collections import Counter

import pytest

from isobar.operators.archive import archive_compaction, archive_line_errors, archive_read_committed
from isobar.sources.tables import read_table

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity")
INTEGER = re.compile(r"[+-]?[0-9]+")


def split_record(line):
    """Fields of one record as (text, quoted); quotes may hold commas, newlines and \\-escaped quotes."""
    fields, i, n = [], 0, len(line)
    while True:
        while i < n and line[i] in " \t":
            i += 1
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n and line[i] != '"':
                if line[i] == "\\" and i + 1 < n:
                    i += 1
                buf.append(line[i])
                i += 1
            i += 1
            while i < n and line[i] != ",":
                i += 1
            fields.append(("".join(buf), True))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append((line[i:j].strip(" \t"), False))
            i = j
        if i >= n:
            return fields
        i += 1


def typed(fields):
    def num(k):
        if k >= len(fields) or fields[k][0] == "":
            return None
        t = fields[k][0]
        return float(t.replace("Infinity", "inf")) if NUMBER.fullmatch(t) else None

    def integer(k):
        if k >= len(fields) or fields[k][0] == "":
            return None
        t = fields[k][0]
        return int(t) if INTEGER.fullmatch(t) and -2 ** 31 <= int(t) < 2 ** 31 else None

    raw = None
    if len(fields) > 4:
        raw = fields[4][0] if (fields[4][0] != "" or fields[4][1]) else None
    return (num(0), num(1), integer(2), integer(3), raw)


def problem(fields):
    if len(fields) != 5:
        return "field_count"
    if all(t == "" and not q for t, q in fields):
        return "all_null"
    for k, pattern in ((0, NUMBER), (1, NUMBER), (2, INTEGER), (3, INTEGER)):
        t = fields[k][0]
        if t != "" and (not pattern.fullmatch(t) or (pattern is INTEGER and not -2 ** 31 <= int(t) < 2 ** 31)):
            return "bad_value"
    return None


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@pytest.fixture(scope="module")
def archive(spark, sf001):
    files = read_table(spark, sf001, "archive_files")
    lines = read_table(spark, sf001, "archive_lines")
    committed = {r.file_name for r in files.collect() if r.batch_id is not None}
    rows = [r for r in lines.collect() if r.file_name in committed]
    return files, lines, rows


def test_read_committed_matches_brute_force(spark, archive):
    files, lines, rows = archive
    got = Counter((r.file_name, r.line_no) + tuple(_key(v) for v in r[2:])
                  for r in archive_read_committed(files, lines).collect())
    want = Counter((r.file_name, r.line_no) + tuple(_key(v) for v in typed(split_record(r.line))) for r in rows)
    assert got == want


def test_line_errors_match_brute_force(spark, archive):
    files, lines, rows = archive
    got = {(r.file_name, r.line_no): r.problem for r in archive_line_errors(files, lines).collect()}
    want = {(r.file_name, r.line_no): problem(split_record(r.line)) for r in rows}
    assert got == {k: v for k, v in want.items() if v is not None}


def test_compaction_counts_copies(spark, archive):
    files, lines, rows = archive
    got = Counter({tuple(_key(v) for v in r[:5]): r.copies
                   for r in archive_compaction(archive_read_committed(files, lines)).collect()})
    want = Counter(tuple(_key(v) for v in typed(split_record(r.line))) for r in rows)
    assert got == want
