"""Vector, URL and archive operators against plain versions of what they compute."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from logloom.llm import code_search, url_filter, vector_copies, warc


def vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 16))
    near = base[np.repeat(np.arange(8), 20)] + draw.normal(size=(160, 16)) * 0.12
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate([*base, *near])]
    rows += [(300 + i, rows[3][1]) for i in range(25)] + [rows[5]]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0],
           [2.0, 4.0], [float("inf")] * 16]
    rows += [(400 + i, v) for i, v in enumerate(odd)]
    return rows, spark.createDataFrame([(*r, 7) for r in rows],
                                       "vec_id long, embedding array<float>, copies int")


def test_vector_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "LEAF_VECTORS", 32)
    monkeypatch.setattr(vector_copies, "BLOCK_VECTORS", 20)
    rows, table = vectors(spark)
    found = sorted(tuple(r) for r in vector_copies.vector_groups(table).collect())

    def usable(v):
        return v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    def linked(a, b):
        if not usable(a) or not usable(b) or len(a) != len(b):
            return False
        a, b = np.array(a), np.array(b)
        return a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= 0.95

    links = [[j for j in range(len(rows)) if i != j and linked(rows[i][1], rows[j][1])]
             for i in range(len(rows))]
    group = [i for i, _ in rows]
    for _ in rows:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(rows))]
    want = sorted((i, len(own), g, i == g) for (i, _), own, g in zip(rows, links, group))
    assert sum(a[1] for a in found) >= 0.98 * sum(a[1] for a in want)
    assert [a[0] for a in found] == [a[0] for a in want]
    assert all(a[1] <= b[1] for a, b in zip(found, want))
    assert [a[2:] for a in found] == [a[2:] for a in want]
    assert vector_copies.vector_groups(table.filter("false")).count() == 0
    wide = table.withColumn("embedding", F.col("embedding").cast("array<double>"))
    assert sorted(tuple(r) for r in vector_copies.vector_groups(wide).collect()) == found


def test_nearest_codes_match_brute_force(spark):
    draw = np.random.default_rng(4)
    codes = [int(c) for c in draw.integers(-2**63, 2**63 - 1, 300)]
    codes += [codes[0] ^ (1 << int(b)) for b in draw.integers(0, 60, 40)] + [codes[1]] * 30
    rows = list(enumerate(codes))
    table = spark.createDataFrame([*rows, (999, None)], "id long, code long")
    asked = table.filter((F.col("id") % 10 == 0) | (F.col("id") > 350))
    found = {(r.query_id, r["rank"]): (r.id, r.distance)
             for r in code_search.nearest_codes(table, asked, 5).collect()}
    want = {}
    for i, code in rows:
        if i % 10 == 0 or i > 350:
            near = sorted((((code ^ c) & (2**64 - 1)).bit_count(), j) for j, c in rows if j != i)[:5]
            want |= {(i, rank): (j, d) for rank, (d, j) in enumerate(near, 1)}
    assert found == want
    few = table.filter("id < 3")
    assert code_search.nearest_codes(few, few, 5).count() == 6
    assert code_search.nearest_codes(table.filter("false"), asked, 5).count() == 0


def test_sign_code(spark):
    table = spark.createDataFrame([([1.0] * 64,), ([-1.0] * 63 + [2.0],), ([0.5, None, float("nan")],),
                                   (None,)], "v array<double>")
    assert [r[0] for r in table.select(code_search.sign_code(F.col("v"))).collect()] == [
        -1, -2**63, 1, 0]


def test_codes_of_long_vectors_depend_on_all_numbers(spark):
    draw = np.random.default_rng(2)
    start, rest = draw.normal(size=64), draw.normal(size=200)
    near = rest + draw.normal(size=200) / 50
    rows = [([*start.tolist(), *end.tolist()],) for end in (rest, near, -rest)] + [([None] * 70,)]
    table = spark.createDataFrame(rows, "v array<double>").coalesce(1)
    codes = [r[0] % 2**64 for r in table.select(code_search.sign_code(F.col("v"))).collect()]
    assert (codes[0] ^ codes[1]).bit_count() < 8
    assert (codes[0] ^ codes[2]).bit_count() > 24
    assert codes[3] == 0


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]


def test_urls_are_judged_by_the_longest_rule_then_the_classifier(spark):
    urls = {
        1: ("HTTP://WWW.Example.COM/en/1?q=/x#y", "www.example.com", "/en/1", "www.example.com/en/"),
        2: ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/"),
        3: ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        4: ("http://example.com", "example.com", "", None),
        5: ("no address", "", "", None),
        6: (None, "", "", None),
        7: ("https://free-casino.example.org/en/9", "free-casino.example.org", "/en/9", None),
        8: ("https://library.example.org/" + "a/b" * 20_000, "library.example.org",
            "/" + "a/b" * 20_000, None),
    }
    table = spark.createDataFrame([(i, u[0], "z") for i, u in urls.items()],
                                  "page_id long, url string, score string")
    classifier = url_filter.train_url_classifier(url_filter.labelled_urls(spark))
    found = {r.page_id: r for r in url_filter.judge_urls(table, RULES, classifier).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in found.items()} == {i: u[1:] for i, u in urls.items()}
    assert {i: r.verdict for i, r in found.items()} == {
        1: "allow", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "block", 8: "allow"}
    assert url_filter.judge_urls(table.filter("false"), [], classifier).count() == 0


def arc_file(version_block: bytes, records: list[tuple[bytes, bytes]]) -> bytes:
    return version_block + b"".join(line % len(block) + b"\n" + block + b"\n" for line, block in records)


def test_both_arc_versions_become_warc(spark, tmp_path):
    def page(key, payload):
        return b"HTTP/1.0 200 OK\r\nX-Key: %d\r\n\r\n" % key + payload

    first = arc_file(b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain 5\n1 0 x\n", [
        (b"http://a.org/x y 192.0.2.1 20010203040506 text/html %d", page(3, b"same\r\n\r\nWARC/1.1\r\n")),
        (b"http://b.org/ 192.0.2.1 200102030405 text/html %d", page(4, b"\xff\xfe binary")),
        (b"dns:b.org 192.0.2.1 20010203040506 text/dns %d", b"b.org A 192.0.2.1")])
    second = arc_file(b"filedesc://b.arc 0.0.0.0 20010203040506 text/plain 200 - - 0 b.arc 5\n2 0 x\n", [
        (b"http://c.org/ 192.0.2.1 20010203040506 text/html 200 - - 77 b.arc %d",
         page(1, b"same\r\n\r\nWARC/1.1\r\n")),
        (b"http://d.org/ 192.0.2.1 20010203040506 text/html 200 - - 99 b.arc %d", page(2, b""))])
    table = spark.createDataFrame([("a", bytearray(first)), ("b", bytearray(second)), ("c", None)],
                                  "name string, content binary")
    path = str(tmp_path / "warc")
    found = warc.convert_archives(table, path, "X-Key")
    assert {r.key: (r.payload_bytes, r.record_type, r.refers_to) for r in found.collect()} == {
        1: (18, "response", None), 2: (0, "response", None), 3: (18, "revisit", 1),
        4: (9, "response", None), None: (17, "resource", None)}
    records = {r.url: r for r in warc.read_warc(spark, path).collect()}
    assert records["http://a.org/x y"].date == "2001-02-03T04:05:06Z"
    assert records["http://b.org/"].date == "2001-02-03T04:05:00Z"
    assert records["http://b.org/"].payload_digest == warc.digest(b"\xff\xfe binary")
    empty = warc.convert_archives(table.filter("false"), str(tmp_path / "none"), "X-Key")
    assert empty.count() == 0


def test_each_record_is_a_gzip_member(spark, tmp_path, monkeypatch):
    """Archives made up for the test; their pages fill several files."""
    monkeypatch.setattr(warc, "FILE_BYTES", 2000)
    blocks = [os.urandom(900) for _ in range(9)]
    about = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    content = b"filedesc://a 0.0.0.0 20240301000000 text/plain %d\n%s\n" % (len(about), about)
    for i, block in enumerate(blocks):
        content += b"http://a.org/%d 192.0.2.1 20240301000000 text/html %d\n%s\n" % (i, len(block), block)
    warc.write_warc(spark.createDataFrame([("a", content)], "name string, content binary"),
                    str(tmp_path / "warc"), "X-Key")
    files = [path.read_bytes() for path in (tmp_path / "warc").glob("part-*")]
    files = [content for content in files if content]  # a task without records leaves an empty file
    assert len(files) > 1
    records = []
    for rest in files:
        members = []
        while rest:
            inflater = zlib.decompressobj(wbits=31)
            members.append(inflater.decompress(rest))
            rest = inflater.unused_data
        assert members.pop() == b""
        records += members
    assert len(records) == 9 and all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records)
    assert sorted(r.split(b"\r\n\r\n", 1)[1][:-4] for r in records) == sorted(blocks)
    found = warc.read_warc(spark, str(tmp_path / "warc"))
    assert {r.payload_digest for r in found.collect()} == {warc.digest(b) for b in blocks}
