"""Periodic runs, vector codes and test-set passages against plain versions of what they compute."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from logloom.llm import decontamination, queries, repeated_runs, vector_codes
from tests.llm.tables import SCHEMA, invented_text, no_documents, odd_documents, odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_runs(words, least_words=6, least_periods=4):
    """Every period's longest stretches, the smallest period first."""
    found = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i < len(words) and words[i] == words[i - period]:
                continue
            length = i - start
            if length >= max(least_words, least_periods * period) and not any(
                    s <= start and start + length <= s + n and period % p == 0 for s, n, p in found):
                found.append((start, length, period))
            start = i - period + 1
    return sorted(found)


def repeating_text(draw):
    """A made-up text with repetitions in which others may lie."""
    words = [draw.choice("abc") for _ in range(draw.randint(0, 12))]
    for _ in range(draw.randint(0, 4)):
        at, size = draw.randint(0, len(words)), draw.randint(1, 6)
        words[at:at] = words[max(0, at - size):at] * draw.randint(1, 8)
    return words


def test_runs_match_every_period():
    draw = random.Random(5)
    texts = [[w.encode() for w in repeating_text(draw)] for _ in range(1500)]
    texts += [[b"x"] * 3000, [*b"abcab" * 900], []]
    for least_words, least_periods in ((6, 4), (4, 2), (2, 2), (9, 3)):
        want = [plain_runs(t, least_words, least_periods) for t in texts[:1500]]
        assert repeated_runs.runs_of_texts(texts, least_words, least_periods)[:1500] == want
    assert repeated_runs.runs_of_texts(texts, 6, 4)[1500:] == [[(0, 3000, 1)], [(0, 4500, 5)], []]


def test_documents_lose_what_runs_repeat(spark, monkeypatch):
    monkeypatch.setattr(repeated_runs, "SORTED_WORDS", 500)
    rows = odd_rows() + [(900, "a  b " * 9 + "c", None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = queries.summed_runs(docs).collect()
    want = []
    for row in rows:
        words = WORD.findall(row[1] or "")
        runs = plain_runs(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in (
            "".join(f"{s},{n},{p}\n" for s, n, p in runs),
            " ".join(w for i, w in enumerate(words) if i not in dropped))]
        want.append((row[0], len(runs), *top, top[0] if top[0] is None else 1000 * top[1] // top[2], *digests))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert any(r.n_runs for r in found)
    assert repeated_runs.periodic_runs(no_documents(spark)).count() == 0


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in rows], float) * 256).astype(int)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts))).reshape(len(rows), parts, -1)
    books = whole[:entries].swapaxes(0, 1).copy()

    def nearest():
        away = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=2), away.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        chosen, _ = nearest()
        for part in range(parts):
            for entry in range(books.shape[1]):
                own = whole[chosen[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(axis=0) // len(own)
    codes, errors = nearest()
    return {r[0]: (bytes(c.tolist()), e) for r, c, e in zip(rows, codes, errors)}, books


@pytest.mark.parametrize("length", [16, 7])
def test_codes_match_all_comparisons(spark, monkeypatch, length):
    monkeypatch.setattr(vector_codes, "SORTED_VECTORS", 150)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(9, length))
    rows = [(i, (centres[i % 9] + draw.normal(size=length) / 20).tolist(), i % 4 or None) for i in range(400)]
    rows += [(1000 + i, rows[7][1], 2) for i in range(150)] + [(2000, [1e300] * length, None)]
    odd = [None, [], [float("nan")] * length, [None] * length, [float("inf")] * length, [1.0] * (length + 1)]
    table = spark.createDataFrame(
        [*((*r, "x") for r in rows), *((3000 + i, v, None, "x") for i, v in enumerate(odd))],
        "vec_id long, embedding array<double>, label int, code string").repartition(3)
    coded, books = vector_codes.compress_vectors(table, 4, 20, 2)
    found = {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()}
    want, want_books = plain_codes([(i, np.clip(v, -2**16, 2**16), y) for i, v, y in rows], 4, 20, 2)
    assert found == want and (books == want_books).all()
    assert {r.label for r in coded.collect()} == {None, 1, 2, 3}
    few, books = vector_codes.compress_vectors(table.filter("vec_id < 3"), 4, 20, 2)
    assert {r.error for r in few.collect()} == {0} and books.shape[1] == 3
    none, books = vector_codes.compress_vectors(table.filter("false"))
    assert none.count() == 0 and not books.size


def test_shortlists_hold_the_nearest_entry():
    draw = np.random.default_rng(6)
    points = draw.integers(-60, 60, (5000, 3))
    points = points[vector_codes.hilbert_order(points)]
    steps = np.abs(np.diff(points, axis=0)).sum(axis=1)
    assert steps.mean() < 25  # in random order the points are 120 apart
    blocks, entries = vector_codes.PartBlocks.build(points), draw.integers(-60, 60, (40, 3))
    listed = np.repeat(blocks.shortlists(entries), vector_codes.BLOCK_POINTS, axis=0)[:5000]
    nearest = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
    assert listed[np.arange(5000), nearest].all() and listed.mean() < 0.5


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    walk = grid[vector_codes.hilbert_order(grid)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_passages_match_a_plain_search(spark, monkeypatch):
    items = [(1, invented_text(25, 1)), (2, invented_text(14, 2)), (3, "Zwei Wörter!"), (4, None), (5, " - "),
             (12, invented_text(25, 1)), (12, invented_text(25, 1)), (None, invented_text(11, 3))]
    first, second = items[0][1].split(), items[1][1].upper().split()
    texts = [" ".join(["é"] * 3 + first[4:14] + ["x"]), " ".join(first[4:13]), "die ZWEI,  wörter.", None,
             "Wie: zwei\n\nWörter", items[7][1], " ".join(first[:11] + second[2:] + first[12:]),
             "あ zwei Wörter " * 50]
    rows = [(i, t, None, None, None, None, None) for i, t in enumerate(texts)]
    docs = odd_documents(spark).union(spark.createDataFrame(rows, SCHEMA))
    table = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, n_words int")

    def plain(text):
        words = PLAIN_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hit, found = set(), set()
        for item, passage in items:
            own = PLAIN_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), passage or ""))
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ()
            places = [i for i in range(len(words) - size + 1) if own and tuple(words[i:i + size]) in windows]
            hit |= {i + j for i in places for j in range(size)}
            found |= {item} if places and item is not None else set()
        return len(words), len(hit), tuple(sorted(found))

    want = collections.Counter((row[0], *plain(row[1])) for row in odd_rows() + rows)
    for size in (decontamination.AUTOMATON_BYTES, 300):
        monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", size)
        spans = decontamination.find_passages(docs, table)
        found = collections.Counter((r.doc_id, r.n_words, sum(s.words for s in r.spans), tuple(r["items"]))
                                    for r in spans.collect())
        assert found == want
    lone = docs.filter("doc_id = 0").limit(0).union(spark.createDataFrame(rows[:3], SCHEMA))
    cut = {r.doc_id: [texts[r.doc_id][s.start:s.start + s.length] for s in r.spans]
           for r in decontamination.find_passages(lone, table).collect()}
    assert cut == {0: [" ".join(first[4:14]).rstrip(".,")], 1: [], 2: ["ZWEI,  wörter"]} or \
        cut[2] == []  # a no-break space is part of a word
    assert decontamination.find_passages(no_documents(spark), table).count() == 0
    assert not decontamination.find_passages(docs, table.filter("false")).filter("size(spans) > 0").count()


def test_jobs_over_a_folder_of_tables(spark, tmp_path):
    text = invented_text(40, 8)
    spark.createDataFrame([(1, f"So: {text} end"), (2, "other words"), (3, None)], "doc_id long, text string"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(7, text), (10, text)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in queries.contaminated_documents(spark, str(tmp_path)).collect()}
    ids = [hashlib.sha256(text.encode()).hexdigest() for text in ("10,7", "")]
    assert found == {1: (42, 40, 2, ids[0], True), 2: (2, 0, 0, ids[1], False), 3: (0, 0, 0, ids[1], False)}
    rows = [(i, np.random.default_rng(i).normal(size=32).tolist(), i % 2 or None) for i in range(90)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    coded = queries.compressed_embeddings(spark, str(tmp_path)).collect()
    assert len(coded) == 90 and all(len(r.code) == 32 and r.code == r.code.lower() for r in coded)
    totals = collections.Counter()
    for r in coded:
        totals[r.vec_id % 2] += r.error
    assert all(r.label_error == totals[r.vec_id % 2] for r in coded)
    want = plain_codes([(i, np.float32(v), y) for i, v, y in rows], 16, 64, 2)
    assert {r.vec_id: (bytes.fromhex(r.code), r.error) for r in coded} == want[0]
    books = ",".join(map(str, want[1].ravel().tolist()))
    assert {r.codebooks_sha256 for r in coded} == {hashlib.sha256(books.encode()).hexdigest()}
