"""Document operators against plain versions of what they compute."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import language_model, license_scan, mixing, packing, simhash, toxicity
from tests.llm.tables import invented_text, no_documents, odd_documents, odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_is_a_partition_of_every_document(spark):
    from tokenizers import Tokenizer

    path = tokenizer_path()
    plain = Tokenizer.from_file(path)
    pieces = packing.pack_documents(odd_documents(spark), path).collect()
    found = collections.Counter()
    by_place = collections.defaultdict(list)
    for p in pieces:
        by_place[p.sequence_id].append(p)
    # Pieces of equal documents are told apart by the order in which they lie.
    open_documents = collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.frombuffer(bytes(p.tokens), "<u4")
        assert len(ids) == p.length > 0
        waiting = open_documents[p.doc_id]
        own = next((d for d in waiting if len(d) == p.start), None) if p.start else None
        if own is None:
            assert p.start == 0
            waiting.append(own := [])
        own += ids.tolist()
        if len(own) == p.doc_tokens:
            waiting.remove(own)
            found[(p.doc_id, tuple(own))] += 1
    want = collections.Counter(
        (row[0], (*plain.encode(row[1] or "", add_special_tokens=False).ids, 1)) for row in odd_rows())
    assert found == want
    for own in by_place.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *itertools.accumulate(p.length for p in own)][:-1]
        assert {p.sequence_tokens for p in own} == {sum(p.length for p in own)}
        assert own[0].sequence_tokens <= 2048
    assert packing.pack_documents(no_documents(spark), path).count() == 0


def test_documents_without_sentence_ends_fill_their_windows():
    packer = packing._Packer(0, 2048)
    for i in range(40):
        packer.add(i, np.full(1100, i, np.uint32), np.zeros(0, np.int64))
    pieces = packer.pack(last=True)
    assert sum(piece[2] for piece in pieces) == 40 * 1100
    sizes = {piece[5]: piece[7] for piece in pieces}.values()
    # A window of a power of two tokens is not filled up.
    assert sum(2048 - n for n in sizes if n & (n - 1)) < 0.05 * 40 * 1100


def test_chosen_cuts_cost_least():
    draw = np.random.default_rng(3)
    for _ in range(30):
        positions = np.concatenate([[0], np.cumsum(draw.integers(1, 9, 9))])
        fees = np.append(0.0, draw.integers(0, 4, 9).astype(float))

        def cost(cuts):
            total = sum(fees[np.searchsorted(positions, cuts[1:])])
            for length in np.diff(cuts):
                if length > 16:
                    return math.inf
                total += 0 if length & (length - 1) == 0 else 16 - length
            return total

        ways = ([0, *inner, int(positions[-1])] for n in range(9)
                for inner in itertools.combinations(positions[1:-1].tolist(), n))
        assert cost(packing.choose_cuts(positions, fees, 16)) == min(map(cost, ways))


def test_mix_meets_targets_and_repeats_at_most_twice(spark):
    docs = odd_documents(spark)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(odd_rows())
    sizes = collections.Counter()
    for row in odd_rows():
        sizes[row[3]] += len(WORD.findall(row[1] or ""))
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = dict(zip(order, itertools.cycle((3, 1, 2))))
    # Share by weight, take what is over a limit out, and share the rest again.
    left, open_sources, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if full else level * weights[s] for s in full or open_sources}
        left -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    taken = collections.Counter()
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(target[row.source])
        taken[row.source] += row.taken
    for source in order:
        assert abs(taken[source] - target[source]) <= 2 * mixing.BLOCK_WORDS
    again = mixing.mix_sources(docs.repartition(5, "text")).collect()
    assert collections.Counter(rows) == collections.Counter(again)
    assert mixing.mix_sources(no_documents(spark)).count() == 0


def test_blocks_go_to_the_highest_quotients(spark):
    shares = [("a", 530.0), ("b", 240.0), ("c", 130.0), ("d", 99.0), ("e", 1.0)]
    table = spark.createDataFrame([(0, *s) for s in shares], "g int, name string, share double")
    dealt = mixing.deal_blocks(table, ["g"], ["name"], "share", F.lit(23), "quota").collect()
    bids = sorted(((share / (2 * n + 1), name) for name, share in shares for n in range(23)),
                  reverse=True)[:23]
    want = collections.Counter(name for _, name in bids)
    assert {r["name"]: r["quota"] for r in dealt} == {name: want[name] for name, _ in shares}


def test_near_copies_match_all_pairs(spark):
    rows = simhash.simhash_groups(odd_documents(spark)).collect()
    codes = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    ids = np.array([10**9 if r.doc_id is None else r.doc_id for r in rows])
    while True:
        least = np.where(near, ids[None, :], 10**9).min(axis=1)
        if (least == ids).all():
            break
        ids = least
    assert [r.component_id if r.component_id is not None else 10**9 for r in rows] == ids.tolist()
    blank = {r.fingerprint for r in rows if r.doc_id in (0, 1, 2)}
    assert blank == {"0" * 16}
    assert simhash.simhash_groups(no_documents(spark)).count() == 0


def test_tree_links_join_what_all_pairs_join():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 2**62, 20)
    codes = sorted({int(c) ^ sum(1 << int(b) for b in draw.integers(0, 62, draw.integers(0, 5)))
                    for c in np.repeat(base, 12)})

    def groups(links):
        top = {c: c for c in codes}
        for _ in codes:
            for a, b in links:
                top[a] = top[b] = min(top[a], top[b])
        return top

    pairs = [(a, b) for a, b in itertools.combinations(codes, 2) if (a ^ b).bit_count() <= 4]
    assert groups(simhash.tree_links(codes, 4)) == groups(pairs)


def test_one_row_of_each_group_stays(spark):
    docs = odd_documents(spark)
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert len(ids) == len(set(ids)) and None in ids
    assert len({5, 6, 7} & set(ids)) == 1 and len({0, 1, 2} & set(ids)) == 1


def test_license_phrases_and_notices(spark):
    texts = {
        1: "Intro.\nReleased under the MIT License.\nMore words",
        2: "Licensed under CC BY-NC 4.0, CC-BY",
        3: "The licence of the apache is under version 2",
        4: "ALL RIGHTS\nreserved all rights reserved",
        5: "This work is licensed under the GNU General Public License, version 3",
        6: None,
    }
    table = spark.createDataFrame([(i, t, "x") for i, t in texts.items()],
                                  "doc_id long, text string, score string")
    found = {r.doc_id: r for r in license_scan.scan_licenses(table).collect()}
    assert {i: r.notices for i, r in found.items()} == {
        1: ["mit"], 2: ["cc-by-nc"], 3: [], 4: [], 5: ["gpl-3.0"], 6: []}
    assert [(p.position, p.label) for p in found[2].phrases] == [(2, "cc-by"), (7, "cc-by")]
    assert [p.position for p in found[4].phrases] == [0, 3]
    assert found[6].n_words == 0 and found[6].score == 0 and found[3].score == 0
    assert license_scan.scan_licenses(odd_documents(spark)).count() == len(odd_rows())
    assert license_scan.scan_licenses(no_documents(spark)).count() == 0


def test_language_model_scores(spark):
    def aside(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 == 0

    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    rows = odd_rows()
    tokens = [[*WORD.findall(lowered(row[1])), None] for row in rows]
    used = [row[0] is not None and not aside(row[0]) for row in rows]
    counts = collections.Counter(w for own, learnt in zip(tokens, used) if learnt for w in own)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((-1 if row[0] is None else row[0], len(own), sum(counts[w] > 0 for w in own), total,
                   round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1)))
                             for w in own), 6)) for row, own in zip(rows, tokens))
    found = language_model.score_texts(odd_documents(spark), training).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens,
                   round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 for r in found)
    assert language_model.score_texts(no_documents(spark), training).count() == 0


def test_word_chances_add_up_to_one():
    draw = np.random.default_rng(1)
    customers = draw.zipf(1.6, (5, 400)).clip(0, 5000) - 1
    customers = customers[:, customers.sum(axis=0) > 0]
    keys = draw.integers(0, 2**63, customers.shape).astype(np.uint64)
    contexts = np.repeat((customers > 0).sum(axis=1)[:, None], customers.shape[1], axis=1)
    before = np.full(customers.shape, 1 / customers.shape[1])
    tables = language_model.pair_tables(
        customers.ravel(), contexts.ravel(), before.ravel(), keys.ravel(), 4).reshape(customers.shape)
    assert ((tables > 0) == (customers > 0)).all() and (tables <= customers).all()
    seated = tables.sum(axis=0).astype(np.int64)
    parent = language_model.draw_tables(seated, np.full(len(seated), 0.5), 0.7, keys[0], 4)
    assert ((parent > 0) == (seated > 0)).all() and (parent <= seated).all()
    after = language_model.Totals(len(seated), seated.sum(), parent.sum())
    known, new = after.chance(seated, parent), after.chance(0, 0)
    assert known.sum() + new == pytest.approx(1)
    for own, held in zip(customers, tables):
        chances = language_model.pair_chances(own, held, own.sum(), held.sum(), known)
        unseen = language_model.pair_chances(0, 0, own.sum(), held.sum(), new)
        assert chances.sum() + unseen == pytest.approx(1)


def test_language_model_learns_the_order_of_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 4000)  # pairs meet from several blocks
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(words[i % 7:] + words[:i % 7])) for i in range(200)]
    rows += [(1000, " ".join(words)), (1001, " ".join(words[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert found[1000].base_score == pytest.approx(found[1001].base_score)
    assert found[1000].score > found[1001].score + 40
    assert found[1000].score == pytest.approx(found[0].score)


def toxic_texts():
    """Ordinary texts, and ones with a word of the made-up stem "grumz" that the test calls toxic."""
    rows = []
    for i in range(700):
        words = invented_text(30 + i % 40, 5000 + i).split()
        if i % 5 == 0:
            words.insert(i % len(words), "grumz" + "aeiou"[i // 5 % 5] + "bdk"[i // 25 % 3])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_toxicity_on_held_out_texts(spark):
    rows = toxic_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 500] + [(3, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == (y == 1) for i, _, y in rows if i >= 500)
    assert right >= 190
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}
    odd = toxicity.score_toxicity(odd_documents(spark), model).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score_toxicity(no_documents(spark), model).count() == 0
    untrained = toxicity.train_toxicity(docs, labels.filter("false"))
    assert toxicity.score_toxicity(docs, untrained).count() == len(rows)


def test_toxicity_learns_from_all_labels_in_parts(spark):
    """Each toxic text has a made-up word of its own or shares one with few others."""
    rows = toxic_texts()
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 500], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels, 200)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == (y == 1) for i, _, y in rows if i >= 500) >= 190
    # A word that a single labelled text holds leaves its trace, whichever part the text is in.
    start = toxicity.first_network(np.zeros((2, toxicity.BUCKETS)), 0.2, np.random.default_rng(toxicity.SEED))
    texts = [(i, f"{t} only{i}x", y) for i, t, y in rows[:500]]
    model = toxicity.train_toxicity(spark.createDataFrame([(i, t) for i, t, _ in texts], docs.schema), labels, 200)
    seen = [(model.embedding[toxicity.word_buckets(b"only%dx" % i)[0]]
             != start.embedding[toxicity.word_buckets(b"only%dx" % i)[0]]).any() for i, _, _ in texts]
    assert sum(seen) >= 0.7 * len(texts)  # all but the quarter that is kept for the thresholds


def test_notices_are_found_as_by_trying_every_place(spark):
    """Texts are made up: altered notices, whole or cut, among other words."""
    draw = random.Random(3)
    table = [(label, license_scan.split_words(text.encode()), [license_scan.split_words(k.encode()) for k in keys])
             for label, text, keys in license_scan.NOTICES]
    vocabulary = sorted({w for _, words, _ in table for w in words}) + [b"%d" % i for i in range(300)]
    texts = []
    for i in range(150):
        words = draw.choices(vocabulary, k=draw.randrange(60))
        for _ in range(draw.randrange(3)):
            _, notice, _ = draw.choice(table)
            altered = [w if draw.random() < 0.93 else draw.choice(vocabulary) for w in notice]
            words += altered[draw.choice([0, 0, 3]):] + draw.choices(vocabulary, k=draw.randrange(40))
        texts.append(words)

    def holds(span, key):
        return any(span[i:i + len(key)] == key for i in range(len(span)))

    def plain(words):
        found = [(share, label) for label, notice, keys in table for start in range(-len(notice), len(words))
                 if (share := license_scan.share_in_place(words, notice, start)) >= license_scan.LEAST_SHARE
                 and all(holds(words[max(0, start):start + len(notice)], key) for key in keys)]
        return sorted({label for _, label in found})

    docs = spark.createDataFrame([(i, b" ".join(w).decode()) for i, w in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.notices for r in license_scan.scan_licenses(docs).collect()}
    assert sum(map(bool, found.values())) > 60
    assert found == {i: plain(words) for i, words in enumerate(texts)}
