"""Near copies of documents by SimHash fingerprints and BK-trees.

Fingerprints within a few bits of each other agree on some whole segments of
their bits, so the distinct ones are dealt out by every choice of segments
that could agree. Each such shard is held in a BK-tree, whose children hang by
their Hamming distance to the parent, and searched along the edges that the
radius allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.components import components
from logloom.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Segments that are sure to agree beside the at most MAX_DISTANCE that differ.
AGREEING_SEGMENTS = 2


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of lower-cased ``text``; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    count = max(1, len(words) - shingle_words + 1)
    last = stops[min(shingle_words, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = slice(at, min(at + (1 << 16), count))
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(
            starts[part].tolist(), last[part].tolist())), np.uint64, part.stop - part.start)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``code``, the 64-bit fingerprint as a signed number.

    A-Z are lower-cased and words are runs without ASCII white space. A text
    with fewer words than a shingle is one shingle; a null text or one without
    words has code 0.
    """
    def compute(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            codes = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(codes, np.uint64).view(np.int64))],
                ["doc_id", "code"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return columns.mapInArrow(compute, "doc_id long, code long")


class BKTree:
    """Codes below each other by their Hamming distance to the parent."""

    def __init__(self, code: int):
        self.codes, self.children = [code], [{}]

    def add(self, code: int, radius: int) -> list[int]:
        """Place ``code``, and return the codes placed before within ``radius`` of it."""
        found, waiting, place = [], [0], 0
        while place is not None:
            distance = (code ^ self.codes[place]).bit_count()
            parent, place = place, self.children[place].get(distance)
        self.children[parent][distance] = len(self.codes)
        while waiting:
            at = waiting.pop()
            distance = (code ^ self.codes[at]).bit_count()
            if distance <= radius:
                found.append(self.codes[at])
            waiting += [child for edge, child in self.children[at].items()
                        if abs(edge - distance) <= radius and child < len(self.codes)]
        self.codes.append(code)
        self.children.append({})
        return found


def tree_links(codes: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all distinct ``codes`` within ``radius``, at most one per merge of groups."""
    tree, root, links = BKTree(codes[0]), {codes[0]: codes[0]}, []

    def top(code: int) -> int:
        while root[code] != code:
            root[code] = code = root[root[code]]
        return code

    for code in codes[1:]:
        root[code] = code
        for other in tree.add(code, radius):
            a, b = top(code), top(other)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((code, other))
    return links


def code_links(codes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``code`` within ``max_distance`` bits."""
    segments = max_distance + AGREEING_SEGMENTS
    edges = [64 * i // segments for i in range(segments + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen)
             for chosen in combinations(range(segments), AGREEING_SEGMENTS)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    shard = F.explode(F.array(*(F.struct(F.lit(i).alias("choice"),
                                         F.col("code").bitwiseAND(F.lit(mask)).alias("part"))
                                for i, mask in enumerate(signed))))
    dealt = (codes.select("code", shard.alias("shard"))
             .select(F.xxhash64("shard.choice", "shard.part").alias("shard"), "code")
             .repartition("shard").sortWithinPartitions("shard"))

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa

        shards, held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                shards = np.concatenate([shards, batch.column(0).to_numpy()])
                held = np.concatenate([held, batch.column(1).to_numpy()])
            starts = np.flatnonzero(np.diff(shards, prepend=shards[:1] - 1)) if len(shards) else []
            stops = [*starts[1:], *([len(shards)] if batch is None else [])]
            links = [link for start, stop in zip(starts, stops) if stop - start > 1
                     for link in tree_links(held[start:stop].view(np.uint64).tolist(),
                                            max_distance)]
            if len(stops):
                shards, held = shards[stops[-1]:], held[stops[-1]:]
            if links:
                pairs = np.array(links, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                                 ["a", "b"])

    return dealt.mapInArrow(search, "a long, b long")


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                   max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The near-copy group of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest ``doc_id`` that can be reached over
    fingerprints at most ``max_distance`` bits apart. Documents without words
    have fingerprint 0 and group like any other. Equal fingerprints are
    searched once, however many documents share them. Repeated rows stay, other
    columns are ignored, and an empty table gives no rows.
    """
    codes = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = codes.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    links = components(code_links(distinct.select("code"), max_distance))
    grouped = (distinct.join(links, distinct["code"] == links["id"], "left")
               .select("code", "first_id", F.coalesce("component", "code").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select(F.col("code").alias("_code"), "component_id")
    return codes.join(named, F.col("code") == F.col("_code")).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def row_key() -> Column:
    """A number that tells rows of a document table apart by their id and text, nulls included."""
    return F.xxhash64("doc_id", "text")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each near-copy group of ``docs``, with all its columns.

    Rows are told apart by id and text, so rows without an id, or with the same
    one but another text, are judged on their own. Of repeated rows one stays.
    """
    groups = simhash_groups(docs.select(row_key().alias("doc_id"), "text"), shingle_words,
                            max_distance)
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    left = docs.join(copies, row_key() == F.col("_copy"), "left_anti")
    same = Window.partitionBy(row_key()).orderBy(row_key())
    place = F.row_number().over(same)
    return left.select("*", place.alias("_place")).filter("_place = 1").drop("_place")
