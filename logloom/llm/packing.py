"""Packing documents into training sequences of bounded length.

Documents are laid end to end in stored order and cut into windows of at most
``window`` tokens. A dynamic program over the document and sentence ends picks
the cuts with the least padding plus cut penalties; a queue of ever larger
values gives the best start of each window in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
# What a cut inside a document costs, in tokens of padding.
SENTENCE_CUT = 4.0
TOKEN_CUT = 24.0
# Where no sentence ends for more than this share of a window, a cut is possible
# every so many tokens.
LONG_SENTENCE_SHARE = 1 / 16
LONG_SENTENCE_STEP = 64
# Tokens that are packed together before the next ones are read.
BLOCK_TOKENS = 1_000_000

PIECE_SCHEMA = ("doc_id long, start long, length long, tokens binary, doc_tokens long, "
                "sequence_id long, offset long, sequence_tokens long")


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """Positions at which to cut, the first and last one included.

    ``positions`` ascend from 0 without gaps over ``window``; ``penalties``
    belong to them. A window of a power of two tokens needs no padding, any
    other is filled up to ``window``.
    """
    exact = []
    for power in range(window.bit_length()):
        if (length := 1 << power) < window:
            found = np.searchsorted(positions, positions - length)
            hit = np.flatnonzero((positions >= length) & (positions[found] == positions - length))
            exact.append(np.stack([hit, found[hit]]))
    exact = np.concatenate(exact, axis=1) if exact else np.zeros((2, 0), int)
    exact = exact[:, np.argsort(exact[0], kind="stable")]
    ends, begins = [*exact[0].tolist(), -1], exact[1].tolist()

    place, fee = positions.tolist(), penalties.tolist()
    cost, came = [0.0] * len(place), [0] * len(place)
    queue = deque([(0.0, 0, 0)])  # cost + position, position, index; values ascend
    at = 0
    for i in range(1, len(place)):
        here = place[i]
        while queue[0][1] < here - window:
            queue.popleft()
        best, _, start = queue[0]
        best += window - here
        while ends[at] == i:
            if cost[begins[at]] < best:
                start = begins[at]
                best = cost[start]
            at += 1
        best += fee[i]
        cost[i], came[i] = best, start
        value = best + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, i))
    cuts, i = [], len(place) - 1
    while i:
        cuts.append(place[i])
        i = came[i]
    return [0, *reversed(cuts)]


class _Packer:
    """Packs the documents of one partition in order, a block at a time."""

    def __init__(self, first_sequence: int, window: int):
        self.window, self.sequence = window, first_sequence
        self.documents: list[list] = []  # id, all its tokens, start, tokens left, sentence ends
        self.held = 0

    def add(self, doc_id, ids: np.ndarray, ends: np.ndarray) -> None:
        self.documents.append([doc_id, len(ids), 0, ids, ends])
        self.held += len(ids)

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of the windows that are settled; the rest waits for more documents."""
        if not self.held:
            return []
        stops = np.cumsum([len(d[3]) for d in self.documents])
        begins = stops - [len(d[3]) for d in self.documents]
        sentences = np.concatenate([d[4] + b for d, b in zip(self.documents, begins)])
        total = int(stops[-1])
        fees = {}
        positions = [np.array([0]), stops, sentences.astype(np.int64)]
        if last:  # the end has nothing after it to fill its window with
            positions.append(np.arange(max(1, total - self.window), total))
        marks = np.unique(np.concatenate(positions))
        gaps = np.flatnonzero(np.diff(marks) > self.window * LONG_SENTENCE_SHARE)
        if len(gaps):
            marks = np.unique(np.concatenate(
                [marks, *(np.arange(marks[g], marks[g + 1], LONG_SENTENCE_STEP) for g in gaps)]))
        fees = np.full(len(marks), TOKEN_CUT)
        fees[np.searchsorted(marks, sentences)] = SENTENCE_CUT
        fees[np.searchsorted(marks, stops)] = 0.0
        fees[0] = 0.0
        cuts = choose_cuts(marks, fees, self.window)
        if not last:
            cuts.pop()
        ids = np.concatenate([d[3] for d in self.documents])
        pieces, d = [], 0
        for start, stop in zip(cuts, cuts[1:]):
            at = start
            while at < stop:
                while stops[d] <= at:
                    d += 1
                to = min(stop, int(stops[d]))
                doc_id, whole, before = self.documents[d][:3]
                pieces.append((doc_id, before + at - int(begins[d]), to - at,
                               ids[at:to].astype("<u4").tobytes(), whole, self.sequence,
                               at - start, stop - start))
                at = to
            self.sequence += 1
        done = cuts[-1]
        left = [[doc_id, whole, before + max(0, done - int(b)), own[max(0, done - int(b)):],
                 ends[ends > done - b] - max(0, done - int(b))]
                for (doc_id, whole, before, own, ends), b, s in zip(self.documents, begins, stops)
                if s > done]
        self.documents, self.held = left, total - done
        return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, end_token: int = 1,
                   window: int = WINDOW) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``) into sequences of at most ``window`` tokens.

    A document is the token ids of its text, then ``end_token``; a null or
    empty text is that token alone. Each row is one piece of a document in one
    sequence: ``start`` and ``length`` within the document, its ``tokens`` as
    little-endian 32-bit numbers, and the ``sequence_id`` and ``offset`` where
    it lies. Every token lies in exactly one piece. Sequences follow the
    stored order within each input partition and never span two partitions,
    so no row is shuffled; repeated rows are packed each on their own, other
    columns are ignored and an empty table gives no rows.
    """
    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        from logloom.llm.tokens import word_tokenizer

        names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
        kinds = [pa.binary() if name == "tokens" else pa.int64() for name in names]

        def rows(pieces):
            columns = zip(*pieces)
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

        tokenizer = word_tokenizer(tokenizer_path)
        packer = _Packer(TaskContext.get().partitionId() << 33, window)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [text or b"" for text in part.column(1).to_pylist()]
                for doc_id, (ids, ends) in zip(part.column(0).to_pylist(), tokenizer.encode(texts)):
                    packer.add(doc_id, np.append(ids, np.uint32(end_token)), ends)
                if packer.held >= BLOCK_TOKENS and (pieces := packer.pack(last=False)):
                    yield rows(pieces)
        if pieces := packer.pack(last=True):
            yield rows(pieces)

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return columns.mapInArrow(pack, PIECE_SCHEMA)
