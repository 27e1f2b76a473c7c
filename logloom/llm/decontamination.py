"""Passages of test sets in training documents, by one Aho-Corasick automaton.

Test questions and answers are normalised to words and cut into windows; all
windows form one automaton, which reads each document once, word by word. The
words found are mapped back to offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.license_scan import WORD_BYTES
from logloom.session import materialize

WINDOW_WORDS = 10
# Test texts of one automaton, which holds some 80 bytes for each of their bytes.
# Larger test sets are looked for one part after the other.
AUTOMATON_BYTES = 4 << 20

SPAN = "struct<word:long,words:long,start:long,length:long>"


class WindowAutomaton:
    """Finds the windows of test texts in documents."""

    def __init__(self, items: tuple[tuple[int | None, bytes], ...], window: int):
        from ahocorasick import KEY_SEQUENCE, STORE_INTS, Automaton

        self.numbers: dict[bytes, int] = {}
        self.windows: list[tuple[int, set]] = []  # words, and the items that hold them
        self.automaton = Automaton(STORE_INTS, KEY_SEQUENCE)
        for item, text in items:
            words = tuple(self.numbers.setdefault(word, len(self.numbers) + 1)
                          for word in text.lower().translate(WORD_BYTES).split())
            for at in range(max(1, len(words) - window + 1) if words else 0):
                own = words[at:at + window]
                place = self.automaton.get(own, len(self.windows))
                if place == len(self.windows):
                    self.automaton.add_word(own, place)
                    self.windows.append((len(own), set()))
                self.windows[place][1].add(item)
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Ranges of ``words`` that windows cover, in order and apart, and the items found."""
        found, items = [], set()
        if self.windows:
            for last, place in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))):
                length, own = self.windows[place]
                found.append((last + 1 - length, last + 1))
                items |= own
        return merge_ranges(found), items


@lru_cache(maxsize=1)
def window_automaton(items: tuple, window: int) -> WindowAutomaton:
    """The worker's automaton, kept for its next tasks."""
    return WindowAutomaton(items, window)


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join ranges that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def original_spans(text: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Ranges of words with their character offsets in ``text``."""
    if not ranges:
        return []
    blank = np.frombuffer(text.lower().translate(WORD_BYTES), np.uint8) == 32
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8)))
    # A byte that continues a character does not count.
    characters = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
    return [{"word": first, "words": last - first, "start": int(characters[edges[2 * first]]),
             "length": int(characters[edges[2 * last - 1]] - characters[edges[2 * first]])}
            for first, last in ranges]


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Passages of ``items`` (``item_id``, ``text``) in every row of ``docs`` (``doc_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A passage is any ``window`` consecutive words of an item, or all words of a
    shorter one. Returns ``doc_id``, ``n_words``, ``spans`` (stretches of words
    that passages cover: first word, number of words, and start and length in
    characters of the text) and ``items``, the sorted ids of the items found;
    a passage of an item without id counts in ``spans`` only. A null text has no
    words. Repeated rows are searched each on their own; an empty table gives
    no rows, and without items nothing is found.
    """
    held = materialize(items.select(
        F.col("item_id").cast("long"), F.col("text").cast("binary")).filter(
        "text is not null").distinct(), "test-items")
    parts = (held.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // AUTOMATON_BYTES + 1
    found = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.lit(0).cast("long").alias("n_words"),
        F.expr(f"cast(array() as array<{SPAN}>)").alias("spans"),
        F.expr("cast(array() as array<long>)").alias("items"))
    kinds = f"doc_id long, text binary, n_words long, spans array<{SPAN}>, items array<long>"
    for part in range(parts):
        own = held.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        texts = tuple(sorted(zip(own["item_id"].to_pylist(), own["text"].to_pylist()), key=str))
        if part:
            found = materialize(found, "searched")
        found = found.mapInArrow(_search(texts, window, part == parts - 1), kinds)
    return found.drop("text")


def _search(items: tuple, window: int, last: bool):
    """Add what a part of the items finds; the last part leaves the texts out."""
    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa

        automaton = window_automaton(items, window)
        for batch in batches:
            counts, spans, ids = [], [], []
            for text, before, known in zip(batch.column("text"), batch.column("spans"), batch.column("items")):
                text = text.as_py() or b""
                words = text.lower().translate(WORD_BYTES).split()
                ranges, own = automaton.find(words)
                counts.append(len(words))
                if len(before):
                    ranges = merge_ranges([*ranges, *((s["word"], s["word"] + s["words"])
                                                      for s in before.as_py())])
                spans.append(original_spans(text, ranges))
                ids.append(sorted({*own, *known.as_py()} - {None}) if own else known.as_py())
            columns = {"n_words": counts, "spans": spans, "items": ids}
            if last:
                columns["text"] = [None] * batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else batch.column(f.name)
                 for f in batch.schema], schema=batch.schema)

    return search
