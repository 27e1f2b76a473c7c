"""Runs of periodic repetition in texts, from their sorted word suffixes.

The suffixes of a text are joined to classes in the order of their longest
common prefixes, longest first, as Kruskal's algorithm joins trees by union-find.
Each class keeps its positions in order. Where joining makes two positions
neighbours whose distance is at most the common prefix, the text repeats itself
with that distance as its period.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Words of several texts that are sorted together; a longer text is sorted alone.
SORTED_WORDS = 1 << 18

RUNS = "array<struct<start:long,length:long,period:long>>"


def least_overlap(words: int, periods: int) -> int:
    """The shortest common prefix of a run's first word and the one a period later."""
    return min(max(words - period, (periods - 1) * period) for period in range(1, words + 1))


def repeats(texts: list[list[bytes]], length: int) -> np.ndarray:
    """Which texts may hold some ``length`` words twice; told from hashes, so no repeat is missed."""
    sizes = np.array([*map(len, texts), 0])
    hashes = np.fromiter((hash(word) for words in texts for word in words), np.int64, sizes.sum()).view(np.uint64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    if len(hashes) < length:
        return np.zeros(len(texts), bool)
    last = len(hashes) - length + 1
    windows = text[:last].astype(np.uint64)
    for i in range(length):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + last]
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows)
    twice = order[1:][windows[order[1:]] == windows[order[:-1]]]
    return np.isin(np.arange(len(texts)), text[twice])


def sort_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring suffixes, in sorted order, that share at least so many words, and how many.

    ``words`` are numbers; each text must end with a number found nowhere else.
    Suffixes are ranked by their first word, then by ever twice as many words.
    """
    size = len(words)
    order = np.argsort(words, kind="stable")
    slots, keys = np.arange(size), words[order]
    rank, length, levels = np.zeros(size, np.int64), 1, []
    suffixes = order
    while len(slots):
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(np.where(first, slots, 0))
        order[slots] = suffixes
        alone = first & np.concatenate([first[1:], [True]])
        slots, suffixes = slots[~alone], suffixes[~alone]
        if len(slots):
            levels.append((length, rank.astype(np.int32)))
            keys = rank[suffixes] * size + rank[suffixes + length]
            within = np.argsort(keys, kind="stable")
            keys, suffixes = keys[within], suffixes[within]
            length *= 2
    a, b = order[:-1], order[1:]
    for length, rank in levels:
        if length <= least:
            alike = rank[a] == rank[b]
            a, b = a[alike], b[alike]
    shared = np.zeros(len(a), np.int64)
    for length, rank in reversed(levels):
        shared += length * (rank[a + shared] == rank[b + shared])
    enough = shared >= least
    return a[enough], b[enough], shared[enough]


def find_runs(words: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, sorted; ``words`` as in :func:`sort_suffixes`."""
    a, b, shared = sort_suffixes(words, least_overlap(least_words, least_periods))
    order = np.argsort(-shared, kind="stable")
    top: dict[int, int] = {}
    classes: dict[int, list[int]] = {}
    found = []

    def root(suffix: int) -> int:
        while (above := top.setdefault(suffix, suffix)) != suffix:
            top[suffix] = top[above]
            suffix = above
        return suffix

    for one, other, overlap in zip(a[order].tolist(), b[order].tolist(), shared[order].tolist()):
        one, other = root(one), root(other)
        small, large = classes.pop(one, [one]), classes.pop(other, [other])
        if len(small) > len(large):
            small, large, one, other = large, small, other, one
        places = [bisect(large, position) for position in small]
        before = -1
        for i, (position, place) in enumerate(zip(small, places)):
            # Neighbours in the joined class that come from different classes.
            pairs = []
            if place and large[place - 1] > before:
                pairs.append((large[place - 1], position))
            if place < len(large) and (i + 1 == len(small) or small[i + 1] > large[place]):
                pairs.append((position, large[place]))
            for start, again in pairs:
                period = again - start
                if (period * (least_periods - 1) <= overlap and period + overlap >= least_words
                        and words[start - 1] != words[again - 1]):
                    found.append((start, period + overlap, period))
            before = position
        for position, place in zip(reversed(small), reversed(places)):
            large.insert(place, position)
        top[one], classes[other] = other, large
    return sorted(found)


def runs_of_texts(texts: list[list[bytes]], least_words: int, least_periods: int) -> list[list[tuple]]:
    """The runs of each text, given as its words."""
    runs: list[list[tuple]] = [[] for _ in texts]
    chosen = np.flatnonzero(repeats(texts, least_overlap(least_words, least_periods))).tolist()
    while chosen:
        group, size = [], 0
        while chosen and (not group or size + len(texts[chosen[-1]]) <= SORTED_WORDS):
            group.append(chosen.pop())
            size += len(texts[group[-1]]) + 1
        numbers: dict[bytes, int] = {}
        words, starts = np.zeros(size, np.int64), []
        at = 0
        for i, text in enumerate(group):
            own = texts[text]
            words[at:at + len(own)] = [numbers.setdefault(word, len(numbers)) for word in own]
            words[at + len(own)] = -1 - i
            starts.append(at)
            at += len(own) + 1
        for start, length, period in find_runs(words, least_words, least_periods):
            i = bisect(starts, start) - 1
            runs[group[i]].append((start - starts[i], length, period))
    return runs


def collapse(words: list[bytes], runs: list[tuple]) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS,
                  least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Periodic runs of words in every row of ``docs`` (``doc_id``, ``text``).

    Words are runs without ASCII white space, numbered from 0. A run is a
    longest stretch in which words one period apart are equal, with at least
    ``least_words`` words and ``least_periods`` times its smallest period.
    Returns ``doc_id``, ``runs`` by start and period, and ``collapsed``: the
    words, joined by spaces, that no run holds after its first period. A null
    text has no words. Repeated rows are searched each on their own; an empty
    table gives no rows.
    """
    if least_periods < 2 or least_words < 2:
        raise ValueError("a run has at least two words and two periods")

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            sizes = np.cumsum([len(text.as_buffer() or b"") if text.is_valid else 0 for text in batch.column(1)])
            cuts = np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, 8 * SORTED_WORDS))
            for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), batch.num_rows]):
                part = batch.slice(start, end - start)
                texts = [(text.as_py() or b"").split() for text in part.column(1)]
                runs = runs_of_texts(texts, least_words, least_periods)
                told = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in runs]
                run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(told, pa.list_(run)),
                     pa.array([*map(collapse, texts, runs)], pa.binary())],
                    ["doc_id", "runs", "collapsed"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return columns.mapInArrow(search, f"doc_id long, runs {RUNS}, collapsed binary").withColumn(
        "collapsed", F.col("collapsed").cast("string"))
