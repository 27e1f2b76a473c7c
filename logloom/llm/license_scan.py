"""Licence scans with a positional index of rare words.

Each notice of the licence table is indexed by word and position. A file's
licence words are looked up there, those held by the fewest files first; where
several point at the same place of a notice, its key phrases are verified.
Some labels follow from a fixed phrase alone.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.licence_texts import NOTICES

# Phrases that give their label wherever their words stand in a row.
PHRASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Rarest words that a file shares with a notice, which tell where the notice may stand.
RARE_WORDS = 4
# Share of a notice's words that must stand at their place.
LEAST_SHARE = 0.6

WORD_BYTES = bytes(c if c > 127 or 48 <= c < 58 or 97 <= c < 123 else 32 for c in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.lower().translate(WORD_BYTES).split()


class NoticeIndex:
    """Postings of the notices: word -> notice -> positions."""

    def __init__(self):
        self.words = [split_words(text.encode()) for _, text, _ in NOTICES]
        self.keys = [[split_words(key.encode()) for key in keys] for _, _, keys in NOTICES]
        self.postings = defaultdict(lambda: defaultdict(list))
        for notice, words in enumerate(self.words):
            for position, word in enumerate(words):
                self.postings[word][notice].append(position)
        self.least = [LEAST_SHARE * len(set(words)) for words in self.words]
        self.phrases = [(split_words(phrase.encode()), label) for phrase, label in PHRASE_LABELS.items()]
        self.vocabulary = {*self.postings, *(phrase[0] for phrase, _ in self.phrases)}

    def scan(self, words: list[bytes], rarity: dict[bytes, float]) -> tuple:
        """Phrase places with labels, labels of the notices found, and the best share."""
        held = self.vocabulary.intersection(words)
        shared = defaultdict(list)
        for word in sorted(held, key=lambda word: (-rarity.get(word, 0.0), word)):
            for notice in self.postings.get(word, ()):
                shared[notice].append(word)
        rare = {notice: own[:RARE_WORDS] for notice, own in shared.items() if len(own) >= self.least[notice]}
        wanted = {word for own in rare.values() for word in own} | {phrase[0] for phrase, _ in self.phrases}
        places = defaultdict(list)
        if wanted & held:
            for i, word in enumerate(words):
                if word in wanted:
                    places[word].append(i)
        fixed = [(i, label) for phrase, label in self.phrases for i in places.get(phrase[0], ())
                 if words[i:i + len(phrase)] == phrase]
        labels, best = set(), 0.0
        for notice, own in rare.items():
            text = self.words[notice]
            starts = Counter(i - position for word in own for position in self.postings[word][notice]
                             for i in places[word])
            for start, votes in starts.items():
                if votes < min(2, len(own)):
                    continue
                share = share_in_place(words, text, start)
                span = words[max(0, start):start + len(text)]
                if share >= LEAST_SHARE and all(_holds(span, key) for key in self.keys[notice]):
                    labels.add(NOTICES[notice][0])
                    best = max(best, share)
        return fixed, labels, best


def share_in_place(words: list[bytes], notice: list[bytes], start: int) -> float:
    """Share of a notice's words that stand where they would if it began at ``start``."""
    return sum(words[start + j] == word for j, word in enumerate(notice)
               if 0 <= start + j < len(words)) / len(notice)


def _holds(words: list[bytes], phrase: list[bytes]) -> bool:
    return any(words[i:i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


def licence_word_rarity(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency, over all ``docs``, of the words that notices use."""
    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        vocabulary, counts = NoticeIndex().vocabulary, Counter()
        for batch in batches:
            for text in batch.column(0):
                counts[b""] += 1
                counts.update(vocabulary.intersection(split_words(text.as_py() or b"")))
        yield pa.RecordBatch.from_arrays(
            [pa.array([*counts], pa.binary()), pa.array([*counts.values()], pa.int64())],
            ["word", "files"])

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, files long")
    files = {bytes(r["word"]): r["files"] for r in rows.groupBy("word").agg(
        F.sum("files").alias("files")).collect()}
    return {word: float(np.log(files[b""] / n)) for word, n in files.items() if word}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``phrases`` (word position and label of
    each fixed phrase, in order), ``notices`` (sorted labels of the notices
    found) and ``score``, the largest share of a found notice's words that
    stand in their place, or 1 with a fixed phrase alone. A null text has no
    words. Repeated rows are scanned each on their own; an empty table gives no
    rows.
    """
    rarity = licence_word_rarity(docs)

    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        index = NoticeIndex()
        phrase = pa.list_(pa.struct([("position", pa.int64()), ("label", pa.string())]))
        for batch in batches:
            columns = [[], [], [], []]
            for text in batch.column(1):
                words = split_words(text.as_py() or b"")
                fixed, labels, score = index.scan(words, rarity)
                row = (len(words), [{"position": i, "label": label} for i, label in sorted(fixed)],
                       sorted(labels), max(score, float(bool(fixed))))
                for column, value in zip(columns, row):
                    column.append(value)
            kinds = (pa.int64(), phrase, pa.list_(pa.string()), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                ["doc_id", "n_words", "phrases", "notices", "score"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return columns.mapInArrow(scan, "doc_id long, n_words long, phrases array<struct<position:long,"
                              "label:string>>, notices array<string>, score double")
