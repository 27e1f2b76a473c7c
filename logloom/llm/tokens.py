"""Token ids of whole texts, word by word.

The tokenizer splits texts at white space before anything else, so the ids of
a text are the ids of its words in order. Encoding each distinct word once is
many times faster than encoding every text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# Words a worker remembers; beyond it the memory is emptied and refilled.
REMEMBERED_WORDS = 550_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f"([{_LETTERS}]+)([.,;:!?]*)")
_SENTENCE_END = (b".", b"!", b"?", "。".encode(), "！".encode(), "？".encode(), "…".encode())


class Numbers(dict):
    """Numbers what it is asked for, in the order of the first question."""

    def __init__(self):
        self.new: list = []

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        self.new.append(key)
        return number


class WordTokenizer:
    """Ids of UTF-8 texts under the tokenizer file at ``path``.

    The file must describe a tokenizer that drops white space and marks the
    last piece of each word with ``</w>``. A word is remembered as two parts,
    its letters in lower case and the marks after them, each encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            self.tokenizer = Tokenizer.from_str(f.read())
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.words, self.parts = Numbers(), Numbers()
        self.word_parts = np.zeros((0, 2), np.int32)
        self.ends = np.zeros(0, bool)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.parts[""]  # number 0
        self._learn_parts()

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, and the positions after which a sentence ends."""
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        number = self.words.__getitem__
        rows = []
        for text in texts:
            words = text.split()
            rows.append(np.fromiter(map(number, words), np.int32, len(words)))
        self._learn_words()
        return [self._row(row) for row in rows]

    def _row(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = self.word_parts[row].ravel()
        lengths = self.lengths[parts]
        after = np.cumsum(lengths)
        total = int(after[-1]) if len(after) else 0
        at = np.repeat(self.starts[parts] - after + lengths, lengths) + np.arange(total)
        return self.ids[at], after[1::2][self.ends[row]]

    def _learn_words(self) -> None:
        """Take in the words met for the first time since the last call."""
        new, self.words.new = self.words.new, []
        if not new:
            return
        part, found = self.parts.__getitem__, []
        for word in new:
            text = word.decode("utf-8", "replace")
            if plain := _PLAIN.fullmatch(text):
                found += part(plain[1].lower()), part(plain[2])
            else:
                found += part(text), 0
        self.word_parts = np.concatenate(
            [self.word_parts, np.array(found, np.int32).reshape(-1, 2)])
        self.ends = np.concatenate([self.ends, [word.endswith(_SENTENCE_END) for word in new]])
        self._learn_parts()

    def _learn_parts(self) -> None:
        """Encode the new parts: words of letters many at a time, since each is one
        sequence of pieces that ends in ``</w>``, and all others one by one."""
        new, self.parts.new = self.parts.new, []
        plain = [bool(_PLAIN.fullmatch(text)) for text in new]
        letters = [text for text, is_plain in zip(new, plain) if is_plain]
        others = [text for text, is_plain in zip(new, plain) if not is_plain]
        encode = self.tokenizer.encode_batch_fast
        ids, lengths = [], np.zeros(len(new), np.int64)
        if letters:
            # One text at a time, since the tokenizer's own results are large.
            own = np.concatenate([np.array(encode([" ".join(letters[at:at + 1000])],
                                                  add_special_tokens=False)[0].ids, np.uint32)
                                  for at in range(0, len(letters), 1000)])
            lengths[np.flatnonzero(plain)] = np.diff(np.flatnonzero(self.closes[own]), prepend=-1)
            ids.append(own)
        found = [x.ids for x in encode(others, add_special_tokens=False)]
        ids.append(np.array([i for own in found for i in own], np.uint32))
        starts = np.zeros(len(new), np.int64)
        order = np.argsort(~np.array(plain, bool), kind="stable")
        lengths[order[len(letters):]] = [len(own) for own in found]
        starts[order] = self.used + np.cumsum(lengths[order]) - lengths[order]
        ids = np.concatenate(ids)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        self.starts = np.concatenate([self.starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, kept with the words it has learnt.

    A task has one core, so the tokenizer starts no threads, each of which would
    hold memory of its own.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)
