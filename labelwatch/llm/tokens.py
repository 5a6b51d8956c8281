"""Tokenize whole Arrow columns, encoding each distinct word once.

For tokenizers that drop white space, so that a text's ids are those of its words in order.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from labelwatch.llm.wordhash import words

#: Stands between words that are encoded together; it gives one id of its own.
_BETWEEN = "\x01"
#: Words remembered, and ids of them all; beyond either the memory starts anew.
MOST_WORDS = 2_000_000
MOST_IDS = 16_000_000


class WordCoder:
    """Ids of texts by a tokenizer (its JSON definition), remembering the ids of the words seen."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.between = self._encode(_BETWEEN)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.first = np.zeros(0, np.uint32)  # where a word's ids begin
        self.count = np.zeros(0, np.uint32)
        self.ids = np.zeros(0, np.uint8)  # becomes as wide as the largest id needs

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_words(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each has."""
        ids, counts = [], []
        for low in range(0, len(found), 100):
            part = found[low : low + 100]
            own = self._encode(f" {_BETWEEN} ".encode().join(part).decode())
            cuts = np.flatnonzero(own == self.between[0])
            if len(self.between) == 1 and len(cuts) == len(part) - 1:
                ids.append(np.delete(own, cuts))
                counts.append(np.diff(cuts, prepend=-1, append=len(own)) - 1)
            else:  # a word holds the mark itself
                alone = [self._encode(word.decode()) for word in part]
                ids += alone
                counts.append(np.array([len(a) for a in alone]))
        return np.concatenate(ids), np.concatenate(counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's begin; one more entry closes the last."""
        found = words(texts)
        distinct, sample, place = np.unique(found.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == distinct[known]
        if not known.all():
            new = sample[~known]
            if len(self.hashes) and (len(self.hashes) + len(new) > MOST_WORDS or len(self.ids) > MOST_IDS):
                self._forget()
                return self.encode(texts)
            data = found.data.tobytes()
            ids, count = self._encode_words([data[a:b] for a, b in zip(found.start[new].tolist(), found.end[new].tolist())])
            first = len(self.ids) + np.cumsum(count) - count
            self.hashes = np.insert(self.hashes, at[~known], distinct[~known])
            self.first = np.insert(self.first, at[~known], first)
            self.count = np.insert(self.count, at[~known], count)
            self.ids = np.append(self.ids, ids.astype(np.min_scalar_type(ids.max(initial=0))))
            at = np.searchsorted(self.hashes, distinct)
        first, count = (part[at][place].astype(np.int64) for part in (self.first, self.count))
        before = np.concatenate([[0], np.cumsum(count)])
        flat = self.ids[np.repeat(first - before[:-1], count) + np.arange(before[-1])]
        return flat.astype(np.uint32), before[found.first]


@functools.lru_cache(maxsize=1)
def word_coder(definition: str) -> WordCoder:
    """The coder of this process: later tasks of a Python worker know the words of earlier ones."""
    return WordCoder(definition)
