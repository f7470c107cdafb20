"""Byte-pair merging of many words at once, as ragged numpy arrays.

All words of a batch lie end to end in one array of symbols. In each round
every word applies its own lowest-ranked pair, wherever it occurs, and words
without a pair to merge leave. A merge can only use symbols that merges of
lower rank have made, so this gives the result of merging one pair at a time.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex

NONE = np.int64(2**62)
_SLOTS = 19


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class MergeTable:
    """Ranks of symbol pairs in an open hash table that arrays can look up."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.merged = merged.astype(np.int64)
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        self._keys = np.full(1 << _SLOTS, -1, np.int64)
        self._ranks = np.full(1 << _SLOTS, NONE, np.int64)
        todo, slot = np.arange(len(keys)), self._slot(keys)
        while len(todo):
            free = self._keys[slot] == -1
            _, first = np.unique(slot, return_index=True)
            put = np.zeros(len(todo), bool)
            put[first] = True
            put &= free
            self._keys[slot[put]] = keys[todo[put]]
            self._ranks[slot[put]] = todo[put]
            todo, slot = todo[~put], (slot[~put] + 1) & ((1 << _SLOTS) - 1)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NONE`` where there is no merge."""
        keys = left << 32 | right
        slot = self._slot(keys)
        held = self._keys[slot]
        found = np.where(held == keys, self._ranks[slot], NONE)
        open_ = np.flatnonzero((held != keys) & (held != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << _SLOTS) - 1)
            held = self._keys[slot[open_]]
            same = held == keys[open_]
            found[open_[same]] = self._ranks[slot[open_[same]]]
            open_ = open_[~same & (held != -1)]
        return found

    def contract(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words until nothing merges: their symbols end to end, and counts.

        ``symbols`` holds the words' first symbols end to end, ``lengths`` how
        many each word has (at least one).
        """
        word = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(symbols), NONE)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        done_symbols, done_words = [], []
        while len(symbols):
            start = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            size = np.diff(np.append(start, len(word)))
            low = np.repeat(np.minimum.reduceat(rank, start), size)
            live = low != NONE
            if not live.all():
                done_symbols.append(symbols[~live])
                done_words.append(word[~live])
                symbols, word, rank, low = symbols[live], word[live], rank[live], low[live]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == low)
            follows = np.diff(hit, prepend=-2) == 1
            if follows.any():  # in a run such as "aaaa" every other pair merges
                order = np.arange(len(hit))
                run = np.maximum.accumulate(np.where(follows, 0, order))
                hit = hit[(order - run) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            stay = np.ones(len(symbols), bool)
            stay[hit + 1] = False
            at = (np.cumsum(stay) - 1)[hit]
            symbols, word, rank = symbols[stay], word[stay], rank[stay]
            look = np.concatenate([at, at[at > 0] - 1])
            rank[look] = NONE
            look = look[look + 1 < len(word)]
            look = look[word[look] == word[look + 1]]
            rank[look] = self.ranks(symbols[look], symbols[look + 1])
        if not done_words:
            return symbols, lengths
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(word, minlength=len(lengths))


class WordMerger:
    """The vocabulary of a byte-level BPE tokenizer file, applied to words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        end = model.get("end_of_word_suffix") or ""
        self._first = np.array([vocab[c] for c in byte_letters()])
        self._last = np.array([vocab[c + end] for c in byte_letters()])
        self._table = MergeTable(
            np.array([vocab[a] for a, _ in pairs]),
            np.array([vocab[b] for _, b in pairs]),
            np.array([vocab[a + b] for a, b in pairs]),
        )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words end to end, and each word's count."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self._first[data]
        last = np.cumsum(lengths) - 1
        symbols[last] = self._last[data[last]]
        return self._table.contract(symbols, lengths)


@lru_cache(maxsize=2)
def word_merger(folder: str, name: str) -> WordMerger:
    """The merger of a vocabulary file, read once per worker process."""
    return WordMerger(os.path.join(folder, name))


def split_special(text: str, special: dict[str, int]) -> list[str]:
    """Cut out the strings of special tokens; they take the odd places."""
    if not any(s in text for s in special):
        return [text]
    return regex.split("(" + "|".join(map(regex.escape, special)) + ")", text)
