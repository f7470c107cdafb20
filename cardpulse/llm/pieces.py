"""Cut texts into pieces that a tokenizer treats alike wherever they stand.

Most of a corpus is the same words over and over. A tokenizer that never joins
characters across white space gives a word the same tokens each time, so a
worker encodes each piece once and looks it up afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import pyarrow as pa

# A space between two other characters; tokens may begin with it, none spans it.
_SEAM = re.compile(r"(?<=\S) (?=\S)")
# Characters of remembered pieces, then they are forgotten; and of texts taken at a time.
KEPT_CHARS = 10_000_000
SLICE_CHARS = 2_000_000


class Pieces:
    """Values of texts' pieces by an ``encode`` function from strings to values.

    ``encode`` gets whole pieces, each with the space before it if there is
    one. What is remembered only saves work and never changes a value.
    """

    def __init__(self, encode: Callable[[list[str]], list[Any]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._after_space: dict[str, Any] = {}
        self._exact: dict[str, Any] = {}
        self._chars = 0

    def _learn(self, into: dict[str, Any], keys: list[str], pieces: list[str]) -> None:
        into.update(zip(keys, self._encode(pieces)))
        self._chars += sum(map(len, keys)) + 8 * len(keys)

    def of(self, texts: list[str]) -> list[list[Any]]:
        """For each text the values of its pieces in order."""
        if self._chars > KEPT_CHARS:
            self._forget()
        cut = [text.split(" ") for text in texts]
        new = list(set(chain.from_iterable(cut)).difference(self._after_space))
        # A piece with white space at its edge belongs to a longer run of it.
        whole = [p for p in new if p and not p[0].isspace() and not p[-1].isspace()]
        self._after_space.update(dict.fromkeys(new))
        self._learn(self._after_space, whole, [" " + p for p in whole])
        values = [list(map(self._after_space.__getitem__, pieces[1:])) for pieces in cut]
        odd = {i: _SEAM.split(texts[i]) for i, found in enumerate(values) if None in found}
        for i, pieces in odd.items():
            odd[i] = pieces[:1] + [" " + p for p in pieces[1:]]
        heads = [odd[i] if i in odd else pieces[:1] for i, pieces in enumerate(cut)]
        new = list(set(chain.from_iterable(heads)).difference(self._exact))
        self._learn(self._exact, new, new)
        return [
            list(map(self._exact.__getitem__, head)) + ([] if i in odd else values[i])
            for i, head in enumerate(heads)
        ]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, list[str]]]:
    """Cut a batch into slices of bounded length: first and last row, texts;
    null is empty. A longer text is a slice of its own."""
    a, size, part = 0, 0, []
    for i, text in enumerate(texts):
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield a, i + 1, part
            a, size, part = i + 1, 0, []
    if part:
        yield a, len(texts), part
