"""SentencePiece BPE encoding and decoding by a table of prefixes.

Merging pairs by score gives every prefix of a text exactly one last token. A
token that ends a prefix is that one if it stays apart from the last token of
the prefix before it, that is, if both together would be encoded as these two.
So one pass over the automaton's matches fills the table, however long the
text, and the ids are read off it backwards.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.pieces import Pieces, text_slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside tokens
UNKNOWN = " ⁇ "  # what the unknown token decodes to
NEVER = float("-inf")  # score of a pair that is no token
# Remembered verdicts on pairs of tokens.
KEPT_PAIRS = 1 << 20
# Remembered parts of words, of up to so many characters each.
KEPT_PARTS, PART_CHARS = 1 << 17, 40


class Vocabulary:
    """The tokens of a BPE model with byte fallback and without normalisation."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(count)]
        self.plain = [
            not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
            for i in range(count)
        ]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in range(count) if model.is_byte(i)}
        self.score = {self.pieces[i]: model.get_score(i) for i in range(count) if self.plain[i]}
        self.surface = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(self.pieces, self.plain)]
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        self.surface[model.unk_id()] = UNKNOWN.encode()
        # What tokens decode to, then what they do as the first of a text.
        first = [x[ok and p[0] == SPACE :] for x, p, ok in zip(self.surface, self.pieces, self.plain)]
        self.joined = pa.array(self.surface + first, pa.large_binary())
        self.matches = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if self.plain[i]:
                self.matches.add_word(piece, (i, len(piece)))
        self.matches.make_automaton()
        self.fits = lru_cache(KEPT_PAIRS)(self._fits)
        self.known = lru_cache(KEPT_PARTS)(self._table)
        letters = re.escape("".join(sorted({c for p in self.score for c in p if c.isalpha()})))
        # Letters and other characters in turn, each with the space before it. If no
        # token joins the two kinds, such parts of a word are encoded apart.
        self.parts = re.compile(f"{SPACE}?[{letters}]+|{SPACE}?[^{letters}]+")
        self.apart = all(len(self.parts.findall(p)) == 1 for p in self.score if SPACE not in p[1:])
        self.edges = lru_cache(None)(self._edges)

    def _edges(self, token: int) -> tuple[list[tuple[float, str, str]], bool]:
        """How a token grows from its characters: before each merge the merge's
        score, the first and the last part; and whether one part is left."""
        parts, steps = list(self.pieces[token]), []
        while True:
            pairs = [self.score.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(pairs, default=NEVER)
            steps.append((best, parts[0], parts[-1]))
            if best == NEVER:
                return steps, len(parts) == 1
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, before: int | None, token: int) -> bool:
        """Whether ``token`` can follow ``before``, or nothing it could join:
        merging the best pair first, leftmost first, never joins their edges."""
        right, whole = self.edges(token)
        if before is None or not whole:
            return whole
        left, whole = self.edges(before)
        i = j = 0
        while whole:
            (a, _, end), (b, start, _) = left[i], right[j]
            across = self.score.get(end + start, NEVER)
            if across > a and across >= b:
                return False
            if a == b == NEVER:
                return True
            if a >= b:
                i += 1
            else:
                j += 1
        return False

    def encode(self, text: str) -> list[int]:
        """Ids of a text that needs no space before it."""
        return np.frombuffer(self.coded(text), np.int32).tolist()

    def coded(self, text: str) -> bytes:
        """:meth:`encode` as 32-bit integers."""
        text = text.replace(" ", SPACE)
        cut = self.apart and text.rfind(SPACE) < 1
        parts = self.parts.findall(text) if cut else [text]
        if len(text) <= PART_CHARS:
            return b"".join(map(self.known, parts))
        return b"".join([self.known(part) if len(part) <= PART_CHARS else self._table(part) for part in parts])

    def _table(self, text: str) -> bytes:
        """Ids of a text from the table of its prefixes."""
        last: list[int | None] = [None] * (len(text) + 1)
        fits = self.fits
        for end, (token, size) in self.matches.iter(text):
            if last[end + 1] is None and fits(last[end + 1 - size], token):
                last[end + 1] = token
        ids: list[int] = []
        at = len(text)
        while at:
            token = last[at]
            if token is None:  # a character without a token
                ids += [self.bytes[b] for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                ids.append(token)
                at -= len(self.pieces[token])
        return array("i", ids[::-1]).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts first."""
        found = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if self.surface[i]), None)
        led = first is not None and self.plain[first] and self.pieces[first][0] == SPACE
        return found[led:].decode("utf-8", "one_mark_per_byte")

    def decode_all(self, lists: pa.ListArray) -> pa.Array:
        """:meth:`decode` of every list; null is empty. Arrow joins the tokens of
        all lists at once unless one begins or ends up unlike an encoded text."""
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        ids = lists.flatten().to_numpy().astype(np.int64)
        first = ends[:-1][sizes > 0]
        if all(map(self.surface.__getitem__, np.unique(ids[first]).tolist())):
            ids[first] += len(self.surface)
            tokens = pa.LargeListArray.from_arrays(pa.array(ends), self.joined.take(pa.array(ids)))
            try:
                return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())).cast(pa.large_string()).cast(pa.string())
            except pa.ArrowInvalid:  # bytes that are no text
                pass
        return pa.array([self.decode(x.values.to_pylist() if x.is_valid else []) for x in lists], pa.string())


def _one_mark(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    codecs.register_error("one_mark_per_byte", _one_mark)
    return Vocabulary(path)


@lru_cache(maxsize=1)
def _pieces(path: str) -> Pieces:
    coded = vocabulary(path).coded
    return Pieces(lambda pieces: list(map(coded, pieces)))


def encode(
    docs: DataFrame, tokenizer_dir: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of every text: id column, ids (array of int).

    A null or empty text has no ids. Every row gives one row; other columns
    are left out. No token joins a character to a space after it, so words are
    encoded once and looked up afterwards.
    """
    path = os.path.join(tokenizer_dir, MODEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _pieces(path)
        for batch in batches:
            for a, b, part in text_slices(batch.column("text")):
                led = [" " + text.replace(SPACE, " ") if text else "" for text in part]
                raw = [b"".join(found) for found in known.of(led)]
                ends = np.cumsum([0] + [len(x) // 4 for x in raw]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(raw), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:b], pa.ListArray.from_arrays(pa.array(ends), ids)],
                    names=["id", "ids"],
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode(coded: DataFrame, tokenizer_dir: str, ids_column: str = "ids") -> DataFrame:
    """``coded`` with the column ``decoded``: the text that its ids spell.

    Null or empty ids give an empty text. All columns stay; one already named
    ``decoded`` is replaced.
    """
    path = os.path.join(tokenizer_dir, MODEL)
    rows = coded.drop("decoded")
    names = rows.columns
    schema = coded.drop("decoded").schema.add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                texts = known.decode_all(part.column(ids_column))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*names, "decoded"])

    return rows.mapInArrow(run, schema)
