"""Byte-level BPE as relational queries that DuckDB runs inside each task.

A word is a set of rows, one per token position. A recursive query joins
neighbouring positions with the table of merges, contracts each word's
leftmost pair of minimum rank, and stops when no word has a pair left.
Decoding joins ids with the table of tokens and aggregates them in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.pieces import Pieces, text_slices

RANKS = "byte_bpe_50k.tiktoken"
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters of a word up to which all rounds of its merging are kept until the
# end, which is faster.
SHORT_WORD = 50
# Words whose tokens are remembered, and tokens decoded in one query.
KEPT_WORDS = 300_000

# A word's tokens are unfolded into positions, joined with the merges, and the
# leftmost pair of lowest rank becomes one token.
CONTRACT_SHORT = """
with recursive state(round, word, ids) as (
  select 0, word, list(id order by place) from symbols group by word
  union all
  (with pairs as (
      select word, generate_subscripts(ids, 1) as place, unnest(ids) as one, unnest(ids[2:]) as two
      from state
    ),
    best as (
      select word, min(merged::bigint << 32 | place) as low
      from pairs join merges using (one, two) group by word
    ),
    cut as (select word, (low & 4294967295)::int as place, (low >> 32)::int as merged from best)
    select round + 1, word, ids[:place - 1] || [merged] || ids[place + 2:]
    from state join cut using (word))
)
select word, unnest(ids) as id, generate_subscripts(ids, 1) as place
from (select word, arg_max(ids, round) as ids from state group by word) order by word, place
"""
# The same for long words, whose rows are updated in place. All pairs of a
# word's lowest rank merge in one round; in a run of equal tokens, as in "aaaa",
# every other pair does. Positions that were the right half of a pair get -1.
CONTRACT_LONG = """
with recursive state(word, place, id) using key (word, place) as (
  select word, place, id from symbols
  union all
  (with beside as (
      select *, lead(id) over w as next, lag(id) over w as last, row_number() over w as nth
      from recurring.state where id >= 0 and word in (select word from state)
      window w as (partition by word order by place)
    ),
    runs as (
      select *, nth - max(case when last is distinct from id then nth end) over (
        partition by word order by place rows unbounded preceding) as into_run
      from beside
    ),
    pairs as (
      select runs.*, merges.merged from runs
      left join merges on merges.one = runs.id and merges.two = runs.next
    ),
    lowest as (select word, min(merged) as low from pairs where merged is not null group by word),
    moved as (
      select pairs.word, pairs.place, pairs.id as before,
        case
          when m.merged = low and (last <> id or into_run % 2 = 1) then -1
          when pairs.merged = low and (id <> next or into_run % 2 = 0) then pairs.merged
          else id
        end as id
      from pairs join lowest using (word)
      left join merges m on m.one = pairs.last and m.two = pairs.id
    )
    select word, place, id from moved where id <> before)
)
select word, id from state where id >= 0 order by word, place
"""
DECODE = """
select text, string_agg(letters, '' order by place) as letters
from coded join tokens using (id) group by text
"""


class Codec:
    """The merges and tokens of a rank file as tables of one task's database."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self._first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # Any two tokens that together spell a third may merge into it.
        splits = [
            (ranks[token[:k]], ranks[token[k:]], merged)
            for token, merged in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        one, two, merged = np.array(splits, np.int32).T
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._store("merges", one=one, two=two, merged=merged)
        letters = [token.decode("latin-1") for token in ranks]  # one character for each byte
        self._store("tokens", id=np.array(list(ranks.values()), np.int32), letters=letters)
        self._words: dict[str, bytes] = {}
        self.pieces = Pieces(self._encode)

    def _store(self, name: str, **columns: object) -> None:
        self._db.register("given", pa.table({n: pa.array(c) for n, c in columns.items()}))
        self._db.execute(f"create table {name} as from given")
        self._db.unregister("given")

    def _contract(self, words: list[str], query: str) -> None:
        raw = [w.encode() for w in words]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        symbols = {
            "word": np.repeat(np.arange(len(raw), dtype=np.int32), size),
            "place": place.astype(np.int32),
            "id": self._first[np.frombuffer(b"".join(raw), np.uint8)],
        }
        self._db.register("symbols", pa.table(symbols))
        found = self._db.sql(query).to_arrow_table()
        self._db.unregister("symbols")
        ids = found.column("id").to_numpy().astype("<i4").tobytes()
        ends = 4 * np.searchsorted(found.column("word").to_numpy(), np.arange(len(raw) + 1))
        ends = ends.tolist()
        self._words.update(zip(words, (ids[a:b] for a, b in zip(ends, ends[1:]))))

    def _encode(self, pieces: list[str]) -> list[bytes]:
        if len(self._words) > KEPT_WORDS:
            self._words.clear()
        cut = [
            [piece] if piece[:1] == " " and piece[1:].isalpha() else WORDS.findall(piece)
            for piece in pieces
        ]
        new = list({w for words in cut for w in words}.difference(self._words))
        short = [w for w in new if len(w) <= SHORT_WORD]
        if short:
            self._contract(short, CONTRACT_SHORT)
        if len(short) < len(new):
            self._contract([w for w in new if len(w) > SHORT_WORD], CONTRACT_LONG)
        return [b"".join([self._words[w] for w in words]) for words in cut]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Texts of consecutive runs of ids, ``counts`` long each."""
        coded = {
            "text": np.repeat(np.arange(len(counts), dtype=np.int32), counts),
            "place": np.arange(len(ids), dtype=np.int32),
            "id": ids,
        }
        self._db.register("coded", pa.table(coded))
        found = self._db.sql(DECODE).to_arrow_table()
        self._db.unregister("coded")
        texts = [b""] * len(counts)
        for text, letters in zip(*(found.column(c).to_pylist() for c in ("text", "letters"))):
            texts[text] = letters.encode("latin-1")
        return texts


@lru_cache(maxsize=1)
def _codec(folder: str) -> Codec:
    return Codec(os.path.join(folder, RANKS))


def encode(
    docs: DataFrame, tokenizer_dir: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of every whole text: id column and ``ids``.

    The split pattern's matches are encoded one by one, without special
    tokens. A null text is empty and has no ids. Every row gives one row;
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_dir)
        for batch in batches:
            for a, b, texts in text_slices(batch.column("text")):
                raw = [b"".join(found) for found in codec.pieces.of(texts)]
                ends = np.cumsum([0] + [len(x) // 4 for x in raw]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(raw), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:b], pa.ListArray.from_arrays(pa.array(ends), ids)],
                    names=["id", "ids"],
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode(coded: DataFrame, tokenizer_dir: str, ids_column: str = "ids") -> DataFrame:
    """``coded`` with the column ``decoded``: the bytes that its ids spell.

    Null or empty ids give no bytes. All columns stay; one already named
    ``decoded`` is replaced.
    """
    rows = coded.drop("decoded")
    names = rows.columns
    schema = coded.drop("decoded").schema.add("decoded", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_dir)
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                ids = part.column(ids_column)
                counts = ids.value_lengths().fill_null(0).to_numpy()
                texts = codec.decode(ids.flatten().to_numpy(), counts)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.binary())], names=[*names, "decoded"]
                )

    return rows.mapInArrow(run, schema)
