"""Pack tokenized documents into sequences of a fixed length.

Only the histogram of piece lengths decides how sequences are filled, so the
plan has the same bounded size for any corpus: how often to use each pattern
of lengths. Pieces then take their places by their rank among pieces of equal
length, without meeting in one task.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.llm.merging import word_merger
from cardpulse.llm.pieces import Pieces, text_slices
from cardpulse.session import materialize

VOCABULARY = "word_bpe_49k.json"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
SEPARATOR = 0
# Up to here lower case and normal form are the same in every Unicode version.
LATIN = "ɏ"
# Pieces of one length that are ranked in one group.
RANKED_TOGETHER = 20_000
# Pieces whose ids a task holds as lists at once: 2048 ids each take 4 MB.
PLACED_TOGETHER = 500


@lru_cache(maxsize=1)
def _encoded(folder: str) -> Pieces:
    """Token ids of pieces as little-endian 32-bit numbers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task owns one core
    from tokenizers import Tokenizer

    merger = word_merger(folder, VOCABULARY)
    library = Tokenizer.from_file(os.path.join(folder, VOCABULARY))

    def encode(pieces: list[str]) -> list[bytes]:
        words: list[str] = []
        ends = [0]
        others = []
        for i, piece in enumerate(pieces):
            if piece and (max(piece) > LATIN or any(s in piece for s in merger.special)):
                others.append(i)
            else:
                word = piece[1:] if piece[:1] == " " else piece
                word = word.lower()
                if word.isalpha():
                    words.append(word)
                else:
                    words += WORDS.findall(word)
            ends.append(len(words))
        found: list[bytes] = [b""] * len(pieces)
        if words:
            ids, counts = merger.encode(words)
            raw = ids.astype("<u4").tobytes()
            at = (4 * np.concatenate([[0], np.cumsum(counts)])[ends]).tolist()
            found = [raw[a:b] for a, b in zip(at, at[1:])]
        texts = [pieces[i] for i in others]
        for i, one in zip(others, library.encode_batch_fast(texts, add_special_tokens=False)):
            found[i] = np.array(one.ids, "<u4").tobytes()
        return found

    return Pieces(encode)


def _squeezed(raw: bytes) -> bytes:
    """32-bit ids, compressed for their way through storage and shuffle: all
    lowest bytes first, then all second ones, and so on."""
    planes = np.frombuffer(raw, np.uint8).reshape(-1, 4).T.tobytes()
    return pa.compress(planes, codec="zstd", asbytes=True)


def _restored(squeezed: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """The ids of each piece again, as lists."""
    planes = (
        np.frombuffer(pa.decompress(x.as_buffer(), 4 * int(n), "zstd"), np.uint8).reshape(4, -1)
        for x, n in zip(squeezed, lengths)
    )
    flat = [np.ascontiguousarray(p.T).view("<i4").ravel() for p in planes]
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, "<i4"), *flat])))


def token_pieces(
    docs: DataFrame,
    tokenizer_dir: str,
    size: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenize documents, end each with id 0 and cut those longer than ``size``:
    id column, piece, start, length, ids_crc32, and the ids, compressed, if asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encoded(tokenizer_dir)
        end = SEPARATOR.to_bytes(4, "little")
        for batch in batches:
            for a, b, texts in text_slices(batch.column("text")):
                row, piece, raw = [], [], []
                for i, found in enumerate(encoded.of(texts), a):
                    whole = b"".join(found) + end
                    for k, at in enumerate(range(0, len(whole), 4 * size)):
                        row.append(i)
                        piece.append(k)
                        raw.append(whole[at : at + 4 * size])
                columns = {
                    "id": batch.column("id").take(pa.array(row)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array([k * size for k in piece], pa.int64()),
                    "length": pa.array([len(x) // 4 for x in raw], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in raw], pa.int64()),
                }
                if keep_ids:
                    columns["ids"] = pa.array([_squeezed(x) for x in raw], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return rows.mapInArrow(run, schema + ", ids binary" * keep_ids)


def length_patterns(counts: np.ndarray) -> np.ndarray:
    """All ways to fill a sequence exactly with one to three pieces of lengths
    that occur, longest first, absent pieces as 0. ``counts[n]`` is the number
    of pieces of length n, its last index the sequence length."""
    size = len(counts) - 1
    a, b = np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij")
    c = size - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    patterns = np.stack([a[fits], b[fits], c[fits]], axis=1)
    there = counts > 0
    there[0] = True
    return patterns[there[patterns].all(axis=1)]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 60) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern, so that the
    pieces used come closest to ``counts``. Multiplicative updates keep every
    repeat count at or above zero and never raise the error."""
    goal = counts.astype(float)
    goal[0] = 0

    def used(repeats: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(p, repeats, len(goal)) for p in patterns.T)
        total[0] = 0
        return total

    def share(of_length: np.ndarray) -> np.ndarray:
        return of_length[patterns].sum(axis=1)

    pull = share(goal)
    repeats = np.full(len(patterns), goal.sum() / max(1, 3 * len(patterns)))
    for _ in range(steps):
        repeats *= pull / np.maximum(share(used(repeats)), 1e-12)
    return repeats


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """How to fill sequences: patterns of piece lengths and their repeats.

    The fitted repeats are rounded so that their running total stays right,
    as far as there are pieces. What remains is placed longest first into the
    fullest sequence that has room, whole groups of equal sequences at a time.
    """
    left = counts.astype(np.int64).copy()
    size = len(left) - 1
    plan: list[tuple[list[int], int]] = []
    patterns = length_patterns(left)
    if len(patterns):
        total = np.floor(np.cumsum(fit_repeats(patterns, left)) + 0.5).astype(np.int64)
        repeats = np.diff(total, prepend=0)
        for i in np.flatnonzero(repeats):
            pattern = [int(n) for n in patterns[i] if n]
            most = min(left[n] // pattern.count(n) for n in pattern)
            if times := int(min(repeats[i], most)):
                plan.append((pattern, times))
                for n in pattern:
                    left[n] -= times
    room: list[list[tuple[list[int], int]]] = [[] for _ in range(size + 1)]
    for n in range(size, 0, -1):
        todo, space = int(left[n]), n
        while todo:
            while space < size and not room[space]:
                space += 1
            if room[space]:
                pattern, times = room[space].pop()
            else:  # a new sequence takes as many of these pieces as fit
                pattern, times = [], -(-todo // (size // n))
            each = min((size if not pattern else space) // n, todo)
            used = min(times, todo // each)
            if times > used:
                room[space].append((pattern, times - used)) if pattern else None
            now = pattern + [n] * each
            room[size - sum(now)].append((now, used))
            todo -= used * each
    return plan + [group for groups in room for group in groups]


def _ranked(pieces: DataFrame, rows: int) -> DataFrame:
    """Add ``rank``: numbers from 0 among the pieces of equal length."""
    parts = -(-rows // RANKED_TOGETHER)
    part = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(parts))
    dealt = pieces.withColumn("part", part)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("length", "part")
        .agg(F.count("*").alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("length", "part").orderBy("id", "piece")
    return (
        dealt.withColumn("rank", F.row_number().over(within) - 1)
        .join(offsets, ["length", "part"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("part", "before")
    )


def _placed(batches: Iterator[pa.RecordBatch], places: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    """Ranked pieces with their sequence_id and offset, and their ids, if any, as
    lists again, few pieces at a time."""
    start, offset, sequence, of_length = places
    for whole in batches:
        for a in range(0, whole.num_rows, PLACED_TOGETHER):
            batch = whole.slice(a, PLACED_TOGETHER)
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = of_length[length] + rank
            place = np.searchsorted(start, at, "right") - 1
            columns = {name: batch.column(name) for name in batch.schema.names if name != "rank"}
            if "ids" in columns:
                columns["ids"] = _restored(columns["ids"], length)
            columns["sequence_id"] = pa.array(sequence[place] + at - start[place])
            columns["offset"] = pa.array(offset[place])
            yield pa.RecordBatch.from_pydict(columns)


def pack(
    docs: DataFrame,
    tokenizer_dir: str,
    size: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``size`` tokens.

    One row per piece: id column, piece, start, length, ids_crc32, sequence_id,
    offset, and ids if asked for. A null text is empty and takes one token, the
    separator. Repeated rows are packed each; other columns are ignored.
    """
    spark = docs.sparkSession
    cut = token_pieces(docs, tokenizer_dir, size, id_column, text_column, keep_ids)
    pieces = materialize(cut, "token-pieces")
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[length] = n
    plan = plan_sequences(counts)

    # Where the pieces of each length go: runs of ranks that fill one place of
    # one pattern, in equal steps over its repeats.
    lengths = np.array([n for pattern, _ in plan for n in pattern], np.int64)
    times = np.array([t for pattern, t in plan for _ in pattern], np.int64)
    offset = np.array([sum(p[:i]) for p, _ in plan for i in range(len(p))], np.int64)
    firsts = np.cumsum([0] + [t for _, t in plan])
    sequence = np.array([firsts[k] for k, (p, _) in enumerate(plan) for _ in p], np.int64)
    order = np.argsort(lengths, kind="stable")
    lengths, times, offset, sequence = (x[order] for x in (lengths, times, offset, sequence))
    start = np.cumsum(times) - times
    of_length = np.concatenate([[0], np.cumsum(counts)])  # pieces shorter than each length
    places = spark.sparkContext.broadcast((start, offset, sequence, of_length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _placed(batches, places.value)

    ranked = _ranked(pieces, int(counts.sum())).select(*pieces.columns, F.col("rank").cast("long"))
    kinds = {f.name: f.dataType.simpleString() for f in pieces.schema}
    if keep_ids:
        kinds["ids"] = "array<int>"
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    return ranked.mapInArrow(run, schema + ", sequence_id bigint, offset bigint").withColumnRenamed(
        "id", id_column
    )
