"""Token counts of whole texts without a tokenizer library."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.merging import split_special, word_merger
from cardpulse.llm.pieces import Pieces, text_slices

VOCABULARY = "byte_bpe_50k.json"
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@lru_cache(maxsize=1)
def _counted(folder: str) -> Pieces:
    merger = word_merger(folder, VOCABULARY)

    def encode(pieces: list[str]) -> list[int]:
        words: list[str] = []
        each = np.zeros(len(pieces), np.int64)
        extra = np.zeros(len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            before = len(words)
            if piece[1:].isalpha() and piece[0] == " ":
                words.append(piece)
            else:
                parts = split_special(piece, merger.special)
                for part in parts[::2]:
                    words += WORDS.findall(part)
                extra[i] = len(parts) // 2
            each[i] = len(words) - before
        if not words:
            return extra.tolist()
        _, counts = merger.encode(words)
        ends = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(each)])]
        return (np.diff(ends) + extra).tolist()

    return Pieces(encode)


def token_counts(
    docs: DataFrame,
    tokenizer_dir: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit: int = 1024,
) -> DataFrame:
    """Bytes and tokens of every text: id column, n_bytes, n_tokens, over_limit.

    Counts are those of the byte-level BPE vocabulary in ``tokenizer_dir``,
    with the string of a special token counted as that one token. A null text
    counts as empty. Every row gives one row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = _counted(tokenizer_dir)
        for batch in batches:
            texts = batch.column("text")
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            for a, b, part in text_slices(texts):
                n = pa.array([sum(found) for found in counted.of(part)], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:b], size[a:b], n], names=["id", "n_bytes", "n_tokens"]
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint").select(
        F.col("id").alias(id_column),
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
