"""Encoding, decoding, counting and packing against the tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cardpulse.llm import byte_bpe, packing, sentence_pieces, token_counts

PARTS = (
    "a b the ing 1 23 ! ... 's 'll é ß 世界 Ω Σ 🙂 ́ AAAA ٣ <|endoftext|>".split(" ")
    + [" ", "  ", "\n", " \n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "x" * 30]
)


@pytest.fixture(scope="module")
def mixed_docs(spark, odd_docs):
    rng = random.Random(8)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(60))) for _ in range(800)]
    texts.append("".join(rng.choices("abcdefgh", k=2000)))
    rows = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return rows.unionByName(odd_docs.select("doc_id", "text"))


def library(folder, name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, name))


def test_round_trip_and_ids(mixed_docs, tokenizers_dir):
    import tiktoken

    with open(os.path.join(tokenizers_dir, byte_bpe.RANKS), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    own = tiktoken.Encoding("own", pat_str=byte_bpe.WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
    texts = {r["doc_id"]: r["text"] or "" for r in mixed_docs.collect()}
    rows = byte_bpe.decode(byte_bpe.encode(mixed_docs, tokenizers_dir), tokenizers_dir).collect()
    assert len(rows) == mixed_docs.count()
    for r in rows:
        assert r["ids"] == own.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["decoded"]) == texts[r["doc_id"]].encode()


def test_counts(mixed_docs, tokenizers_dir):
    known = library(tokenizers_dir, token_counts.VOCABULARY)
    texts = {r["doc_id"]: r["text"] or "" for r in mixed_docs.collect()}
    for r in token_counts.token_counts(mixed_docs, tokenizers_dir, limit=50).collect():
        n = len(known.encode(texts[r["doc_id"]], add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(texts[r["doc_id"]].encode()), n, n > 50)


def test_sentence_pieces(mixed_docs, tokenizers_dir):
    from sentencepiece import SentencePieceProcessor

    known = SentencePieceProcessor(model_file=os.path.join(tokenizers_dir, sentence_pieces.MODEL))
    texts = {r["doc_id"]: r["text"] or "" for r in mixed_docs.collect()}
    rows = sentence_pieces.decode(sentence_pieces.encode(mixed_docs, tokenizers_dir), tokenizers_dir).collect()
    assert len(rows) == mixed_docs.count()
    for r in rows:
        ids = known.encode(texts[r["doc_id"]])
        assert (r["ids"], r["decoded"]) == (ids, known.decode(ids))


def test_sentence_pieces_of_spaces_and_any_ids(tokenizers_dir):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers_dir, sentence_pieces.MODEL)
    known, own = SentencePieceProcessor(model_file=path), sentence_pieces.vocabulary(path)
    for n in range(1, 50):
        for text in (" " * n, "a" + " " * n + "b"):
            assert own.encode(" " + text) == known.encode(text)
    rng = random.Random(9)
    for _ in range(2000):  # also bytes that are no text
        ids = [rng.randrange(rng.choice([259, 32_000])) for _ in range(rng.randrange(9))]
        assert own.decode(ids) == known.decode(ids)


def test_sentence_pieces_encode_parts_of_words_once(tokenizers_dir, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers_dir, sentence_pieces.MODEL)
    known, own = SentencePieceProcessor(model_file=path), sentence_pieces.Vocabulary(path)
    rng = random.Random(10)
    for _ in range(3000):  # letters, marks, digits and spaces in any order
        text = "".join(rng.choices(["the", "ing", "é", "ß", "²", "½", "7", ".", "!!", "\n", " ", "世", "🙂", "'"], k=6))
        assert own.encode(" " + text) == known.encode(text)
    own.encode(" plainly"), own.encode(" ??")
    wanted = known.encode("plainly??"), known.encode("plainly")
    own.known("??")
    monkeypatch.setattr(own, "matches", None)  # nothing new is looked for
    assert (own.encode(" plainly??"), own.encode(" plainly")) == wanted


def test_sentence_pieces_decode_many_lists_at_once(tokenizers_dir, monkeypatch):
    own = sentence_pieces.vocabulary(os.path.join(tokenizers_dir, sentence_pieces.MODEL))
    lists = [own.encode(text) for text in (" a word", "two  words", "  é\U0001f600", " ")] + [[], None]
    odd = [[0], [1, 500], [260, 200], [5, 6]]  # no text, or an unusual first token
    wanted = [own.decode(ids or []) for ids in lists + odd]
    kind = pa.list_(pa.int32())
    assert own.decode_all(pa.array(lists + odd, kind)).to_pylist() == wanted
    assert own.decode_all(pa.array(lists + odd, kind).slice(1, 3)).to_pylist() == wanted[1:4]
    monkeypatch.setattr(own, "decode", None)  # texts need no decoding one by one
    assert own.decode_all(pa.array(lists, kind)).to_pylist() == wanted[: len(lists)]


def test_packing_places_every_token_once(mixed_docs, tokenizers_dir):
    known = library(tokenizers_dir, packing.VOCABULARY)
    wanted = []
    for r in mixed_docs.collect():
        ids = known.encode(r["text"] or "", add_special_tokens=False).ids + [packing.SEPARATOR]
        for k in range(0, len(ids), 256):
            crc = zlib.crc32(np.array(ids[k : k + 256], "<u4").tobytes())
            wanted.append((str(r["doc_id"]), k // 256, k, len(ids[k : k + 256]), crc))
    rows = packing.pack(mixed_docs, tokenizers_dir, size=256, keep_ids=True).collect()
    got = [(str(r["doc_id"]), r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows]
    assert sorted(got) == sorted(wanted)
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0) and len(r["ids"]) == r["length"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    total = sum(sequences.values())
    assert max(sequences.values()) <= 256 and len(sequences) <= total / 256 * 1.02 + 1


def test_ids_become_lists_few_pieces_at_a_time():
    size, n = 2048, 3000
    raw = np.arange(size, dtype="<u4").tobytes()
    columns = {"length": np.full(n, size), "rank": np.arange(n), "ids": [packing._squeezed(raw)] * n}
    of_length = np.zeros(size + 2, int)
    places = (np.array([0]), np.array([0]), np.array([0]), of_length)
    parts = list(packing._placed(iter([pa.RecordBatch.from_pydict(columns)]), places))
    assert max(part.nbytes for part in parts) < 5_000_000
    assert [i for part in parts for i in part["sequence_id"].to_pylist()] == list(range(n))
    assert all(part["ids"][-1].as_py() == list(range(size)) for part in parts)


def test_plans_use_every_piece():
    rng = np.random.default_rng(2)
    for counts in (np.zeros(65, int), rng.integers(0, 50, 65), rng.integers(0, 2, 65)):
        counts[0] = 0
        used = np.zeros(65, int)
        for pattern, times in packing.plan_sequences(counts):
            assert sum(pattern) <= 64 and times > 0
            np.add.at(used, pattern, times)
        assert (used == counts).all()


def test_empty_table(no_docs, tokenizers_dir):
    assert packing.pack(no_docs, tokenizers_dir).isEmpty()
    assert token_counts.token_counts(no_docs, tokenizers_dir).isEmpty()
    for coder in (byte_bpe, sentence_pieces):
        assert coder.decode(coder.encode(no_docs, tokenizers_dir), tokenizers_dir).isEmpty()
