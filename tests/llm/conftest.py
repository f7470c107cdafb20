"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, long, repeated and mixed-script texts, in a table with
    further columns named like those that operators use inside."""
    texts = [
        None,
        "",
        " \n\t ",
        "one",
        "Two words",
        "the quick brown fox jumps over the lazy dog, again and again and again",
        "the quick brown fox jumps over the lazy dog, again and again and again",
        "z" * 30_000,
        "word " * 6_000,
        "naïve café — 世界 🙂 Σίσυφος <|endoftext|> it's  two   gaps\r\n\tend ",
    ]
    rows = [(i, t, "x", i, 0.5) for i, t in enumerate(texts)]
    rows += [rows[5], rows[0], (None, "no id", "y", 1, 0.1)]
    return spark.createDataFrame(rows, "doc_id long, text string, kind string, id long, score double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
