"""Text quality by a small convolutional network over raw bytes, in numpy.

Filters slide over each whole document in chunks of 32 bytes that overlap by
half. A filter's strongest answer anywhere in the document is kept, and a
logistic layer turns these answers into the probability of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.sketches import text_slices

STEP = 16
FILTERS = 32
LAGS = 20
# Documents per label in the fitting sample; their whole texts are learned from.
SAMPLE_PER_LABEL = 1500
STEPS = 720
# Bytes of text whose chunks are in memory at a time.
PART = 1 << 16


@dataclass
class Network:
    """Weights: each filter's for a chunk's bits and for repetition in it,
    biases, and the logistic layer."""

    halves: np.ndarray  # (2, 8 * STEP, FILTERS)
    repeats: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    base: float


def _parts(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into parts of up to ``PART`` bytes: document, start and end of
    each. A part shares a block with the next, so every chunk is in one part."""
    size = np.diff(bounds)
    count = np.maximum(1, -(-(size - STEP) // PART))
    doc = np.repeat(np.arange(len(size)), count)
    start = bounds[doc] + PART * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))
    return doc, start, np.minimum(start + PART + STEP, bounds[doc + 1])


def _repeated(chunks: np.ndarray) -> np.ndarray:
    """The largest share of a chunk's bytes that return at one distance of up
    to ``LAGS`` bytes, which finds words said over and over. ``chunks`` has a
    column per chunk, and nothing outside a chunk counts."""
    most = np.zeros(chunks.shape[1], np.float32)
    solid = chunks != 0
    for lag in range(1, LAGS + 1):
        same = (chunks[lag:] == chunks[:-lag]) & solid[lag:]
        np.maximum(most, same.sum(axis=0, dtype=np.uint8) * np.float32(1 / len(same)), out=most)
    return most


def _answers(net: Network, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's answer to the chunk that begins at each block of some
    parts, and the first block of each part. Bytes past an end count as zero."""
    count = np.maximum(2, -(-(end - start) // STEP))
    first = np.cumsum(count) - count
    padded = np.zeros((int(count.sum()), STEP), np.uint8)
    flat = padded.reshape(-1)
    for at, a, b in zip((first * STEP).tolist(), start.tolist(), end.tolist()):
        flat[at : at + b - a] = data[a:b]
    bits = np.unpackbits(padded, axis=1).astype(np.float32)
    answers = bits @ net.halves[0] + net.bias
    answers[:-1] += (bits @ net.halves[1])[1:]
    turned = np.ascontiguousarray(padded.T)
    answers[:-1] += _repeated(np.concatenate([turned[:, :-1], turned[:, 1:]]))[:, None] * net.repeats
    # The last block of a part has no other to form a chunk with.
    answers[np.append(first[1:], len(bits)) - 1] = -np.inf
    return answers, first


def strongest(net: Network, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest answer in each text, and the byte where its chunk begins."""
    best = np.full((len(bounds) - 1, FILTERS), -np.inf, np.float32)
    where = np.zeros(best.shape, np.int64)
    doc, start, end = _parts(bounds)
    group = np.cumsum(end - start + 2 * STEP) // PART
    for rows in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(group)) + 1):
        answers, first = _answers(net, data, start[rows], end[rows])
        stops = [*first[1:].tolist(), len(answers)]
        for row, a, b in zip(rows.tolist(), first.tolist(), stops):
            top = answers[a:b].argmax(axis=0)
            value = answers[a + top, np.arange(FILTERS)]
            better = value > best[doc[row]]
            best[doc[row], better] = value[better]
            where[doc[row], better] = start[row] + STEP * top[better]
    return best, where


def _probability(net: Network, pooled: np.ndarray) -> np.ndarray:
    logit = np.maximum(pooled, 0).astype(float) @ net.out + net.base
    return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))


def scores(net: Network, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probability of good quality of each text."""
    return _probability(net, strongest(net, data, bounds)[0])


def _chunks(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The chunks that begin at some bytes of each text, which ends at ``end``."""
    place = begin[..., None] + np.arange(2 * STEP)
    inside = place < end[:, None, None]
    return np.where(inside, data[np.where(inside, place, 0)], 0).astype(np.uint8)


def fit(
    data: np.ndarray, bounds: np.ndarray, good: np.ndarray, steps: int = STEPS, batch: int = 50, rate: float = 0.01
) -> Network:
    """Train on labelled texts (``good`` is 0 or 1) by Adam steps on the log
    loss. Only the chunk that gave a filter's strongest answer learns."""
    draw = np.random.default_rng(1)
    net = Network(
        draw.normal(0, 0.05, (2, 8 * STEP, FILTERS)).astype(np.float32),
        draw.normal(0, 1, FILTERS).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        draw.normal(0, 0.3, FILTERS),
        0.0,
    )
    names = ["halves", "repeats", "bias", "out", "base"]
    mean = {n: np.zeros_like(getattr(net, n)) for n in names}
    spread = {n: np.zeros_like(getattr(net, n)) for n in names}
    step = 0
    while step < steps:
        order = draw.permutation(len(good))
        for a in range(0, len(good), batch):
            chosen = order[a : a + batch]
            part = np.concatenate([data[bounds[d] : bounds[d + 1]] for d in chosen] + [np.zeros(1, np.uint8)])
            ends = np.cumsum(np.append(0, bounds[chosen + 1] - bounds[chosen]))
            pooled, begin = strongest(net, part, ends)
            error = (_probability(net, pooled) - good[chosen]) / len(chosen)
            back = (error[:, None] * net.out * (pooled > 0)).astype(np.float32)
            chunks = _chunks(part, begin, ends[1:])
            bits = np.unpackbits(chunks.reshape(*begin.shape, 2, STEP), axis=-1).astype(np.float32)
            repeated = _repeated(chunks.reshape(-1, 2 * STEP).T).reshape(begin.shape)
            slope = {
                "halves": np.einsum("df,dfkb->kbf", back, bits),
                "repeats": (back * repeated).sum(axis=0),
                "bias": back.sum(axis=0),
                "out": error @ np.maximum(pooled, 0),
                "base": error.sum(),
            }
            step += 1
            for n in names:
                mean[n] = 0.9 * mean[n] + 0.1 * slope[n]
                spread[n] = 0.99 * spread[n] + 0.01 * slope[n] ** 2
                move = mean[n] / (1 - 0.9**step) / (np.sqrt(spread[n] / (1 - 0.99**step)) + 1e-8)
                pace = rate * max(0, 1 - step / steps)
                setattr(net, n, getattr(net, n) - (pace * move).astype(np.asarray(slope[n]).dtype))
    return net


def constant(probability: float) -> Network:
    """A network that gives every text the same score."""
    odds = np.log(max(probability, 1e-9) / max(1 - probability, 1e-9))
    none = np.zeros(FILTERS, np.float32)
    return Network(np.zeros((2, 8 * STEP, FILTERS), np.float32), none, none, none.astype(float), odds)


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from learning: a third of all ids."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 3 == 1, F.lit(False))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    per_label: int = SAMPLE_PER_LABEL,
    steps: int = STEPS,
) -> Network:
    """Fit the network on at most ``per_label`` documents of each label.

    The sample is drawn by a hash of the id among labelled documents that are
    not held out, whatever the size of the corpus, and learned from as whole
    texts, 50 in each of ``steps``; null texts teach nothing. Labels other than 0 and 1
    are ignored; if one of the two is missing, all texts score alike.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("good")).filter(
        F.col("good").isin(0, 1) & F.col("id").isNotNull() & ~held_out(F.col("id"))
    )
    order = [F.xxhash64("id"), "id"]
    chosen = known.filter("good = 0").orderBy(*order).limit(per_label).unionByName(
        known.filter("good = 1").orderBy(*order).limit(per_label)
    )
    rows = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .filter(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "id")  # at most twice per_label ids
        .orderBy("id", "good", F.xxhash64("text"))
        .limit(2 * per_label)
        .toArrow()
    )
    good = rows.column("good").to_numpy().astype(float)
    if not 0 < good.sum() < len(good):
        return constant(good.mean() if len(good) else 0.5)
    texts = [r.as_py().encode() for r in rows.column("text")]
    bounds = np.cumsum([0] + [len(t) for t in texts])
    return fit(np.frombuffer(b"".join(texts), np.uint8), bounds, good, steps)


def score(
    docs: DataFrame, net: Network, text_column: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with the column ``score``: the probability that a whole text is
    good. Null and empty texts get the score of an empty text. All columns
    stay, or those in ``keep``; one already named ``score`` is replaced."""
    names = [n for n in (docs.columns if keep is None else keep) if n != "score"]
    schema = docs.select(*names).schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in text_slices(batch.column(text_column)):
                columns = [batch.column(n)[a:b] for n in names]
                columns.append(pa.array(scores(net, data, bounds)))
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "score"])

    needed = names if text_column in names else [*names, text_column]
    return docs.select(*needed).mapInArrow(run, schema)
