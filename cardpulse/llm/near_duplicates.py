"""Near-duplicate documents: MinHash banding, exact checks, linked groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import sketches
from cardpulse.llm.components import connected_components
from cardpulse.session import materialize

SKETCH_SIZE = 128
# Chance to overlook a pair that is exactly as similar as asked for.
MISS = 1e-6
# Shingles of a part of a bucket; two parts are in a task's memory at a time.
BLOCK_SHINGLES = 1_000_000


# Ids up to this size are sent to all tasks, so that the texts they are joined
# with stay where they are; larger sets of ids are joined by a shuffle.
SENT_BYTES = 64_000_000


def _sent_if_small(stored: DataFrame, id_column: str) -> DataFrame:
    """``stored`` (ids and flags), marked for broadcast if its measured size allows it."""
    width = F.octet_length(F.col(id_column).cast("string")) + 16
    size = stored.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(stored) if size <= SENT_BYTES else stored


def band_rows(percent: int, size: int = SKETCH_SIZE) -> int:
    """Most coordinates a band can have if pairs of ``percent`` similarity
    must still share a band, but for a chance of ``MISS``."""
    fits = [
        r for r in range(1, size + 1) if (1 - (percent / 100) ** r) ** (size // r) <= MISS
    ]
    return max(fits, default=1)


def _sketches(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """id, n (set size), set_a and set_b (its digests), bands, for every row."""
    rows = band_rows(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in sketches.text_slices(batch.column("text")):
                hashes, counts = sketches.shingle_sets(data, bounds, words_each)
                one, two = sketches.fingerprints(hashes, counts)
                sketch = sketches.fast_similarity_sketch(hashes, counts, SKETCH_SIZE)
                bands = sketches.band_keys(sketch, rows).view(np.int64)
                ends = pa.array(np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id")[a:b],
                        pa.array(counts.astype(np.int64)),
                        pa.array(one.view(np.int64)),
                        pa.array(two.view(np.int64)),
                        pa.ListArray.from_arrays(ends, pa.array(bands.ravel())),
                    ],
                    names=["id", "n", "set_a", "set_b", "bands"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        run, f"id {kind}, n bigint, set_a bigint, set_b bigint, bands array<bigint>"
    )


def _sets(docs: DataFrame, words_each: int) -> DataFrame:
    """id and its whole shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in sketches.text_slices(batch.column("text")):
                hashes, counts = sketches.shingle_sets(data, bounds, words_each)
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                sets = pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:b], sets], names=["id", "shingles"]
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, shingles array<bigint>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_of_a"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_of_b"))
    n_a, n_b = F.size("set_of_a"), F.size("set_of_b")
    shared = F.size(F.array_intersect("set_of_a", "set_of_b"))
    near_size = F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent
    return (
        pairs.join(two, "b")
        .join(one, "a")
        .filter(near_size)
        .filter(shared * 100 >= (n_a + n_b - shared) * percent)
        .select("a", "b")
    )


def _meet(
    groups: np.ndarray, sets: pa.ListArray, percent: int
) -> list[tuple[int, int]]:
    """Similar pairs that join different groups, as row numbers; enough of
    them to connect all groups that any pair connects."""
    ends = np.asarray(sets.offsets) - sets.offsets[0].as_py()
    size = np.diff(ends)
    _, code = np.unique(np.asarray(sets.flatten()), return_inverse=True)
    owner = np.repeat(np.arange(len(size)), size)
    order = np.argsort(code, kind="stable")
    holders = owner[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(code))])
    _, group = np.unique(groups, return_inverse=True)
    largest = np.argmax(np.bincount(group))
    found = []
    for row in np.flatnonzero(group != largest):
        if group[row] == largest:
            continue
        mine = code[ends[row] : ends[row + 1]]
        shared = np.bincount(
            np.concatenate([holders[first[c] : first[c + 1]] for c in mine]), minlength=len(size)
        )
        near = np.flatnonzero(shared * 100 >= (size + size[row] - shared) * percent)
        near = near[group[near] != group[row]]
        _, one_each = np.unique(group[near], return_index=True)
        for other in near[one_each]:
            found.append((row, other))
            low, high = sorted((group[row], group[other]), key=lambda g: g == largest)
            group[group == low] = high
    return found


def _links_between_groups(
    crowded: DataFrame, groups: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Links within buckets whose members are still in different groups.

    Such a bucket is compared in blocks of bounded size: a large one is cut
    into parts, and every two parts meet in one task. Only links that join
    groups leave the task, at most one per group.
    """
    grouped = (
        crowded.filter("id > centre")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    split = (
        grouped.groupBy("bucket")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.ceil(F.sum("n") / F.lit(BLOCK_SHINGLES)).cast("int").alias("parts"),
        )
        .filter("low < high")
        .select("bucket", "parts")
    )
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part"))
    meetings = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(others)
    blocks = (
        grouped.join(split, "bucket")
        .withColumn("part", part)
        .withColumn("other", F.explode(meetings))
        .select(
            "id",
            "component",
            "bucket",
            F.least("part", "other").alias("one"),
            F.greatest("part", "other").alias("two"),
        )
        .join(sets, "id")
    )

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids = block.column("id").combine_chunks()
        shingles = block.column("shingles").combine_chunks()
        _, component = np.unique(block.column("component").to_numpy(), return_inverse=True)
        rows = np.array(_meet(component, shingles, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids.take(pa.array(rows[:, 0])), "b": ids.take(pa.array(rows[:, 1]))})

    kind = sets.schema["id"].dataType.simpleString()
    return blocks.groupBy("bucket", "one", "two").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words_each: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least ``percent`` / 100: id column, n_shingles, component_id, kept.

    Equal sets are folded into one first, so copies cost nothing further. The
    others meet in bands of their sketches. In each bucket all are compared
    with its smallest id, which settles groups of near copies without forming
    all their pairs; buckets whose members are then still in different groups
    are compared in blocks. Every link is confirmed on the whole sets.

    ``component_id`` is the smallest id that links reach, ``kept`` marks the
    document that bears it. A text that is null or has no words is linked
    with nothing. Rows that share an id are one document. A row without an id
    is kept unless a document has the same set. Other columns are ignored.
    """
    return _judged(docs, id_column, text_column, words_each, percent).select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id", "kept"
    )


def _judged(
    docs: DataFrame, id_column: str, text_column: str, words_each: int, percent: int
) -> DataFrame:
    """id, n, set_a, set_b, component_id and kept of every row."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    drawn = materialize(_sketches(rows, words_each, percent), "sketches")
    classes = materialize(
        drawn.filter("n > 0")
        .groupBy("set_a", "set_b", "n")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
        .filter("id is not null"),
        "shingle-classes",
    )
    entries = classes.select("id", "n", F.explode("bands").alias("bucket"))
    centres = (
        entries.groupBy("bucket")
        .agg(F.min("id").alias("centre"), F.max("id").alias("last"))
        .filter("centre < last")
        .drop("last")
    )
    crowded = materialize(entries.join(centres, "bucket"), "buckets")
    spokes = crowded.filter("id > centre").select(F.col("centre").alias("a"), F.col("id").alias("b"))
    wanted = materialize(crowded.select("id").distinct(), "candidates")
    texts = rows.join(_sent_if_small(wanted, "id"), "id").withColumn("digest", F.xxhash64("text"))
    sets = materialize(
        _sets(texts.dropDuplicates(["id", "digest"]).select("id", "text"), words_each), "shingle-sets"
    )
    links = materialize(_similar(spokes.distinct(), sets, percent), "links")
    groups = connected_components(links)

    more = _links_between_groups(crowded, groups, sets, percent)
    groups = connected_components(links.unionByName(more))

    labels = (
        classes.select("set_a", "set_b", "id", "copies")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .filter("copies > 1 or component is not null")
        .select(
            F.col("set_a").alias("of_a"),
            F.col("set_b").alias("of_b"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    component = F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return (
        drawn.select("id", "n", "set_a", "set_b")
        .join(labels, F.expr("set_a = of_a and set_b = of_b"), "left")
        .select(
            "id",
            "n",
            "set_a",
            "set_b",
            component.alias("component_id"),
            F.col("id").eqNullSafe(component).alias("kept"),
        )
    )


def _one_of_each_set(
    unnamed: DataFrame, free: DataFrame, text_column: str, words_each: int, percent: int
) -> DataFrame:
    """One row for each of the sets in ``free``, and all rows without words."""
    text = F.col(text_column)
    texts = unnamed.filter(text.isNotNull()).select(text.alias("id"), text.alias("text")).distinct()
    drawn = materialize(_sketches(texts, words_each, percent).drop("bands"), "unnamed-sketches")
    chosen = drawn.join(free, ["set_a", "set_b", "n"]).groupBy("set_a", "set_b", "n").agg(F.min("id").alias("own"))
    wordless = drawn.filter("n = 0").select(F.col("id").alias("own"))
    whole = unnamed.select(F.struct(*unnamed.columns).alias("row"))
    among = lambda texts: whole.join(texts.select("own"), F.col("row")[text_column] == F.col("own"), "left_semi").select("row.*")
    one = among(chosen).dropDuplicates([text_column])
    return one.unionByName(among(wordless)).unionByName(unnamed.filter(text.isNull()))


def keep_one_each(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words_each: int = 5,
    percent: int = 80,
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest id.

    Rows that repeat a kept id and text are dropped but for one. Documents
    without words all stay. Of rows without an id that have the same set, one
    stays, if no document with an id has that set. Only ids are joined with the
    texts that have one.
    """
    unnamed = F.col("id").isNull()
    judged = materialize(
        _judged(docs, id_column, text_column, words_each, percent).select(
            F.col("id").alias("judged"),
            "kept",
            *[F.when(unnamed, F.col(c)).alias(c) for c in ("n", "set_a", "set_b")],
        ),
        "verdicts",
    )
    marked = materialize(
        judged.filter("judged is not null")
        .groupBy("judged")
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("rows > 1 or not kept"),
        "repeated-documents",
    )
    # As one column, so that no name of the documents meets one of the verdicts.
    named = docs.filter(F.col(id_column).isNotNull()).select(F.struct(*docs.columns).alias("row"))
    rows = named.join(_sent_if_small(marked, "judged"), F.col("row")[id_column] == F.col("judged"), "left")
    once = rows.filter("judged is null").select("row.*")
    repeated = rows.filter("kept").select("row.*")
    found = once.unionByName(repeated.dropDuplicates([id_column, text_column]))
    without = judged.filter("judged is null")
    if without.isEmpty():
        return found
    free = without.filter("kept and n > 0").select("set_a", "set_b", "n").distinct()
    rest = docs.filter(F.col(id_column).isNull())
    return found.unionByName(_one_of_each_set(rest, free, text_column, words_each, percent))
