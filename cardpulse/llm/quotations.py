"""Conversations in reply order, rebuilt from what messages quote.

People answer by quoting. Every quoted line is looked up among the lines that
earlier messages of the conversation wrote themselves, and a message becomes a
reply to the one it quotes most. The quotes then go: each text says only what
its author added. All steps are DataFrame expressions over lines and links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.session import materialize

QUOTE = r"^\s*(?:>\s?)+"
# A line that introduces a quote, such as "Ann wrote:".
INTRODUCTION = r"(?i)(?:wrote|writes|said|schrieb|écrit|escribió)\s*:\s*$"


def _lines(text: Column) -> Column:
    """Lines of a text: quote level, words, whether it introduces a quote."""
    lines = F.split(F.coalesce(text, F.lit("")), r"\r?\n", -1)
    marks = F.transform(
        lines,
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", "")).alias("level"),
            F.regexp_replace(line, QUOTE, "").alias("words"),
        ),
    )
    return F.transform(
        F.arrays_zip(marks.alias("line"), F.slice(marks, 2, F.size(marks)).alias("next")),
        lambda x: F.struct(
            x["line"]["level"].alias("level"),
            x["line"]["words"].alias("words"),
            (x["line"]["words"].rlike(INTRODUCTION) & (x["next"]["level"] > x["line"]["level"])).alias(
                "introduces"
            ),
        ),
    )


def _hashed(lines: Column) -> Column:
    """Each line's level, length and a hash that ignores case and punctuation."""
    plain = lambda line: F.trim(F.regexp_replace(F.lower(line["words"]), r"[^\p{L}\p{N}]+", " "))
    return F.filter(
        F.transform(
            F.filter(lines, lambda line: ~F.coalesce(line["introduces"], F.lit(False))),
            lambda line: F.struct(
                line["level"].alias("level"),
                F.length(plain(line)).alias("length"),
                F.xxhash64(plain(line)).alias("hash"),
            ),
        ),
        lambda line: line["length"] > 0,
    )


def _answers(messages: DataFrame) -> DataFrame:
    """Which earlier message each one quotes: talk, place, parent."""
    lines = materialize(
        messages.filter("talk is not null and place is not null").select(
            "talk", "place", F.inline(_hashed(_lines(F.col("text"))))
        ),
        "lines",
    )
    # Whoever wrote a line first is its source, however many repeat it.
    sources = lines.filter("level = 0").groupBy("talk", "hash").agg(F.min("place").alias("source"))
    # The shallowest quote is of the message answered, deeper ones of its own parents.
    return (
        lines.filter("level > 0")
        .join(sources, ["talk", "hash"])
        .filter("source < place")
        .groupBy("talk", "place", "level", "source")
        .agg(F.sum("length").alias("length"))
        .groupBy("talk", "place")
        .agg(F.max(F.struct(-F.col("level"), "length", "source")).alias("best"))
        .select("talk", "place", F.col("best.source").alias("parent"))
    )


def _depths(answers: DataFrame) -> DataFrame:
    """Root and depth of every reply. Each pass doubles the steps that all
    replies have gone up, so a thread of depth n takes log2(n) passes."""
    now = materialize(
        answers.select("talk", "place", "parent", F.col("parent").alias("root"), F.lit(1).alias("depth")),
        "replies",
    )
    while True:
        above = now.select(
            "talk",
            F.col("place").alias("root"),
            F.col("root").alias("higher"),
            F.col("depth").alias("more"),
        )
        met = now.join(above, ["talk", "root"], "left")
        if met.filter("higher is not null").isEmpty():
            return now
        now = materialize(
            met.select(
                "talk",
                "place",
                "parent",
                F.coalesce("higher", "root").alias("root"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            ),
            "replies",
        )


def conversations(
    messages: DataFrame,
    talk_column: str = "conv_id",
    place_column: str = "turn",
    text_column: str = "text",
) -> DataFrame:
    """``messages`` without quotes and with their place among the replies.

    Adds ``reply_to`` (place of the message answered, null if none), ``thread``
    (place of the message that began it) and ``depth`` (0 for that one);
    sorted by thread, depth and place, every message follows what it answers.
    Columns of these names are replaced, all others stay.

    Rows with equal conversation and place are one message. Without either,
    a row quotes nothing and is its own thread. A null text becomes empty.
    """
    names = [c for c in messages.columns if c not in ("reply_to", "thread", "depth")]
    rows = messages.select(
        F.struct(*names).alias("row"),
        F.col(talk_column).alias("talk"),
        F.col(place_column).alias("place"),
        F.col(text_column).alias("text"),
    )
    own = F.filter(
        _lines(F.col("text")),
        lambda line: (line["level"] == 0) & ~F.coalesce(line["introduces"], F.lit(False)),
    )
    said = F.trim(F.array_join(F.transform(own, lambda line: line["words"]), "\n"))
    said = F.regexp_replace(said, r"\A\s+|\s+\z", "")
    return (
        rows.join(_depths(_answers(rows)), ["talk", "place"], "left")
        .withColumn("said", said)
        .select(
            *[F.col("said" if c == text_column else f"row.`{c}`").alias(c) for c in names],
            F.col("parent").alias("reply_to"),
            F.coalesce("root", "place").alias("thread"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
        )
    )
