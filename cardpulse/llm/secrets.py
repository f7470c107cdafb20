"""Secret scan: single credentials, and weak parts confirmed by each other.

Strong credentials are reported wherever they occur. Weak parts (a login name,
a short password, a service address) are everywhere in clean text, so they are
reported only when the parts that complete them stand close by: every part
becomes a row, and an interval join links the rows of one text.

Everything runs as DataFrame expressions. Only the rows of texts that hold a
part are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.session import materialize

ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_ID = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
IDENTIFIER = (
    r"""(?i)(?<![a-z0-9_])(?:user(?:name)?|login|account|client_?id|access_key_id)"""
    r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{3,}"""
)
ENDPOINT = (
    r"""(?i)(?<![a-z0-9_])(?:(?:https?|s3|ftp|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb)://"""
    r"""[A-Za-z0-9._:@/-]{4,}|(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._:/-]{4,})"""
)

# Kinds in the order that breaks ties between spans with the same start.
KINDS = ["assign", "access", "hex", "identifier", "short", "endpoint"]
STRONG = KINDS[:3]
MIN_SECRET = 12
MIN_SHORT = 6
SCOPE = 200


def _hits(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    """Matches of ``pattern`` in order: the gap before each, its length and
    the length of ``group``. Java's split keeps every piece between matches,
    so the running sum of gaps and lengths gives each position."""
    none = F.array().cast("array<struct<kind:string,i:int,gap:int,len:int,part:int>>")
    found = F.transform(
        F.arrays_zip(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
            F.split(text, pattern, -1).alias("gap"),
        ),
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("i"),
            F.length(x["gap"]).alias("gap"),
            F.length(x["whole"]).alias("len"),
            F.length(x["part"]).alias("part"),
        ),
    )
    return F.when(text.rlike(pattern), F.filter(found, lambda x: x["len"].isNotNull())).otherwise(
        none
    )


def has_parts(text: Column) -> Column:
    """Whether a text can hold a secret at all; a cheap test before the scan."""
    return F.coalesce(
        text.rlike(ASSIGNMENT) | text.rlike(ACCESS_ID) | text.rlike(HEX_RUN), F.lit(False)
    )


def text_key(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """Columns that identify a text: rows with both equal have equal findings."""
    return [
        F.col(id_column).alias("key_id"),
        F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("key_text"),
    ]


def credential_parts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every strong or weak credential part: key_id, key_text, kind, start, stop.

    Positions count code points, ``stop`` is exclusive. A match whose secret is
    shorter than the kind asks for still uses up its text, as a scanner that
    tests the length afterwards would have it.
    """
    text = F.col("text")
    rows = docs.select(*text_key(id_column, text_column), F.col(text_column).alias("text"))
    secrets = rows.filter(has_parts(text)).select(
        "key_id",
        "key_text",
        F.concat(
            _hits(text, "assign", ASSIGNMENT, 2),
            _hits(text, "access", ACCESS_ID),
            _hits(text, "hex", HEX_RUN),
            _hits(text, "identifier", IDENTIFIER),
            _hits(text, "endpoint", ENDPOINT),
        ).alias("hits"),
    )
    # One row per distinct text, so repeated rows don't double the sums.
    once = secrets.groupBy("key_id", "key_text").agg(F.first("hits").alias("hits"))
    before = (
        Window.partitionBy("key_id", "key_text", "kind")
        .orderBy("i")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        once.select("key_id", "key_text", F.inline("hits"))
        .withColumn("stop", F.sum(F.col("gap") + F.col("len")).over(before))
        .withColumn("start", F.col("stop") - F.col("len"))
        .withColumn(
            "kind",
            F.when(F.col("kind") != "assign", F.col("kind"))
            .when(F.col("part") >= MIN_SECRET, F.lit("assign"))
            .when(F.col("part") >= MIN_SHORT, F.lit("short")),
        )
        .filter(F.col("kind").isNotNull())
        .select("key_id", "key_text", "kind", "start", "stop")
    )


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak parts completed by others that start within ``scope`` code points.

    An identifier needs a secret, a short secret needs an identifier, and an
    endpoint needs both. The interval join meets parts of one text in bins as
    wide as the scope, so a long text with many parts is spread over its bins.
    """
    width = F.lit(scope)
    key = ["key_id", "key_text", "bin"]
    bins = F.floor(F.col("start") / width)
    weak = parts.filter(~F.col("kind").isin(STRONG)).withColumn("bin", bins).alias("w")
    near = (
        parts.withColumn("bin", F.explode(F.array(bins - 1, bins, bins + 1)))
        .withColumnsRenamed({"kind": "other", "start": "at"})
        .drop("stop")
        .alias("n")
    )
    together = [F.col(f"w.{k}").eqNullSafe(F.col(f"n.{k}")) for k in key]
    close = F.abs(F.col("w.start") - F.col("n.at")) <= width
    named = F.max(F.col("other").isin("identifier", "access"))
    secret = F.max(F.col("other").isin("assign", "short", "hex"))
    return (
        weak.join(near, [*together, close])
        .groupBy("w.key_id", "w.key_text", "w.kind", "w.start", "w.stop")
        .agg(named.alias("named"), secret.alias("secret"))
        .filter(
            F.when(F.col("kind") == "identifier", F.col("secret"))
            .when(F.col("kind") == "short", F.col("named"))
            .otherwise(F.col("named") & F.col("secret"))
        )
        .select("key_id", "key_text", "kind", "start", "stop")
    )


def find_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", scope: int = SCOPE
) -> DataFrame:
    """All secret spans of a corpus: key_id, key_text, kind, start, stop.

    A null or empty text has none. Rows with equal id and text are one text;
    a null id is a value like any other. Other columns are ignored, whatever
    their names.
    """
    parts = materialize(credential_parts(docs, id_column, text_column), "secret-parts")
    return parts.filter(F.col("kind").isin(STRONG)).unionByName(link_parts(parts, scope))


def _joined(spans: Column) -> Column:
    order = F.array(*[F.lit(k) for k in KINDS])
    ranked = F.array_sort(
        F.transform(
            spans,
            lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["stop"], s["kind"]),
        )
    )
    text = F.transform(
        ranked, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))
    )
    return F.array_join(text, ",")


def secret_report(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", scope: int = SCOPE
) -> DataFrame:
    """One row per document: counts of strong secrets and all spans.

    ``base_sha256`` digests the strong spans alone, ``spans`` lists the linked
    weak parts too, both as ``kind:start:end`` in order of position.
    """
    span = F.struct("kind", "start", "stop")
    count = lambda kind: F.count_if(F.col("kind") == kind)
    found = (
        find_secrets(docs, id_column, text_column, scope)
        .groupBy("key_id", "key_text")
        .agg(
            *[count(k).alias(f"n_{k}") for k in STRONG],
            F.collect_list(span).alias("found"),
        )
        .select(
            F.col("key_id").alias("found_id"),
            F.col("key_text").alias("found_text"),
            *[f"n_{k}" for k in STRONG],
            _joined(F.filter("found", lambda s: s["kind"].isin(STRONG))).alias("strong"),
            _joined(F.col("found")).alias("spans"),
        )
    )
    same = F.col("key_id").eqNullSafe(F.col("found_id")) & (F.col("key_text") == F.col("found_text"))
    return (
        docs.select(*text_key(id_column, text_column))
        .join(found, same, "left")
        .select(
            F.col("key_id").alias(id_column),
            *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in STRONG],
            F.sha2(F.coalesce("strong", F.lit("")), 256).alias("base_sha256"),
            F.coalesce("spans", F.lit("")).alias("spans"),
        )
    )


def mask_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    mask: str = "[secret]",
    scope: int = SCOPE,
) -> DataFrame:
    """``docs`` with every secret span replaced by ``mask``; all rows stay.

    Texts that hold no part pass through untouched and unshuffled. Spans that
    overlap or touch are masked once.
    """
    spans = find_secrets(docs, id_column, text_column, scope).groupBy("key_id", "key_text").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )
    text = F.col(f"row.{text_column}")
    whole = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    between = lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))
    masked = F.aggregate(
        F.col("found.spans"),
        whole,
        lambda done, s: F.struct(
            F.when(
                s["start"] >= done["at"],
                F.concat(done["text"], between(done["at"], s["start"]), F.lit(mask)),
            )
            .otherwise(done["text"])
            .alias("text"),
            F.greatest(done["at"], s["stop"]).alias("at"),
        ),
        lambda done: F.concat(done["text"], between(done["at"], F.length(text))),
    )
    suspect = docs.filter(has_parts(F.col(text_column))).select(
        F.struct("*").alias("row"), *text_key(id_column, text_column)
    )
    same = F.col("d.key_id").eqNullSafe(F.col("found.key_id")) & (
        F.col("d.key_text") == F.col("found.key_text")
    )
    cleaned = (
        suspect.alias("d")
        .join(spans.alias("found"), same, "left")
        .select(
            *[
                (F.coalesce(masked, text) if c == text_column else F.col(f"row.`{c}`")).alias(c)
                for c in docs.columns
            ]
        )
    )
    return docs.filter(~has_parts(F.col(text_column))).unionByName(cleaned)
