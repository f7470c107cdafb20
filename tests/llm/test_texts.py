"""Main text of pages, quality scores and conversations. All texts are made up."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from cardpulse.llm import main_text, quality, quotations

PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href=/>Home</a><li>About</ul></nav>
<div class="cookie-notice">We use cookies.</div><div id=main-col><h2>Head &amp; line</h2>
<p>First   paragraph with <b>bold</b> words and enough text to count as running text.<p>Second&nbsp;one.
<div class="comments"><p>Somebody disagrees with all of this at great length and breadth.</p></div></div>
<aside>Other stories</aside><form>Mail <input></form><footer>&copy; Us</footer></body></html>"""


def test_only_the_article_remains():
    assert main_text.main_text(PAGE) == (
        "Head & line\nFirst paragraph with bold words and enough text to count as running text.\nSecond one."
    )


def test_short_and_broken_pages():
    assert main_text.main_text("") == "" == main_text.main_text("<nav>Menu</nav>")
    assert main_text.main_text("<article><h1>A</h1><p>B</p></article><p>long text outside the article") == "A\nB"
    assert main_text.main_text("<article><p>cut off &am") == "cut off &am"
    assert main_text.main_text("<article><p>cut off</p><p cla") == "cut off"
    assert main_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_wrappers_named_like_asides():
    story = "<h1>Head</h1><p>" + "A long enough line of running text. " * 5 + "<p>Short <b>end</b> of it."
    text = "Head\n" + ("A long enough line of running text. " * 5).strip() + "\nShort end of it."
    side = "<div class=sidebar><p>Other stories that few people read</div>"
    for wrapper in ("div class='content-sidebar-wrap'", "div class=has-sidebar", "form id=page", "div id=with-header"):
        end = f"</{wrapper.split()[0]}>"
        for inner in (story, f"<article>{story}</article>", f"<main>{story}</main>"):
            assert main_text.main_text(f"<body><{wrapper}>{inner}{side}{end}") == text
    widget = "<div class='x-widget x-widget-{}'><div class=x-widget-container>{}</div></div>"
    parts = [("title", "<h1>Head</h1>"), *[("text", "<p>" + "Running text of a part. " * 9)] * 3, ("share", "Send it")]
    page = "".join(widget.format(*part) for part in parts)
    assert main_text.main_text(page).split("\n") == ["Head", *[("Running text of a part. " * 9).strip()] * 3]


def test_text_beside_the_longest_part_stays():
    long = "A long enough line of running text. " * 20
    page = (
        "<div><a href=/>Home</a> | <a href=/all>All</a></div><div class=post><h1><a href=#>Head</a></h1>"
        f"<div><p>A short lead.</div><div class=entry><p>{long}</div><section><p>The end.</section></div>"
    )
    assert main_text.main_text(page) == f"Head\nA short lead.\n{long.strip()}\nThe end."


def test_long_comments_stay_out():
    replies = "<p>Somebody disagrees with all of this at great length. " * 20
    page = f"<div class=has-sidebar><p>One short but whole story of a day.</div><div id=comments>{replies}</div>"
    assert main_text.main_text(page) == "One short but whole story of a day."


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "<p>x", None)], "page_id int, html string, text string")
    assert sorted(main_text.extract(pages).collect()) == [(1, ""), (2, "x")]
    assert main_text.extract(pages.limit(0)).isEmpty()


def sample(n):
    rng = random.Random(n)
    words = ["harbour", "of", "the", "lamp", "river", "walks", "and", "seldom", "green", "voices"]
    rows = []
    for i in range(n):
        text = " ".join(rng.choices(words, k=rng.randrange(20, 200)))
        if i % 3 == 0:
            text = text.upper().replace(" ", "!! ") if i % 2 else " ".join([rng.choice(words)] * 80)
        rows.append((i, text, int(i % 3 != 0)))
    return rows


def test_quality_on_held_out_documents(spark, odd_docs):
    frame = spark.createDataFrame(sample(900), "doc_id long, text string, quality int")
    net = quality.train(frame.drop("quality"), frame.drop("text"))
    scored = quality.score(frame, net).filter(quality.held_out(F.col("doc_id"))).collect()
    assert len(scored) > 200
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in scored]) > 0.97
    odd = quality.score(odd_docs, net)
    assert odd.columns == ["doc_id", "text", "kind", "id", "score"]
    assert odd.filter("score between 0 and 1").count() == odd_docs.count()


def plain_answers(net, text):
    """Every filter's strongest answer, chunk by chunk."""
    found = []
    for a in range(0, max(len(text) - 16, 1), 16):
        chunk = np.frombuffer(text[a : a + 32].ljust(32, b"\0"), np.uint8)
        bits = np.unpackbits(chunk)
        again = max(np.mean((chunk[lag:] == chunk[:-lag]) & (chunk[lag:] != 0)) for lag in range(1, 21))
        found.append(bits @ np.concatenate(net.halves) + again * net.repeats + net.bias)
    return np.max(found, axis=0)


def test_filters_cover_whole_texts(monkeypatch):
    rng = np.random.default_rng(3)
    shapes = [(2, 128, quality.FILTERS), quality.FILTERS, quality.FILTERS, quality.FILTERS]
    net = quality.Network(*(rng.normal(size=shape) for shape in shapes), 0.1)
    texts = [b"", b"x", b"word " * 90, *(rng.bytes(n) for n in (15, 16, 17, 32, 33, 48, 64, 80, 81, 1000))]
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts])
    for part in (32, 64, 1 << 19):  # texts longer than a part are read in several
        monkeypatch.setattr(quality, "PART", part)
        best, _ = quality.strongest(net, data, bounds)
        assert np.allclose(best, [plain_answers(net, t) for t in texts], atol=1e-3)


def test_long_texts_take_little_memory():
    net = quality.constant(0.5)
    text = np.frombuffer(b"the same long line of words " * 1_000_000, np.uint8)
    tracemalloc.start()
    quality.scores(net, text, np.array([0, len(text)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000


def test_long_labelled_texts_are_learned_from(spark):
    lines = {1: "calm river and green harbour lamp ", 0: "@@## 9$9$ !!%% "}
    rows = [(i, lines[i % 2] * 8000, i % 2) for i in range(6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    net = quality.train(frame, frame.drop("text"), steps=50)
    assert all((r["score"] >= 0.5) == r["quality"] for r in quality.score(frame, net).collect())


def test_quality_without_labels(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    scores = {r["score"] for r in quality.score(odd_docs, quality.train(odd_docs, none)).collect()}
    assert len(scores) == 1


def test_conversations_follow_their_quotes(spark):
    rows = [
        (1, 0, "Shall we meet at noon?\nBring the slides.", "a"),
        (1, 1, "Ann wrote:\n> Shall we meet at noon?\nYes.", "b"),
        (1, 2, "Bob wrote:\n>> shall we MEET at noon\n> Yes.\n\nGood.", "c"),
        (1, 3, ">Bring the slides\nWhich?", "d"),
        (1, 3, ">Bring the slides\nWhich?", "d"),
        (2, 1, "> Yes.\nElsewhere", "e"),
        (None, 1, "> x", "f"),
        (3, None, None, "g"),
    ]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, text string, root string")
    got = {r["root"]: tuple(r)[2:3] + tuple(r)[4:] for r in quotations.conversations(frame).collect()}
    assert got == {
        "a": ("Shall we meet at noon?\nBring the slides.", None, 0, 0),
        "b": ("Yes.", 0, 0, 1),
        "c": ("Good.", 1, 0, 2),
        "d": ("Which?", 0, 0, 1),
        "e": ("Elsewhere", None, 1, 0),
        "f": ("", None, 1, 0),
        "g": ("", None, None, 0),
    }
    assert quotations.conversations(frame).count() == len(rows)
    assert quotations.conversations(frame.limit(0)).isEmpty()
