"""Extracted texts against articles whose text is known. Pages written here are made up for the test."""

import html
import itertools
import re

import numpy as np
import pytest

from tagstream.llm.main_text import Block, Field, blocks, main_text, page_texts, practice_pages, train


def test_viterbi_finds_the_best_labels():
    draw = np.random.default_rng(1)
    for _ in range(50):
        field = Field({"": 0.3, **{f"in {c}": draw.normal() for c in "abc"}}, draw.normal(size=(2, 2)))
        found = [Block("x", (str(draw.choice(list("abc"))),), 0) for _ in range(6)]
        own = [field.weights[""] + field.weights[f"in {b.above[0]}"] for b in found]
        score = lambda y: sum(s for s, on in zip(own, y, strict=True) if on) + sum(field.moves[int(a), int(b)] for a, b in itertools.pairwise(y))
        assert score(field.labels(found)) == pytest.approx(max(map(score, itertools.product((False, True), repeat=6))))


def test_blocks_of_untidy_pages():
    page = """<!DOCTYPE html><title>no</title><script>var t="</p>";</script><p class='x > y'>One &amp; <b>two<br>three
      &nbsp; four<p>1 < 2 &lt;b&gt;<ul><li>a<li><a href=x>b</a></ul><!-- no <p>no</p> --><style>p{}</style>end <!-- open"""
    assert [b.text for b in blocks(page)] == ["One & two three four", "1 < 2 <b>", "a", "b", "end"]
    assert blocks(None) == blocks("") == blocks("<p> </p>") == []
    assert blocks("<div " * 20_000) is not None and blocks("<p>" * 20_000 + "x")[0].text == "x"


def test_text_after_custom_elements_and_closed_drawings_stays():
    for tag in ("<svg-icon></svg-icon>", "<template-part></template-part>", "<select-box>", "<svg/>", '<svg class="a > b" />', "<svg><path/><text>no</text></svg>", "<SVG\n></SVG>"):
        assert [b.text for b in blocks(f"<p>one</p>{tag}<p>two</p><svg><text>no</text></svg><p>three</p>")] == ["one", "two", "three"], tag


def test_articles_of_the_pages_table(spark, data_dir):
    rows = {r.page_id: r for r in page_texts(spark, f"{data_dir}/sf0.01").collect()}
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").collect()
    assert len(rows) == len(pages)
    for page in pages:
        inside = page.html.split("<article>")[1].split("</article>")[0]
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", "", x)).split()) for x in re.split("</?p>|</?h1>", inside)]
        assert rows[page.page_id].text == "\n".join(filter(None, lines)) and rows[page.page_id].n_chars == len(rows[page.page_id].text)


def test_other_layouts(spark):
    field = train(spark.createDataFrame([], "html string"))
    right = [a == b for found, labels in practice_pages(200, seed=99) for a, b in zip(field.labels(found), labels, strict=True)]
    assert np.mean(right) > 0.95
    text = "The first long line of this story has quite a few words in it.\nThe second one goes on, and it ends here with a full stop."
    page = '<header><p>Site name</p></header><div class="cookie-notice"><p>We use cookies here. Accept them all?</p></div><div class="post">' + "".join(f"<p>{x}</p>" for x in text.split("\n"))
    page += '</div><form><p>Write to us today</p></form><section id="comments"><p>I liked the second line a lot, thank you for writing it.</p></section><footer>Imprint</footer>'
    schema = "page_id long, url string, html string, text int"
    rows = spark.createDataFrame([(1, "u", page, 3), (1, "u", page, 3), (None, None, None, None), (2, "u", "", 3)], schema)
    assert sorted(map(tuple, main_text(rows, field).collect()), key=str) == sorted([(1, "u", text, len(text))] * 2 + [(None, None, "", 0), (2, "u", "", 0)], key=str)
