"""Main text of pages whose markup is plain, minified or unknown, and the decoding of labels."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from reelrank.llm import extraction
from reelrank.llm.labelled_pages import training_pages

# Made-up article text.
TEXT = "The first part of an article that is made up for this test, with two sentences. This is the second one."
ARTICLE = f"<h1>A and B</h1><p>{TEXT}</p><p>{TEXT}</p>"
WANT = f"A and B\n\n{TEXT}\n\n{TEXT}"


@pytest.fixture(scope="module")
def labeller():
    return extraction.train_labeller(training_pages())


@pytest.mark.parametrize("page", [
    f'<html><head><title>x</title><nav><a href="/">Home</a></nav><article>{ARTICLE}</article><footer>&copy; me</footer>',
    f"<title>x</title>{ARTICLE}",
    f'<head><title>x</title>\n{ARTICLE}',
    f'<body><div><a href="/">Home</a> <a href="/n">News</a></div><div>{ARTICLE}</div><div>&copy; me</div></body>',
    f'<body><nav><a href="/">Home</a></nav><div class="entry">{ARTICLE}</div><footer>me</footer></body>',
    f'<body><nav><a href="/">Home</a></nav><div id="qzx17">{ARTICLE}</div><footer>me</footer></body>',
])
def test_article_of_common_layouts(labeller, page):
    blocks = extraction.read_blocks(page)
    assert "\n\n".join(b.text for b, main in zip(blocks, labeller.label(blocks)) if main) == WANT


def test_text_in_the_head_begins_the_body():
    assert [b.text for b in extraction.read_blocks("<head><title>x</title>\n<style>p{}</style>Shown<p>too")] == ["Shown", "too"]


def test_best_labels_are_those_of_a_full_search():
    rng = np.random.default_rng(1)
    for n in range(8):
        blocks = [extraction.Block("", [str(i)], False) for i in range(n)]
        weights, change = dict(zip(map(str, range(n)), rng.normal(0, 2, n).tolist())), rng.normal(0, 2, (2, 2))

        def score(labels):
            return sum(weights[str(i)] for i, x in enumerate(labels) if x) + sum(change[int(a), int(b)] for a, b in zip(labels, labels[1:]))
        assert tuple(extraction.BlockLabeller(weights, change).label(blocks)) == max(itertools.product((False, True), repeat=n), key=score)


def test_odd_pages(spark, labeller):
    long = f"<article>{ARTICLE * 3000}</article>"
    rows = [(1, "u", long, "clash", 5), (1, "u", long, "clash", 5), (None, None, None, None, None), (2, "v", "<p>", "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = extraction.extract_main_text(pages, labeller).collect()
    assert sorted(((r.page_id, r.n_chars) for r in got), key=str) == sorted([(1, 3000 * (len(WANT) + 2) - 2)] * 2 + [(None, 0), (2, 0)], key=str)
    assert extraction.extract_main_text(pages.limit(0), labeller).isEmpty()
