"""Very long and odd texts take time in proportion to their length, and lose nothing."""

import time

import numpy as np
import pyarrow as pa
import pytest

from clicklens.llm.bytes import LOWER, text_blocks
from clicklens.llm.site_text import main_text, page_blocks
from clicklens.llm.toxicity import _SIZE, CharacterModel, _suspects


@pytest.mark.parametrize("text", ["0 1 " * 250_000, "a 0 1 " * 160_000, "ab" * 500_000 + "1d", "1d10t " * 160_000, "a" * 1_000_000])
def test_disguises_in_a_megabyte(text):
    model, start = CharacterModel(np.ones(_SIZE**3)), time.process_time()
    for _, _, data, offsets in text_blocks(pa.array([text])):
        for pieces in _suspects(LOWER[data], offsets).values():
            model.restored(pieces)
    assert time.process_time() - start < 30


@pytest.mark.parametrize("html", ["if a <b " * 130_000, '<a b="' * 160_000, "<p title=it's>" * 70_000, "<!" * 500_000, "<div>a</x>" * 100_000])
def test_broken_tags_in_a_megabyte(html):
    start = time.process_time()
    list(page_blocks(html))
    assert time.process_time() - start < 30


def test_names_of_the_storys_own_parts_hide_nothing():
    # Made-up page parts.
    text = lambda name: [t for _, _, t in page_blocks(f'<article><p>one</p><div class="{name}">two</div></article>')]
    for name in ("share-price", "search-history", "side-effects"):
        assert text(name) == ["one", "two"]
    for name in ("nav-link", "share", "ad-slot", "comment-list", "related-posts", "newsletter-signup", "cookie-notice", "story share-buttons"):
        assert text(name) == ["one"]
    assert [t for _, _, t in page_blocks("<p title=it's>one</p><p>two, isn't it</p>")] == ["one", "two, isn't it"]


def test_a_teaser_is_not_taken_for_the_story(spark):
    # Made-up page: the story stands in a div, and a short article advertises another one.
    html = f"<div><p>{'The whole story. ' * 20}</p></div><article><p>Read this next</p></article>"
    found = main_text(spark.createDataFrame([(1, "http://a/", html)], "page_id long, url string, html string")).first()
    assert found.text == ("The whole story. " * 20).strip()
