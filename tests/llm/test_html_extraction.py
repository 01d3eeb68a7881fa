"""Tests for HTML main-content extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tablelearn.llm.html_extraction import (
    ContentExtractor,
    find_max_subarray,
    fit_extractor,
)
from tests.llm.corpus import LONG_TEXT, assert_preserves_input, generate_text, words
from tests.support import assert_rows

MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6)) + "</ul>"
)


def make_sentence(seed, n_words):
    return " ".join(words(generate_text(seed, n_words)))


def make_page(seed, layout):
    """Return an HTML page in the given layout and its expected main text."""
    title = make_sentence(seed, 5)
    first = make_sentence(seed + 1, 60)
    last = make_sentence(seed + 2, 3)
    aside = make_sentence(seed + 3, 30)
    comment = make_sentence(seed + 4, 90)
    body = f"<h1>{title}</h1>\n<p>{first}</p><div class='adSlot'>Buy now</div><p>{last}</p>"
    layouts = {
        "marked": f"<header>Site</header><nav>{MENU}</nav><article>{body}</article><div><p>{comment}</p></div>"
        f"<aside><p>{aside}</p></aside><footer>© Site</footer>",
        "named": f"<div id=top-menu>{MENU}</div><div class='cookie-notice'><p>{aside}</p></div>"
        f"<div class='post has-sidebar'>{body}</div><div id=comments><p>{comment}</p><form>Reply</form></div>",
        "opaque": f"<div class=q>{MENU}<div class=x1><div>{body}</div></div><div class=x2><p>{comment}</p></div></div>",
        "wrapped": f"<form><div class='sidebar-left'><nav>{MENU}</nav><article>{body}</article><aside>{aside}</aside>",
        "headed": f"<header class=site-header>Site</header><div><header class=entry-header>"
        f"{body.replace('</h1>', '</h1></header>')}</div><div>{comment}</div><div class=copyright>© Site</div>",
        "by role": f"<div>{aside}</div><div role=article>{body.replace('h1', 'h2')}</div><div>{comment}</div>",
        "bare": f"<table><tr><td>Welcome back{MENU}<td>{body.replace('h1', 'p')}<tr><td>All rights reserved</table>",
    }
    head = "<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>x = '</p><p>no'</script></head>"
    return f"{head}<body>{layouts[layout]}", f"{title}\n{first}\n{last}"


@pytest.fixture(scope="module")
def extractor(table):
    return fit_extractor(
        table(
            "html string, truth string",
            [make_page(seed, "marked") for seed in range(50)],
        )
    )


@given(st.lists(st.integers(-5, 5)))
@settings(deadline=None, database=None)
def test_max_subarray_matches_brute_force(scores):
    sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -9, 2]) == slice(0, 1)


@pytest.mark.parametrize(
    "layout", ["marked", "named", "opaque", "wrapped", "headed", "by role"]
)
def test_extractor_trained_on_semantic_html_generalizes_to_other_layouts(
    extractor, layout
):
    for html, text in (make_page(seed, layout) for seed in range(100, 110)):
        assert extractor.main_text(html) == text


def test_extractor_learns_content_boundaries_without_semantic_markup(table):
    labelled_df = table(
        "html string, truth string",
        [*(make_page(seed, "bare") for seed in range(50)), ("<p>x", None)],
    )
    html, text = make_page(100, "bare")
    assert fit_extractor(labelled_df, label="truth").main_text(html) == text
    assert ContentExtractor({}).main_text(html) != text


@pytest.mark.parametrize(
    "inner, expected",
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x21; 1 < 2", "a &lt; b é! 1 < 2"),
        (
            "<P>un<b>bro</b>ken \n\t <a title='>'>link</a><!-- <p>no -->.<BR>next",
            "unbroken link.\nnext",
        ),
        (
            "<header><h1>Title</h1></header><ul><li>one<li>two</ul><footer>Tags</footer>",
            "Title\none\ntwo",
        ),
        (
            "<p>one<p class=ad>advert<p hidden>secret<p>two<svg/> three",
            "one\ntwo three",
        ),
        (
            "<p>one</span></div><section class=comments><article><p>reply</article></section>",
            "one",
        ),
        ("<p>one<script>never closed", "one"),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
    ids=[
        "references",
        "inline",
        "blocks",
        "unclosed furniture",
        "stray end tags",
        "cut short",
        "huge reference",
    ],
)
def test_converts_markup_to_plain_text(extractor, inner, expected):
    assert extractor.main_text(f"<article>{inner}</article>") == expected


@pytest.mark.parametrize("damage", ["<a ", "<div>", "</div>", "<!--", "<b x='", "&#"])
def test_parses_long_malformed_markup_in_linear_time(extractor, damage):
    assert (
        extractor.main_text(f"<article><p>text</p></article><nav>{damage * 100_000}")
        == "text"
    )


def test_extractor_handles_edge_case_rows_and_empty_table(table):
    long_page = "<main><p>" + LONG_TEXT.replace("\n", "<p>")
    expected = {
        None: "",
        "": "",
        "plain words": "plain words",
        f"<nav>{MENU}</nav>": "",
        long_page: LONG_TEXT,
    }
    rows = [(None, None, html) for html in [*expected, "plain words"]]
    pages = table("page_id long, url string, html string", rows).withColumns(
        {"text": lit(1), "truth": lit(2)}
    )
    extracted = fit_extractor(pages).extract(pages)
    assert_rows(
        extracted.select("html", "text"), [(html, expected[html]) for *_, html in rows]
    )
    assert_preserves_input(extracted, pages, ["text"])
    assert fit_extractor(pages.limit(0)).extract(pages.limit(0)).isEmpty()
