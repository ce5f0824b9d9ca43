"""Tests for main-text extraction from synthetic semantic, non-semantic and malformed HTML."""

from __future__ import annotations

import html
import re
from random import Random

import pytest

from cagewatch.llm.extraction import extract_content_blocks, extract_main_text
from cagewatch.llm.queries import page_texts
from cagewatch.sources.tables import inline_table
from tests.llm.corpus import lines, read_sample_rows, with_clashing_columns

STORY = [" ".join(lines(Random(seed), 5)) for seed in range(4)]
PARAGRAPHS = "".join(f"<p>{paragraph}</p>" for paragraph in STORY)
MENU = "<ul>" + "<li><a href='/'>Another section of the site</a>" * 40 + "</ul>"


def test_ratios_identify_article_without_semantic_markup():
    page = (
        f"<div class=a>{MENU}</div><div class=b>Open daily, from nine to five.</div>"
        f"<div class=c><h1>Title</h1><div class=d>{PARAGRAPHS}<p>Short.</p></div></div>"
        "<div class=e><h3>More</h3><p>Buy two, get one free!</p><p>Sign up today.</p></div>"
    )
    assert extract_content_blocks(page) == ["Title", *STORY, "Short."]
    assert "Sign up today." in extract_content_blocks(page, threshold=0)


def test_treats_layout_cells_as_regions_and_data_tables_as_content():
    page = (
        f"<table><tr><td class=a>Open daily.<td class=b>{PARAGRAPHS}"
        "<table><tr><td>1<td>2</table><td class=c>Buy now!</table>"
    )
    assert extract_content_blocks(page) == [*STORY, "1", "2"]


def test_smoothing_keeps_short_article_blocks():
    page = (
        "<article><header><h1><a href='/'>Title</a></h1><span>12 shares</span></header>"
        f"{PARAGRAPHS}<h2>Part</h2><ol><li>one<li>two</ol><blockquote><p>Quoted</blockquote>"
        "<div><div><pre>x  =\n1</pre></div></div><table><tr><td>a<td>b<tr><td>c</table></article>"
    )
    short_blocks = ["Part", "one", "two", "Quoted", "x = 1", "a", "b", "c"]
    assert extract_content_blocks(page) == ["Title", *STORY, *short_blocks]


@pytest.mark.parametrize(
    "wrapper",
    [
        *"nav aside footer header form script style noscript template".split(),
        "section id=comments",
        "div class='box cookie-notice'",
        "div class=topAd",
        "div role=complementary",
        "div hidden",
        "div style='display: none'",
    ],
)
def test_removes_marked_boilerplate_regardless_of_length(wrapper):
    boilerplate = (
        f"<{wrapper}><p>{'Not this, please. ' * 500}</p></{wrapper.split()[0]}>"
    )
    page = f"{boilerplate}<article>{PARAGRAPHS}{boilerplate}</article>{boilerplate}"
    assert extract_content_blocks(page) == STORY


def test_page_level_wrappers_are_not_boilerplate():
    page = f"<body class=sidebar><form><main><div class=has-sidebar>{PARAGRAPHS}</div></main>"
    assert extract_content_blocks(page) == STORY


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>A&amp;B&#33; &lt;i&gt;&#x1F3B0;\n\t caf&eacute; </p>",
            ["A&B! <i>🎰 café"],
        ),
        (
            "<p>un<b>cut</b><br>line <a href=x>link</a>.<p>next",
            ["uncut line link.", "next"],
        ),
        ("<b>one<p>two</b> three</p>", ["one", "two three"]),
        ("<title>T</title><p>a<!-- </p> --><script>'</p>'</script>b</div></p>", ["ab"]),
        ("\ufeffno markup &amp", ["no markup &"]),
        ("<p>cut off<a hre", ["cut off"]),
        ("<p>text<![odd[ x ]]><!-- never closed", ["text"]),
        ("<p>&#" + "9" * 5_000 + ";&#000000000065;", ["\ufffdA"]),
        ("<div class=x>tie.</div><div class=y>tie.</div>", ["tie.", "tie."]),
        (MENU, []),
        ("<div>" * 20_000 + "deep.", ["deep."]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_html_like_a_browser(page, blocks):
    assert extract_content_blocks(page) == blocks


def test_extracts_text_for_all_edge_case_rows(spark):
    expected = [(None, ""), ("", ""), ("<p>a", "a"), ("<p>a", "a")]
    expected.append((PARAGRAPHS * 2_000, "\n\n".join(STORY * 2_000)))
    records = [{"html": page, "text": 7} for page, _ in expected]
    pages_df = with_clashing_columns(
        inline_table(spark, records, "html string, text int")
    )
    assert extract_main_text(pages_df).select("html", "text").collect() == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for row in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert sorted(page_texts(spark, sample_dir).collect()) == expected
