"""Tests for main-text extraction on synthetic HTML pages with various layouts."""

import html
import re

import pytest

from barlake.llm import queries
from barlake.llm.html_extraction import extract_main_text
from tests.support import collect_rows

FIRST_PARAGRAPH = "The river rose overnight, flooding the lower road, two barns, and the old mill by the weir."
SECOND_PARAGRAPH = "By noon, the water had gone down, and the miller, who had slept through it, swept the yard."
NAV_LINKS_HTML = (
    "<ul>"
    + "<li><a href='/'>Home, news, sport, weather, and much else</a></li>" * 9
    + "</ul>"
)

PAGES = {
    "semantic markup": (
        f"<head><title>Site</title><style>p{{}}</style><script>var p='</p><p>x'</script></head>"
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><div class='cookie-notice'>{SECOND_PARAGRAPH}</div>"
        f"<article><header><h1>Flood</h1></header><section><p>{FIRST_PARAGRAPH}</p></section>"
        f"<div class=ad>Buy</div><form><p>Sign up</p></form><p hidden>No</p><aside>{SECOND_PARAGRAPH}</aside>"
        f"<section><p>Ok.</p></section></article><section id=comments>"
        f"{f'<article><p>{SECOND_PARAGRAPH}</p></article>' * 9}</section><footer>{SECOND_PARAGRAPH}</footer>",
        f"Flood\n\n{FIRST_PARAGRAPH}\n\nOk.",
    ),
    "no names at all": (
        f"<div>{NAV_LINKS_HTML}</div><div><div><h2>Flood</h2><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div></div>"
        "<div>All rights reserved.</div>",
        f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}",
    ),
    "siblings continue the text": (
        f"<h1>Flood</h1><div>{f'<p>{FIRST_PARAGRAPH}</p>' * 9}</div><div>{NAV_LINKS_HTML}</div>"
        f"<div>{f'<p>{SECOND_PARAGRAPH}</p>' * 2}</div><p>The end.</p><p><a href=x>Next story</a></p>",
        "\n\n".join(
            [
                "Flood",
                *[FIRST_PARAGRAPH] * 9,
                SECOND_PARAGRAPH,
                SECOND_PARAGRAPH,
                "The end.",
            ]
        ),
    ),
    "a wrapper named like furniture": (
        f"<form><div class='has-sidebar'><main><p>{FIRST_PARAGRAPH}</p></main><div id=leftSidebar>{SECOND_PARAGRAPH}</div>",
        FIRST_PARAGRAPH,
    ),
    "classes that describe the article": (
        "<div class='page with-sidebar'><article class='post tag-social category-ads has-comments'>"
        f"<h2>Flood</h2><p>{FIRST_PARAGRAPH}</p></article><div class='no-print sidebar'>{SECOND_PARAGRAPH}</div></div>",
        f"Flood\n\n{FIRST_PARAGRAPH}",
    ),
    "names run together": (
        f"<div id=topnav>{SECOND_PARAGRAPH}</div><div class=cookiebar>{SECOND_PARAGRAPH}</div>"
        f"<div class=commentary><p>{FIRST_PARAGRAPH}</p><div class=adbox>{SECOND_PARAGRAPH}</div></div>"
        f"<ol class=commentlist>{f'<li>{SECOND_PARAGRAPH}' * 9}</ol><div id=sitefooter>{SECOND_PARAGRAPH}</div>",
        FIRST_PARAGRAPH,
    ),
    "a paragraph left open in furniture": (
        "<noscript><p>Turn scripts on</noscript>"
        f"<article><p>{FIRST_PARAGRAPH}</p><video><p>No player</video><p>{SECOND_PARAGRAPH}</p></article>",
        f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}",
    ),
    "furniture with blocks inside a sentence": (
        "<article><div>The river <button><div>Share</div></button>rose.</div></article>",
        "The river rose.",
    ),
    "a link left open in the menu": (
        f"<nav><a href=x><div>Home</a></div></nav><div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>",
        f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}",
    ),
    "an anchor is no link": (
        f"<a name=top><div><p>{FIRST_PARAGRAPH}</p></div>",
        FIRST_PARAGRAPH,
    ),
    "references, white space and inline markup": (
        "<article><p> a &amp;amp; &lt;b&gt;\n\t<b>c</b>d<br>e&#33; <a href=x>f</a> </p><!-- g -->",
        "a &amp; <b> cd e! f",
    ),
    "tags left open": (
        "<article><p><b>one<br><p>two</b></p><ul><li>three<li>four</ul>five</i></article>six",
        "one\n\ntwo\n\nthree\n\nfour\n\nfive",
    ),
    "only furniture": (
        f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>{FIRST_PARAGRAPH}</div><footer>x</footer>",
        "",
    ),
    "no markup": ("just  words", "just words"),
    "null": (None, ""),
    "empty": ("", ""),
    "malformed": (f"<![odd]><p>a&#{'9' * 5000};</p></div></p>", "a�"),
    "very deep": ("<div>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "very long": (
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}",
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, markup, "old") for name, (markup, _) in PAGES.items()] * 2
    pages = spark.createDataFrame(rows, "name string, html string, text string")
    assert extract_main_text(pages.limit(0)).count() == 0
    return collect_rows(extract_main_text(pages), "name", "text")


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(extracted, name):
    assert [text for page_name, text in extracted if page_name == name] == [
        PAGES[name][1]
    ] * 2


def test_query_extracts_articles_from_sample_pages(spark, data_dir):
    dataset_dir, expected = data_dir / "sf0.1", []
    for page_id, url, markup in collect_rows(
        queries.table(spark, dataset_dir, "pages")
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        text = "\n\n".join(" ".join(words) for words in block_words if words)
        expected.append((page_id, url, text, len(text)))
    assert collect_rows(queries.main_text(spark, dataset_dir)) == expected
