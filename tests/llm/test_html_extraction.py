import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.llm import queries
from claimsift.llm.html_extraction import (
    extract_article_text,
    gaussian_smooth,
    two_means_threshold,
)
from tests.helpers import assert_same_rows, records, read_records
from tests.llm.corpora import make_prose

BLOCKS = [
    "A title",
    make_prose(60, 1),
    "Short.",
    "A subtitle",
    make_prose(45, 2),
    "The end.",
]
TITLE = "<h1>{}</h1>".format(BLOCKS[0])
BODY = "<p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(*BLOCKS[1:])
NAV_MENU_HTML = "<ul>" + "<li><a href='/x'>Some section</a></li>" * 6 + "</ul>"
SHORT_TEXT = make_prose(14, 3)
COMMENTS_HTML = (
    f"<div><div><a href='/u'>reader</a> wrote</div><p>{make_prose(70, 4)}</p></div>" * 4
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NAV_MENU_HTML}</header><main><article><header>{TITLE}</header>
        {BODY}<footer>{SHORT_TEXT}</footer></article><section id=comments>{COMMENTS_HTML}</section></main>
        <aside><p>{make_prose(200, 5)}</aside><footer>{SHORT_TEXT}</footer>""",
    "named": f"""<div class=topNav>{NAV_MENU_HTML}</div><div class=cookie-notice><p>{SHORT_TEXT}</div>
        <div class="page has-sidebar"><div class=post>{TITLE}<div class=ad>{SHORT_TEXT}</div>{BODY}</div>
        <div id=sidebar><p>{make_prose(200, 5)}</div></div><div class=comment-list>{COMMENTS_HTML}</div>""",
    "unnamed": f"""<div>{NAV_MENU_HTML}</div><div>{SHORT_TEXT}</div><div><div>{TITLE}{BODY}</div>
        <div>{COMMENTS_HTML}</div></div><div>{NAV_MENU_HTML}<p>{SHORT_TEXT}</div>""",
    "title apart": f"<div>{NAV_MENU_HTML}</div><div>{TITLE}<div class=text>{BODY}</div></div><p>{SHORT_TEXT}",
    "in parts": """{}<div><h1>{}</h1><div class=part><p>{}<p>{}</div><div class=promo>Buy</div>
        <div class=part><h2>{}</h2><p>{}<p>{}</div></div>""".format(
        NAV_MENU_HTML, *BLOCKS
    ),
    "divs for paragraphs": f"""<div>{NAV_MENU_HTML}</div>
        <div>{TITLE}{"".join(f"<div>{block}</div>" for block in BLOCKS[1:])}</div>
        <div>{SHORT_TEXT}</div>""",
    "table": f"<table><tr><td>{NAV_MENU_HTML}<td>{TITLE}{BODY}<tr><td colspan=2>{SHORT_TEXT}</table>",
    "flat": f"<title>Site</title>{NAV_MENU_HTML}{TITLE}{BODY}{NAV_MENU_HTML}<div><small>All rights</small></div>",
    "in a form": f"<form>{NAV_MENU_HTML}<div>{TITLE}{BODY}<div>{NAV_MENU_HTML}</div><button>Go</button></div></form>",
    "teasers": f"""<article><h2>Other</h2><p>{make_prose(300, 6)}</article>
        <article>{TITLE}{BODY}</article>""",
    "linked headings": """<article><h4><a href=/news>News</a></h4><h1>{}</h1><p>{}<p>{}
        <h2><a href=#part>{}</a></h2><p>{}<p>{}<h3><a href=/more>More</a></h3>{}
        </article>""".format(
        *BLOCKS, NAV_MENU_HTML
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize("n_words", [60, 600])
@pytest.mark.parametrize(
    "layout",
    [
        "<div class=post>{}<div class=intro>{}</div>{}<div class=body>{}</div></div>{}",
        "<div><div class=intro>{}{}</div>{}<div><section>{}</section></div></div>{}",
        "<div>{}<div class=intro>{}</div>{}<article>{}</article></div>{}",
        "{}<div class=intro>{}</div>{}<div class=body>{}</div>",
    ],
)
def test_extracts_full_article_split_across_different_containers(layout, n_words):
    intro = [make_prose(40, 1), make_prose(40, 2)]
    body = [make_prose(n_words, n) for n in range(3, 6)]
    intro_html, body_html = (
        "".join(f"<p>{text}</p>" for text in part) for part in (intro, body)
    )
    page = layout.format(
        TITLE,
        intro_html,
        f"<div class=ad>{SHORT_TEXT}</div>",
        body_html,
        f"<div>{COMMENTS_HTML}</div>",
    )
    assert extract_article_text(NAV_MENU_HTML + page + NAV_MENU_HTML).split("\n") == [
        BLOCKS[0],
        *intro,
        *body,
    ]


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a &amp;amp; b&#x21; &lt;p&gt;\n\t c<b>d</b>e", "a &amp; b! <p> cde"),
        ("<p>one<br>two<p><b>three</article>", "one\ntwo\nthree"),
        ("<script>a = '</p>'</script><style>p{}</style><!-- <p>x --><p>seen", "seen"),
        ("<p>seen<span hidden>x</span><i style='display: none'>y</i>", "seen"),
        ("<p>seen<p class=ad>z<p>too", "seen\ntoo"),
        ("<p>Read <a href=x>this</a> and then go on.", "Read this and then go on."),
        ("<![bogus[ x ]]><p>after", "after"),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        ("no markup at all", "no markup at all"),
        (f"<nav>{NAV_MENU_HTML}</nav>{NAV_MENU_HTML}<footer>{SHORT_TEXT}</footer>", ""),
    ],
)
def test_extracted_text_matches_browser_rendering(markup, text):
    assert extract_article_text(markup) == text


def test_long_deeply_nested_page_is_not_truncated():
    assert (
        extract_article_text("<div>" * 20_000 + "<p><b>Words here." * 20_000).count(
            "\n"
        )
        == 19_999
    )


TAGS = "a article div form h1 header li nav p script td tr".split()
HTML_FRAGMENTS = [
    *map("<{}>".format, TAGS),
    *map("</{}>".format, TAGS),
    "<",
    "&#",
    "<!",
    "word ",
    "<p/>",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_malformed_html_yields_trimmed_non_empty_lines(markup):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_article_text(markup).splitlines()
    )


def test_gaussian_smoothing_and_two_means_threshold():
    assert gaussian_smooth(np.full(3, 2.0), 1.5) == pytest.approx([2, 2, 2])
    assert gaussian_smooth(np.eye(9)[4], 1.0)[3:6] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert two_means_threshold(np.array([0.1, 0.3, 4.0, 5.0, 0.2])) == 4
    assert two_means_threshold(np.array([4.0, 5.0, 4.5])) == 4


def test_page_articles_extracts_exact_article_text(spark, data_dir):
    expected = []
    for page in read_records(data_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page.pop("html"))[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same_rows(records(queries.page_articles(spark, data_dir)), expected)


def test_overwrites_existing_text_column_for_every_row(spark, awkward_dir, empty_dir):
    rows = (
        queries.page_articles(spark, awkward_dir)
        .drop("url")
        .orderBy("page_id")
        .collect()
    )
    assert rows == [
        (None, "Hello", 5),
        (1, "", 0),
        (2, "", 0),
        (3, "Twice", 5),
        (3, "Twice", 5),
    ]
    assert queries.page_articles(spark, empty_dir).collect() == []
