"""Tests for main-text extraction on synthetic pages and for min-cut against brute force."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendloom.llm.main_text import extract_main_text, extract_page_text
from lendloom.llm.min_cut import solve_min_cut
from lendloom.operators.reshape import create_local_frame
from tests.llm.corpora import with_colliding_columns
from tests.support import assert_rows

FIRST_PARAGRAPH = "The river rose overnight, and the ferry stayed in the harbour until well after noon."
SECOND_PARAGRAPH = "Engineers expect the bridge to open again next week, once its piers have been checked."
ARTICLE_HTML = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><h2>Next</h2><p>{SECOND_PARAGRAPH}</p><p>No.</p>"
EXPECTED_TEXT = f"High water\n{FIRST_PARAGRAPH}\nNext\n{SECOND_PARAGRAPH}\nNo."
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World news", "Sport")
)
COMMENT_HTML = "<p>I have lived here for forty years and never saw anything like it, believe me.</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><main><article>
        {ARTICLE_HTML}<aside>{COMMENT_HTML}</aside><footer>Filed under rivers.</footer></article>
        <section id="comments"><article>{COMMENT_HTML * 9}</article></section></main>
        <footer>{COMMENT_HTML}</footer>""",
    "class_names": f"""<body class="has-sidebar"><div class="cookieBanner">{COMMENT_HTML}</div>
        <div class="post-body">{ARTICLE_HTML}<div class="ad">{COMMENT_HTML}</div></div>
        <div id="sidebar">{COMMENT_HTML * 3}</div><form><p>Your address, please.</p></form>""",
    "bare": f"""<div><ul>{NAV_LINKS_HTML}</ul></div>
        <div><div>{ARTICLE_HTML}</div><div><ul>{NAV_LINKS_HTML}</ul></div></div>
        <div>© The Daily. All rights reserved.</div><div>We use cookies on this site.</div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Contact us</table>",
    "page_in_a_form": f'<form><div class="menu">Start</div><div>{ARTICLE_HTML}</div></form>',
    "own_header": f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}</article>",
    "misleading_names": f"""<div class="post has-comments tag-cookies">
        <div class="entry-header">{ARTICLE_HTML.replace("</h1>", "</h1></div>")}</div>""",
    "fallback_in_a_sentence": ARTICLE_HTML.replace(
        " rose", "<noscript><p>x</p></noscript> rose"
    ),
    "unmarked_comments": f"<div>{ARTICLE_HTML}</div><div><h3>9 comments</h3>{COMMENT_HTML * 9}</div>",
    "meaningless_names": f"""<main><div class="c1">{ARTICLE_HTML}</div>
        <div class="c2"><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div></div></main>
        <div class="c3">{COMMENT_HTML}</div>""",
    "no_names": f"<div>{COMMENT_HTML}</div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div>",
    "paragraphs_as_divs": f"<div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>{COMMENT_HTML}</div>",
    "sections": "<div><div>"
    + ARTICLE_HTML.replace("<h2>", "</div><div><h2>")
    + f"</div></div>{NAV_LINKS_HTML}",
    "unseen": f"""<head><title>T</title><style>p {{}}</style></head><article>{ARTICLE_HTML}
        <script>a = "</p><p>x"</script><!-- <p>x</p> --><p hidden>x</p><button>Like</button>
        <div style="display: none">x</div><![weird]><a href="/cut""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_normalizes_entities_whitespace_and_inline_markup():
    html = "<article><p> a&amp;b\n <b>c</b>d&#33; &lt;i&gt;<br>e <p><b>f<br> <br>g<li>h &eacute"
    assert extract_page_text(html) == "a&b cd! <i> e\nf\ng\nh é"


def test_smoothing_keeps_ambiguous_block_between_content_blocks():
    html = f'<div><p>{FIRST_PARAGRAPH}</p><p><a href="/map">See the map</a>.</p><p>{SECOND_PARAGRAPH}</p></div>'
    assert (
        extract_page_text(html)
        == f"{FIRST_PARAGRAPH}\nSee the map.\n{SECOND_PARAGRAPH}"
    )
    assert (
        extract_page_text(html, smoothness=0)
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@given(st.lists(st.integers(-9, 9), min_size=2, max_size=7), st.data())
@settings(deadline=None, database=None, max_examples=300)
def test_min_cut_finds_minimum_cost_labelling(unary_scores, data):
    node_strategy = st.integers(0, len(unary_scores) - 1)
    edges = data.draw(
        st.lists(
            st.tuples(node_strategy, node_strategy, st.integers(0, 6)), max_size=14
        )
    )

    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(unary_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    min_cost = min(map(compute_cost, product([False, True], repeat=len(unary_scores))))
    assert compute_cost(solve_min_cut(unary_scores, edges)) == min_cost


MARKUP_FRAGMENTS = (
    "<p> </p> <li> <a> </a> <td> <svg> </div> <div> <br/> <![ <!-- &#x < > x".split()
)


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS) | st.text(max_size=3)).map("".join))
@settings(deadline=None, database=None, max_examples=300)
def test_normalizes_whitespace_for_arbitrary_markup(html):
    assert all(
        line == " ".join(line.split()) for line in extract_page_text(html).split("\n")
    )


def test_handles_edge_case_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        "<div>" * 20_000 + FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        f"<p>{FIRST_PARAGRAPH}" * 20_000: "\n".join([FIRST_PARAGRAPH] * 20_000),
    }
    rows = [(None, html, "old") for html in expected_by_html] * 2
    pages_df = with_colliding_columns(
        create_local_frame(spark, rows, "page_id long, html string, text string")
    )
    assert_rows(
        extract_main_text(pages_df).select("html", "text"),
        list(expected_by_html.items()) * 2,
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
