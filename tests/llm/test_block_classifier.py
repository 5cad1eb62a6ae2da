"""Tests for fitted block classifier weights on held-out pages. All pages are synthetic."""

import pytest

from lendloom.llm.block_classifier import fit_block_weights
from lendloom.llm.main_text import WEIGHTS, extract_page_text
from lendloom.operators.reshape import create_local_frame
from tests.llm.corpora import generate_text, with_colliding_columns


def digest(seed: int) -> tuple[str, str]:
    """Return the HTML and expected text of a page whose article is a list of links.

    The default weights misclassify such an article as a navigation menu.
    """
    title, *items = (generate_text(10 * seed + i, 4 + i) for i in range(6))
    links = "".join(f'<p><a href="/story">{item}</a></p>' for item in items)
    menu = '<div><a href="/">Home</a></div>'
    footer = f"<footer>{generate_text(-seed, 30)}.</footer>"
    return f"{menu}<article><h1>{title}</h1>{links}</article>{footer}", "\n".join(
        [title, *items]
    )


def make_pages(spark, rows):
    return with_colliding_columns(
        create_local_frame(spark, rows, "html string, text string")
    )


def test_fitted_weights_generalize_to_held_out_pages_of_atypical_site(spark):
    edge_cases = [(None, "text"), ("<p>html", None), ("", ""), digest(1)]
    weights = fit_block_weights(
        make_pages(spark, [*map(digest, range(1, 60)), *edge_cases]), sample_pages=40
    )
    for html, expected in map(digest, range(100, 120)):
        assert extract_page_text(html, weights) == expected != extract_page_text(html)


@pytest.mark.parametrize(
    "rows", [[], [("<p>All.", "All."), ("", "")]], ids=["none", "one_kind"]
)
def test_falls_back_to_default_weights_without_both_classes(spark, rows):
    assert fit_block_weights(make_pages(spark, rows)) == WEIGHTS
