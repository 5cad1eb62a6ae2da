"""Main text extraction from web pages using minimum-cut labelling.

Each text block is a graph node. A linear classifier gives the log-odds that the block is content,
which is the cost difference between its two labels and is used as its terminal capacity. Blocks
that are adjacent, or close in the element tree, are connected by edges that penalise different
labels. The minimum cut is the lowest-cost labelling of the whole page, so a short line inside an
article is kept and a long one inside a menu is dropped.
"""

import math
import re
from collections.abc import Iterator
from operator import mul
from typing import NamedTuple

from pyspark.sql import DataFrame

from lendloom.llm.html_blocks import Element, Page, parse_page
from lendloom.llm.min_cut import Edge, solve_min_cut
from lendloom.llm.tasks import text_udf

# Tags, and keywords in classes, ids and roles, that indicate content or boilerplate.
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot
    footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply respond search share sharing side
    sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget""".split()
)

# Text structure elements, whose text is attributed to the enclosing container.
TEXT_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())

_NOTICE = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of (?:use|service)|newsletter|subscribe"
    r"|sponsored|advertisement"
)
_MAX_NOTICE_LENGTH = 300
_COMMENT_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|responses?|replies)(?: ?\(\d+\))?:?|leave a (?:reply|comment)",
    re.IGNORECASE,
)

# Container score multipliers for prose: per nesting level, next to a headline, in a content element.
_NESTED_PROSE = 0.6
_BY_HEADLINE = 2
_IN_ANNOUNCED = 4

# Log-odds are scaled by this factor and rounded to integers to keep the flow computation exact.
_CAPACITY_SCALE = 100

# Tree distances between blocks are capped at this value.
_MAX_TREE_DISTANCE = 8


class BlockFeatures(NamedTuple):
    """The features of a block, or the classifier's weights for them."""

    bias: float
    log_length: float
    ends_sentence: float
    link_share: float
    is_headline: float
    in_main_container: float
    in_article: float
    beside_article: float
    in_boilerplate: float
    reads_like_notice: float


WEIGHTS = BlockFeatures(
    bias=-5.0,
    log_length=0.8,
    ends_sentence=0.5,
    link_share=-5.5,
    is_headline=4.0,
    in_main_container=3.5,
    in_article=2.0,
    beside_article=-3.0,
    in_boilerplate=-12.0,
    reads_like_notice=-3.0,
)
SMOOTHNESS = 6.0


def _subtree_sums(page: Page, values: list[float]) -> list[float]:
    sums = list(values)
    for index in range(len(sums) - 1, 0, -1):
        sums[page.elements[index].parent] += sums[index]
    return sums


def _propagate_to_descendants(page: Page, flags: list[bool]) -> list[bool]:
    """Return whether each element is flagged or has a flagged ancestor."""
    propagated = list(flags)
    for index, element in enumerate(page.elements):
        propagated[index] |= propagated[element.parent]
    return propagated


def _flag_boilerplate(page: Page, prose_lengths: list[float]) -> list[bool]:
    """Return whether each element is part of the page's boilerplate.

    Boilerplate markers are ignored on wrappers around the main content and on article headings.
    """
    subtree_lengths = _subtree_sums(page, prose_lengths)
    main_counts = _subtree_sums(
        page, [element.tag == "main" for element in page.elements]
    )
    headline_counts = _subtree_sums(
        page, [element.tag == "h1" for element in page.elements]
    )
    content_ancestors = _find_content_ancestors(page)

    def is_boilerplate(index: int, element: Element) -> bool:
        markers = element.names & BOILERPLATE_NAMES | {element.tag} & BOILERPLATE_TAGS
        if not markers or main_counts[index] or element.tag in ("html", "body"):
            return False
        prose_ratio = subtree_lengths[index] / max(subtree_lengths[0], 1)
        if headline_counts[index] and (
            prose_ratio > 0.5 or element.tag in CONTENT_TAGS
        ):
            return False
        is_heading = headline_counts[index] or element.tag in TEXT_TAGS
        if (
            is_heading
            and content_ancestors[index] is not None
            and markers == {"header"}
        ):
            return False
        return not (element.tag == "form" and prose_ratio > 0.9)

    return _propagate_to_descendants(
        page, [is_boilerplate(*item) for item in enumerate(page.elements)]
    )


def _find_content_ancestors(page: Page) -> list[int | None]:
    """Return the index of each element's enclosing ``article``, or else nearest content element."""
    ancestors: list[int | None] = [None] * len(page.elements)
    for index, element in enumerate(page.elements):
        ancestor = ancestors[element.parent]
        in_article_tag = (
            ancestor is not None and page.elements[ancestor].tag == "article"
        )
        has_content_name = (
            element.names & CONTENT_NAMES
            and element.tag not in TEXT_TAGS | {"html", "body"}
        )
        is_content = element.tag in CONTENT_TAGS or has_content_name
        ancestors[index] = index if is_content and not in_article_tag else ancestor
    return ancestors


def _locate_article(page: Page, prose_lengths: list[float]) -> tuple[int, set[int]]:
    """Return the container with the highest prose score and the article's root elements, if any.

    Prose is discounted by nesting depth, and boosted next to a headline or in a content element.
    A container with the headline is treated as the article, along with matching siblings after it.
    """
    elements = page.elements
    content_ancestors = _find_content_ancestors(page)
    direct = list(prose_lengths)
    nested = [0.0] * len(prose_lengths)
    for index in range(len(elements) - 1, 0, -1):
        parent = elements[index].parent
        if elements[index].tag in TEXT_TAGS:
            direct[parent] += direct[index] + nested[index]
            direct[index] = nested[index] = 0
        elif content_ancestors[index] != index:
            nested[parent] += _NESTED_PROSE * (direct[index] + nested[index])
    h1_parents, h2_parents = (
        {x.parent for x in elements if x.tag == tag} for tag in ("h1", "h2")
    )

    def score_container(index: int) -> float:
        score = (
            direct[index] * (_BY_HEADLINE if index in h1_parents else 1) + nested[index]
        )
        return score * (1 if content_ancestors[index] is None else _IN_ANNOUNCED)

    container = max(range(len(elements)), key=score_container)
    ancestor = content_ancestors[container]
    if container in h1_parents and (
        ancestor is None or elements[ancestor].tag != "article"
    ):
        siblings = (
            i
            for i in h2_parents
            if i > container and elements[i] == elements[container]
        )
        return container, {container, *siblings}
    return container, set() if ancestor is None else {ancestor}


def _flag_comment_blocks(page: Page) -> Iterator[bool]:
    """Yield whether each block is a heading like "3 comments", or follows one in its container."""
    heading_depth = None
    for block in page.blocks:
        element = page.elements[block.element]
        if element.tag in ("h2", "h3", "h4", "h5") and _COMMENT_HEADING.fullmatch(
            block.text
        ):
            heading_depth = element.depth
        elif heading_depth is not None and (
            element.depth < heading_depth or element.tag == "h1"
        ):
            heading_depth = None
        yield heading_depth is not None


def compute_block_features(page: Page) -> Iterator[BlockFeatures]:
    """Yield the classifier features for each block, in page order."""
    prose_lengths = [0.0] * len(page.elements)
    comment_flags = list(_flag_comment_blocks(page))
    for block, is_comment in zip(page.blocks, comment_flags):
        prose_lengths[block.element] += (
            0 if is_comment else len(block.text) * (1 - block.link_share)
        )
    boilerplate = _flag_boilerplate(page, prose_lengths)
    container, article_roots = _locate_article(
        page, [p * (not b) for p, b in zip(prose_lengths, boilerplate)]
    )
    in_article = _propagate_to_descendants(
        page, [index in article_roots for index in range(len(prose_lengths))]
    )
    in_main = _propagate_to_descendants(
        page, [index == container for index in range(len(prose_lengths))]
    )

    for (text, index, link_density), is_comment in zip(page.blocks, comment_flags):
        is_headline = page.elements[index].tag == "h1"
        may_be_notice = not in_article[index] and len(text) <= _MAX_NOTICE_LENGTH
        yield BlockFeatures(
            bias=1,
            log_length=math.log(min(len(text), 1000)),
            ends_sentence=text[-1] in ".!?。",
            link_share=link_density**2,
            is_headline=is_headline,
            in_main_container=in_main[index] or in_article[index],
            in_article=in_article[index],
            beside_article=bool(article_roots)
            and not in_article[index]
            and not is_headline,
            in_boilerplate=boilerplate[index] or is_comment,
            reads_like_notice=may_be_notice and bool(_NOTICE.search(text.lower())),
        )


def _tree_distance(elements: list[Element], u: int, v: int) -> int:
    distance = 0
    while u != v and distance < _MAX_TREE_DISTANCE:
        if elements[u].depth < elements[v].depth:
            u, v = v, u
        u, distance = elements[u].parent, distance + 1
    return distance


def _smoothness_edges(page: Page, capacity: float) -> Iterator[Edge]:
    """Yield edges linking each block to the previous block and its previous matching sibling."""
    last_node_by_element: dict[Element, int] = {}
    for node, block in enumerate(page.blocks):
        element = page.elements[block.element]
        for previous in {node - 1, last_node_by_element.get(element, -1)} - {-1}:
            distance = _tree_distance(
                page.elements, page.blocks[previous].element, block.element
            )
            yield previous, node, round(capacity / (1 + distance))
        last_node_by_element[element] = node


def extract_page_text(
    html: str, weights: BlockFeatures = WEIGHTS, smoothness: float = SMOOTHNESS
) -> str:
    """Return the text of a page's content blocks, one block per line."""
    page = parse_page(html)
    log_odds = [
        round(_CAPACITY_SCALE * sum(map(mul, block, weights)))
        for block in compute_block_features(page)
    ]
    is_content = solve_min_cut(
        log_odds, _smoothness_edges(page, _CAPACITY_SCALE * smoothness)
    )
    return "\n".join(block.text for block, keep in zip(page.blocks, is_content) if keep)


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = WEIGHTS, smoothness: float = SMOOTHNESS
) -> DataFrame:
    """Add or replace ``text`` with the main content of ``html``, as newline-separated blocks.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed.
    All rows are preserved. Null, empty and boilerplate-only pages produce an empty string, and
    malformed or truncated markup is parsed on a best-effort basis. No shuffle is required.
    """

    def extract_batch(htmls: list[str]) -> dict:
        return {
            "text": [extract_page_text(html, weights, smoothness) for html in htmls]
        }

    extracted = text_udf(pages.sparkSession, extract_batch, "text string")("html")
    return pages.withColumn("text", extracted["text"])
