"""Main text extraction from web pages by scoring the element tree.

Boilerplate such as menus, ads and comments is removed first. Each remaining paragraph is scored by length
and comma count, and the score is propagated to its ancestors with decaying weights. A container's score
is discounted by its link density. The best container is kept, along with any siblings that score well
or look like paragraphs. Pages are processed independently, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from haulbook.llm.html_furniture import get_attribute_tokens, remove_boilerplate
from haulbook.llm.html_tree import (
    BLOCK_TAGS,
    TextBlock,
    Element,
    get_ancestors,
    parse_page,
)
from haulbook.llm.tasks import make_arrow_udf, sanitize_text

# Tags and class, id or role tokens that indicate main content.
CONTENT_TAGS = ("article", "main")
CONTENT_KEYWORDS = frozenset("article body content entry main post story".split())
# Paragraph-level tags. These are not containers, so score propagation starts at the enclosing container.
PARAGRAPH_TAGS = frozenset(
    "address blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 4, 1 / 8, 1 / 16)
CONTENT_BONUS = 25
TITLE_FACTOR = 4
SIBLING_SCORE_RATIO = 0.2
FULL_PARAGRAPH_CHARS = 80
MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the `text` column with the main content extracted from each row's full `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a
    blank line. Null, empty or boilerplate-only pages produce an empty string. Ties go to the first container.
    Each input row produces one output row, regardless of its size or other columns, without a shuffle.
    """
    return pages.withColumn(
        "text",
        make_arrow_udf(pages.sparkSession, _extract_main_text_batch, "string")(
            sanitize_text("html")
        ),
    )


def main_text(html: str) -> str:
    elements, blocks = parse_page(html)
    blocks = remove_boilerplate(elements, blocks)
    if not blocks:
        return ""
    titles = [element for element in elements if element.tag == "h1" and element.chars]
    title_ancestors = get_ancestors(titles) if len(titles) == 1 else set()
    complete_articles = {
        ancestor
        for ancestor in title_ancestors
        if ancestor.tag in CONTENT_TAGS and ancestor.chars > titles[0].chars
    }

    scores = _score_containers(elements, blocks, complete_articles)
    best = max(scores, key=scores.get)
    # If the top-scoring container is a section or list inside an article, select the whole article.
    best = next(
        (
            ancestor
            for ancestor in _iter_self_and_ancestors(best)
            if ancestor.tag == "article"
        ),
        best,
    )
    is_complete = best in complete_articles
    while best.parent and best.parent.chars == best.chars:
        best = best.parent

    # If the article has its own title and body, include only siblings that have a content keyword.
    siblings = _find_content_siblings(best, elements, scores, title_ancestors)
    selected = {
        best,
        *(
            sibling
            for sibling in siblings
            if not is_complete or get_attribute_tokens(sibling) & CONTENT_KEYWORDS
        ),
    }
    for element in elements:
        if element.parent in selected and not _is_link_list(element):
            selected.add(element)
    return "\n\n".join(block.text for block in blocks if block.element in selected)


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string())


def _score_containers(
    elements: list[Element], blocks: list[TextBlock], complete_articles: set[Element]
) -> dict[Element, float]:
    """Score each container, boosting those marked as content and articles that have both a title and a body."""
    nearest_container: dict[Element | None, Element | None] = {None: None}
    for element in elements:
        nearest_container[element] = (
            element if _is_container(element) else nearest_container[element.parent]
        )
    base_scores: dict[Element, float] = defaultdict(float)
    for block in blocks:
        comma_count = sum(map(block.text.count, ",，、،"))
        block_score = min(len(block.text) / FULL_PARAGRAPH_CHARS, 4) + comma_count
        container = nearest_container[block.element]
        for weight in ANCESTOR_WEIGHTS:
            if container:
                base_scores[container] += weight * block_score
                container = nearest_container[container.parent]

    def compute_score(container: Element) -> float:
        bonus = (
            CONTENT_BONUS
            if container.tag in CONTENT_TAGS
            or get_attribute_tokens(container) & CONTENT_KEYWORDS
            else 0
        )
        factor = (
            TITLE_FACTOR
            if container.tag == "article" and container in complete_articles
            else 1
        )
        return (base_scores[container] + bonus) * factor * (1 - container.link_density)

    return {container: compute_score(container) for container in base_scores}


def _find_content_siblings(
    best: Element,
    elements: list[Element],
    scores: dict[Element, float],
    title_ancestors: set[Element],
) -> Iterator[Element]:
    threshold = SIBLING_SCORE_RATIO * max(scores.values())
    max_subtree_scores = dict(scores)
    for element in reversed(elements):
        max_subtree_scores[element.parent] = max(
            max_subtree_scores.get(element.parent, 0),
            max_subtree_scores.get(element, 0),
        )
    for element in elements:
        if (
            element.parent is best.parent
            and element.link_density < MAX_LINK_DENSITY / 2
        ):
            is_paragraph = (
                element.tag in PARAGRAPH_TAGS and element.chars >= FULL_PARAGRAPH_CHARS
            )
            is_heading = element.tag in ("h1", "h2") and best.tag != "article"
            is_title = (
                element in title_ancestors and element.chars < 2 * FULL_PARAGRAPH_CHARS
            )
            if (
                is_paragraph
                or is_heading
                or is_title
                or max_subtree_scores.get(element, 0) >= threshold
            ):
                yield element


def _is_container(element: Element) -> bool:
    return element.tag in BLOCK_TAGS and element.tag not in PARAGRAPH_TAGS


def _is_link_list(element: Element) -> bool:
    return (
        _is_container(element)
        and element.tag not in ("td", "th", "tr")
        and element.link_density > MAX_LINK_DENSITY
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
