"""Boilerplate removal for web pages: drops elements marked as menus, ads, comments and similar non-content."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

from haulbook.llm.html_tree import (
    HEADING_TAGS,
    TextBlock,
    Element,
    get_ancestors,
    update_char_counts,
    within,
)

# Tags and class, id or role tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer gdpr header logo masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies search share sharing sidebar social sponsor "
    "sponsored submenu subnav subscribe toolbar".split()
)
# Strips position prefixes and layout suffixes from compound names such as `topnav` and `commentlist`.
COMPOUND_NAME_PATTERN = re.compile(
    r"(?:bottom|left|main|page|right|site|top)?(.+?)(?:area|bar|block|box|list|wrap)?"
)
# Headings that introduce reader comments or related articles.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"((\d+ |readers?'? |user )?(comments?|kommentare|commentaires|comentarios)|\d+ (replies|responses)"
    r"|leave a (comment|reply)|related (articles|posts|stories))( \(\d+\))?:?",
    re.IGNORECASE,
)
MASTHEAD_CHARS = 160


def remove_boilerplate(
    elements: list[Element], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Return the blocks outside boilerplate elements, updating character counts in place to cover only those blocks.

    Some layouts put boilerplate markers such as `sidebar-left` on the article's wrapper, so ancestors of `main`
    are never flagged. A flagged ancestor of an `h1`, other than a `header`, is kept if it holds most of the page's
    text, or if it holds most of the text left after removing other boilerplate and exceeds `MASTHEAD_CHARS`.
    """
    page_chars = sum(len(block.text) for block in blocks)
    flagged = set(_find_boilerplate_elements(elements, blocks)) - get_ancestors(
        element for element in elements if element.tag == "main"
    )
    title_ancestors = get_ancestors(
        element for element in elements if element.tag == "h1"
    )
    wrappers = {
        element for element in flagged & title_ancestors if element.tag != "header"
    }
    blocks = _exclude_blocks(flagged - wrappers, elements, blocks)
    threshold = min(page_chars / 2, max(elements[0].chars / 2, MASTHEAD_CHARS))
    return _exclude_blocks(
        {wrapper for wrapper in wrappers if wrapper.chars <= threshold},
        elements,
        blocks,
    )


def get_attribute_tokens(
    element: Element, attributes: tuple[str, ...] = ("class", "id", "role")
) -> frozenset[str]:
    return _tokenize_class_names(
        " ".join(element.attributes.get(name) or "" for name in attributes)
    )


def _exclude_blocks(
    boilerplate: set[Element], elements: list[Element], blocks: list[TextBlock]
) -> list[TextBlock]:
    excluded = within(boilerplate, elements)
    blocks = [block for block in blocks if block.element not in excluded]
    update_char_counts(elements, blocks)
    return blocks


def _find_boilerplate_elements(
    elements: list[Element], blocks: list[TextBlock]
) -> Iterator[Element]:
    """Yield elements flagged by tag, attribute or opening heading, ignoring article headers and anchor IDs."""
    article_elements = within(
        {element for element in elements if element.tag in ("article", "main")},
        elements,
    )
    headings = _find_opening_headings(elements, blocks)
    for element in elements:
        if element.tag in ("html", "body", "main"):
            continue
        heading = headings.get(element, "")
        tokens = get_attribute_tokens(element)
        is_anchored_section = (
            element in article_elements
            and element.tag == "section"
            and _is_anchor_for(heading, element)
        )
        if is_anchored_section or element.tag in HEADING_TAGS:
            tokens = get_attribute_tokens(element, ("class", "role"))
        markers = _match_boilerplate_keywords(tokens) | BOILERPLATE_TAGS & {element.tag}
        if element in article_elements:
            markers -= {"header"}
        if markers or BOILERPLATE_HEADING_PATTERN.fullmatch(heading):
            yield element


def _find_opening_headings(
    elements: list[Element], blocks: list[TextBlock]
) -> dict[Element, str]:
    """Map each element that starts with a direct child heading to that heading's text."""
    first_block: dict[Element, TextBlock] = {}
    for block in blocks:
        element = block.element
        while element and element not in first_block:
            first_block[element], element = block, element.parent
    headings = (
        element
        for element in elements
        if element.tag in HEADING_TAGS and element in first_block
    )
    return {
        heading.parent: first_block[heading].text
        for heading in headings
        if first_block[heading] is first_block[heading.parent]
    }


def _is_anchor_for(heading: str, element: Element) -> bool:
    """Return whether the element's ID is the slug of a multi-word heading, such as `related-work`."""
    return " " in heading and element.attributes.get("id") == heading.lower().replace(
        " ", "-"
    )


@lru_cache(maxsize=4096)
def _match_boilerplate_keywords(names: frozenset[str]) -> frozenset[str]:
    return (
        names | {COMPOUND_NAME_PATTERN.fullmatch(name)[1] for name in names}
    ) & BOILERPLATE_KEYWORDS


@lru_cache(maxsize=4096)
def _tokenize_class_names(names: str) -> frozenset[str]:
    """Split class names into lowercase tokens, skipping names like `has-sidebar` that describe something else."""
    filtered_names = re.sub(
        r"(?<!\S)(has|with|without|no|tag|category)[-_]\S*", "", names
    )
    return frozenset(
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", filtered_names)
    )
