"""Remove boilerplate from an HTML page using markup heuristics."""

import re
from collections.abc import Callable

from casetally.llm.dom import BLOCKS, HEADING_TAGS, Element, tags

# Elements that hold code, form controls, or fallback content for non-text media.
_NON_TEXT_TAGS = tags(
    """audio button canvas datalist iframe label noembed noframes noscript object option script
    select style svg template textarea title video"""
)
# Tags and ARIA roles that mark the boilerplate around an article.
_BOILERPLATE_TAGS = tags("aside dialog footer form header menu nav")
_BOILERPLATE_ROLES = tags(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search"
)
# Class and id keywords that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = tags(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disclaimer disqus foot footer gdpr header
    login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination
    paywall popup promo recommended related replies reply respond share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar trending widget"""
)
# Keywords that mark a header as part of the article, as in "post-header".
_ARTICLE_KEYWORDS = tags("article entry post story")
# Modifier classes such as "has-sidebar" or "tag-social" describe content, not the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# An unlabeled user post starts with a short byline, whereas a section starts with a heading.
_POST_TAGS = tags("article div li")
_BYLINE_TAGS = tags("a b cite div em footer h5 h6 header i small span strong time")
_MAX_BYLINE_CHARS = 60
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def is_main(element: Element) -> bool:
    return "main" in (element.tag, element.attribute("role"))


def is_article(element: Element) -> bool:
    is_article_body = element.attribute("itemprop") == "articleBody"
    return is_article_body or "article" in (element.tag, element.attribute("role"))


def remove_boilerplate(body: Element) -> None:
    """Clear non-text and hidden elements in place, then the boilerplate around the article.

    Markup can be misleading: a form or a "sidebar-layout" may wrap the whole page. An element is
    therefore kept if it contains the main landmark, or the title and most of the text, or nearly
    all the text of an untitled page. Article and section headers are reduced to their heading.
    """
    for element in body.subtree():
        if element.tag in _NON_TEXT_TAGS or (
            element.attributes and _is_hidden(element)
        ):
            element.children = []

    elements = body.subtree()
    char_counts = _sum_subtrees(
        elements, lambda element: element.own_chars() * (element.tag != "a")
    )
    title_counts = _sum_subtrees(elements, lambda element: element.tag == "h1")
    main_counts = _sum_subtrees(elements, is_main)

    def wraps_article(element: Element, markers: frozenset[str]) -> bool:
        text_ratio = char_counts[element] / max(char_counts[body], 1)
        if title_counts[body]:
            return (
                title_counts[element] > 0 and text_ratio > 0.5 and markers != {"header"}
            )
        return text_ratio > 0.9 and markers <= {"form", "sidebar", "widget"}

    stack = [(body, False)]
    while stack:
        element, in_article = stack.pop()
        markers = _get_boilerplate_markers(element)
        # Articles can have bylines too, so require several posts before dropping most of a page.
        min_posts = 3 if char_counts[element] > char_counts[body] / 2 else 1
        if (
            not title_counts[element]
            and _count_user_posts(element, char_counts) >= min_posts
        ):
            markers |= {"comments"}
        if markers and not main_counts[element] and not wraps_article(element, markers):
            if markers == {"header"} and (
                in_article or _ARTICLE_KEYWORDS & _tokenize_class_and_id(element)
            ):
                _reduce_to_heading(element)
            else:
                element.children = []
        in_article = in_article or is_article(element) or is_main(element)
        stack += [(child, in_article) for child in element.elements()]


def _reduce_to_heading(header: Element) -> None:
    """Replace a header with its highest-level heading, or clear it if it has none."""
    headings = [element for element in header.subtree() if element.tag in HEADING_TAGS]
    top_heading = min(
        headings, key=lambda heading: heading.tag, default=Element(header.tag, {})
    )
    header.tag, header.children = top_heading.tag, top_heading.children
    for child in header.elements():
        child.parent = header


def _sum_subtrees(
    elements: list[Element], get_value: Callable[[Element], int]
) -> dict[Element, int]:
    """Sum ``get_value`` over each subtree. ``elements`` must be a full tree in document order."""
    totals = {element: get_value(element) for element in elements}
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _count_user_posts(element: Element, char_counts: dict[Element, int]) -> int:
    """Count the user posts among the element's children.

    Returns 0 unless it contains only headings and posts that share the same tag and first class.
    """
    children = [
        child
        for child in element.elements()
        if char_counts[child] and child.tag != "form"
    ]
    posts = [
        child
        for child in children
        if child.tag not in HEADING_TAGS and child.tag != "header"
    ]

    def is_post(post: Element) -> bool:
        parts = [part for part in post.elements() if part.children]
        if post.tag not in _POST_TAGS or len(parts) < 2:
            return False
        has_byline = (
            parts[0].tag in _BYLINE_TAGS and char_counts[parts[0]] <= _MAX_BYLINE_CHARS
        )
        return has_byline and any(part.tag in BLOCKS for part in parts[1:])

    signatures = {(post.tag, *post.attribute("class").split()[:1]) for post in posts}
    return (
        len(posts)
        if len(children) > 1 and len(signatures) == 1 and all(map(is_post, posts))
        else 0
    )


def _is_hidden(element: Element) -> bool:
    return (
        "hidden" in element.attributes
        or element.attribute("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(element.attribute("style")) is not None
    )


def _get_boilerplate_markers(element: Element) -> frozenset[str]:
    """Return the boilerplate markers found in the element's tag, role, class and id."""
    markers = _BOILERPLATE_TAGS & {element.tag}
    if element.attributes and element.tag not in HEADING_TAGS:
        markers |= _BOILERPLATE_ROLES & {element.attribute("role")}
        if element.tag in BLOCKS or element.parent.tag not in ("p", "pre", "code"):
            markers |= _BOILERPLATE_KEYWORDS & _tokenize_class_and_id(element)
    return markers


def _tokenize_class_and_id(element: Element) -> set[str]:
    """Split the element's class and id into lowercase tokens, ignoring modifier classes."""
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", f"{element.attribute('class')} {element.attribute('id')}"
    )
    return set(map(str.lower, _NAME_TOKEN_PATTERN.findall(names)))
