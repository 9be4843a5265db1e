"""Main content extraction from web pages using composite text density.

Article content has many characters per tag and little link text. Each element gets a density score
that reflects this, along with the sum of its children's densities. The element with the largest sum
contains the article, and the lowest density on its path from the body is the threshold for other
content. See Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011).
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from casetally.llm.columns import text_or_empty
from casetally.llm.dom import BLOCKS, HEADING_TAGS, Element, parse, tags
from casetally.llm.furniture import is_article, is_main, remove_boilerplate
from casetally.llm.tasks import as_strings, with_computed_columns

# Tags that can contain a whole article. Paragraphs, lists and quotations are only parts of one.
_CONTAINER_TAGS = tags("article body center div form main section td")
# Density sum multiplier for article elements and containers that hold the page title.
_TITLE_WEIGHT = 4


@dataclass(slots=True)
class Density:
    """An element's subtree counts, composite text density and sum of child densities."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    composite: float = 0.0
    child_sum: float = 0.0

    def weigh(self, page_link_ratio: float) -> float:
        """Return the composite density: characters per tag times the log inverse link ratio."""
        if not self.chars:
            return 0.0
        num_chars = self.chars
        num_tags = max(self.tags, 1)
        link_penalty = num_chars / max(num_chars - self.link_chars, 1) * self.link_chars
        log_base = math.log(link_penalty + page_link_ratio * num_chars + math.e)
        inverse_link_ratio = (
            num_chars / max(self.link_chars, 1) * num_tags / max(self.links, 1)
        )
        return num_chars / num_tags * math.log(max(inverse_link_ratio, 1), log_base)


type Densities = dict[Element, Density]


def compute_densities(body: Element) -> Densities:
    """Compute the density of every element, treating its direct text as an additional child."""
    densities = {element: Density() for element in body.subtree()}
    for element, density in reversed(densities.items()):
        density.chars += element.own_chars()
        is_link = element.tag == "a" and "href" in element.attributes
        if is_link:
            density.link_chars = density.chars
        if element.parent:
            parent_density = densities[element.parent]
            parent_density.chars += density.chars
            parent_density.link_chars += density.link_chars
            parent_density.tags += density.tags + 1
            parent_density.links += density.links + is_link
    # The lower bound avoids a base-1 logarithm on pages without links.
    link_ratio = max(densities[body].link_chars / max(densities[body].chars, 1), 0.05)
    for element, density in densities.items():
        density.composite = density.weigh(link_ratio)
        density.child_sum += Density(element.own_chars()).weigh(link_ratio)
        if element.parent:
            densities[element.parent].child_sum += density.composite
    return densities


def _find_densest_container(body: Element, densities: Densities) -> Element:
    """Find the container with the largest density sum, within landmarks if they contain text."""
    scope = body
    for is_landmark in (is_main, _is_titled_article):
        landmarks = [
            node
            for node in scope.subtree()
            if is_landmark(node) and densities[node].composite
        ]
        scope = max(landmarks, key=lambda node: densities[node].chars, default=scope)

    def score_container(element: Element) -> float:
        is_boosted = is_article(element) or (
            element is not body and _has_title(element)
        )
        return densities[element].child_sum * (_TITLE_WEIGHT if is_boosted else 1)

    # Break ties in favor of the innermost container, which comes last in document order.
    containers = [
        node for node in scope.subtree() if node is scope or node.tag in _CONTAINER_TAGS
    ]
    densest = max(reversed(containers), key=score_container)
    return next(filter(is_article, densest.path()), densest)


def _has_title(element: Element) -> bool:
    return any(child.tag == "h1" for child in element.elements())


def _is_titled_article(element: Element) -> bool:
    return is_article(element) and _has_title(element)


def _select_article_subtrees(
    body: Element, densities: Densities
) -> tuple[list[Element], float]:
    """Return the article's subtrees in document order, and the density threshold."""
    densest = _find_densest_container(body, densities)
    threshold = min(densities[element].composite for element in densest.path())
    root = densest
    while root.parent and densities[root.parent].chars == densities[root].chars:
        root = root.parent
    if not root.parent or (is_article(densest) and _has_title(densest)):
        return [root], threshold

    def belongs_to_article(sibling: Element) -> bool:
        if sibling is root or sibling.tag == "h1":
            return True
        same_tag_and_class = (sibling.tag, sibling.attribute("class")) == (
            root.tag,
            root.attribute("class"),
        )
        is_section_or_has_class = root.tag == "section" or root.attribute("class")
        is_dense_enough = densities[sibling].child_sum >= densities[root].child_sum / 2
        is_continuation = is_section_or_has_class or (
            is_dense_enough and not _has_title(root)
        )
        return (
            same_tag_and_class
            and is_continuation
            and densities[sibling].composite >= threshold
        )

    siblings = [
        node for node in root.parent.elements() if node is root or densities[node].chars
    ]
    subtrees = list(filter(belongs_to_article, siblings))
    # If the article has no opening heading, use the heading (of any level) directly before it.
    if (first_index := siblings.index(subtrees[0])) and siblings[
        first_index - 1
    ].tag in HEADING_TAGS:
        if not _starts_with_heading(subtrees[0], densities):
            subtrees.insert(0, siblings[first_index - 1])
    return subtrees, threshold


def _starts_with_heading(element: Element | None, densities: Densities) -> bool:
    while element and element.tag not in HEADING_TAGS:
        element = next(
            (child for child in element.elements() if densities[child].chars), None
        )
    return element is not None


def _blocks(root: Element, densities: Densities, threshold: float) -> list[str]:
    """Return the text of each block. One ``<br>`` becomes a space; two in a row end the block."""
    blocks: list[list[str]] = [[]]
    stack: list[Element | str | None] = [root]
    after_break = False
    while stack:
        node = stack.pop()
        if node is None:
            blocks.append([])
        elif type(node) is str:
            blocks[-1].append(node)
            after_break &= node.isspace()
        elif node.tag == "br":
            stack.append(None if after_break else " ")
            after_break = True
        elif node.tag not in BLOCKS:
            stack += reversed(node.children)
        elif _is_link_list(node, densities[node], threshold):
            stack.append(None)
        else:
            stack += [None, *reversed(node.children), None]
    return [text for block in blocks if (text := " ".join("".join(block).split()))]


def _is_link_list(element: Element, density: Density, threshold: float) -> bool:
    if element.tag in HEADING_TAGS or (
        element.tag in ("p", "li", "td") and density.links < 2
    ):
        return False
    return density.composite <= threshold and density.link_chars > 0.6 * density.chars


def main_text(html: str) -> str:
    """Return the article text, with whitespace collapsed and blocks separated by blank lines."""
    body = parse(html)
    remove_boilerplate(body)
    densities = compute_densities(body)
    subtrees, threshold = _select_article_subtrees(body, densities)
    return "\n\n".join(
        block
        for subtree in subtrees
        for block in _blocks(subtree, densities, threshold)
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from ``html`` into ``text``, with its code point count in ``n_chars``.

    Null or empty pages and pages without an article yield an empty string. Markup may be malformed,
    truncated or nested to any depth. If two containers tie on density sum, the later one is used.
    """

    def extract_batch(html_batch: pa.Array) -> dict[str, pa.Array]:
        return {"text": pa.array(map(main_text, as_strings(html_batch)), pa.string())}

    extracted = with_computed_columns(
        pages, text_or_empty("html"), extract_batch, {"text": "string"}
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
