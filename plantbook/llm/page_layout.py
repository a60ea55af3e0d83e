"""Classify a page's text blocks as article, boilerplate or other content, using markup and text density."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from enum import Enum

from plantbook.llm.html_blocks import Element, Page, TextBlock

# Elements that contain part of an article but are never the article container.
_TEXT_BLOCK_TAGS = frozenset(
    "blockquote dd dl dt h1 h2 h3 h4 h5 h6 header hgroup li ol p pre ul".split()
)

# Elements that wrap the whole page, including the unnamed root.
_ROOT_TAGS = ("", "html", "body")

# Thresholds for a significant and a dominant share of non-link text.
_SIGNIFICANT_SHARE = 0.3
_DOMINANT_SHARE = 0.6

# Text length multiplier for the container of the main headline.
_HEADLINE_WEIGHT = 3


class PageRegion(Enum):
    """The page region a block belongs to. FURNITURE denotes boilerplate."""

    ARTICLE = "article"
    FURNITURE = "furniture"
    ELSEWHERE = "elsewhere"


def classify_block_regions(page: Page) -> list[PageRegion]:
    """Return the region of each block in the page."""
    boilerplate = _with_descendants(page, _find_boilerplate_elements(page))
    content_blocks = [
        block for block in page.blocks if block.element not in boilerplate
    ]
    article = _with_descendants(page, _find_article_elements(page, content_blocks))
    article |= _find_preceding_headline(content_blocks, article)

    def classify_element(element: Element) -> PageRegion:
        if element in boilerplate:
            return PageRegion.FURNITURE
        return PageRegion.ARTICLE if element in article else PageRegion.ELSEWHERE

    return [classify_element(block.element) for block in page.blocks]


def tree_distance(left: Element, right: Element, max_distance: int) -> int:
    """Return the number of edges between two elements, capped at `max_distance`."""
    distance = 0
    while left is not right and distance < max_distance:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _find_boilerplate_elements(page: Page) -> list[Element]:
    """Return elements marked as boilerplate, excluding content wrappers such as a page-wide form or unclosed menu."""
    candidates = [element for element in page.elements if element.role == "furniture"]
    char_counts = _count_unlinked_chars(page, page.blocks)
    main_counts = _sum_by_subtree(
        page, ((element, 1) for element in page.elements if element.role == "main")
    )
    h1_counts = _sum_by_subtree(
        page, ((element, 1) for element in page.elements if element.tag == "h1")
    )

    def is_wrapper(element: Element) -> bool:
        has_most_text = (
            char_counts[element] > _DOMINANT_SHARE * char_counts[page.elements[0]]
        )
        return bool(main_counts[element] or h1_counts[element] and has_most_text)

    return [element for element in candidates if not is_wrapper(element)]


def _find_article_elements(page: Page, blocks: list[TextBlock]) -> list[Element]:
    """Find the article elements from semantic markup if it is plausible, falling back to text density."""
    char_counts = _count_unlinked_chars(page, blocks)
    total_chars = char_counts[page.elements[0]]
    h1_counts = _sum_by_subtree(
        page, ((block.element, 1) for block in blocks if block.element.tag == "h1")
    )
    for role in ("article", "main"):
        candidates = [
            element
            for element in page.elements
            if element.role == role and char_counts[element]
        ]
        candidates = [
            element for element in candidates if h1_counts[element]
        ] or candidates
        if (
            any(h1_counts[element] for element in candidates)
            or sum(map(char_counts.get, candidates)) > _SIGNIFICANT_SHARE * total_chars
        ):
            max_chars = max(map(char_counts.get, candidates))
            return [
                element
                for element in candidates
                if char_counts[element] >= _SIGNIFICANT_SHARE * max_chars
            ]
    return [_find_densest_container(page, blocks, char_counts)] if total_chars else []


def _find_densest_container(
    page: Page, blocks: list[TextBlock], char_counts: Counter
) -> Element:
    """Find the container with the most direct text, expanding to ancestors while the article appears to continue.

    Article paragraphs are siblings in one container, whereas each comment or teaser has its own container.
    """
    children = defaultdict(list)
    for element in page.elements:
        children[element.parent].append(element)
    containers: dict[Element, Element] = {}
    for element in page.elements:
        is_paragraph = (
            element.tag == "div"
            and not children[element]
            and element.parent.tag not in _ROOT_TAGS
        )
        containers[element] = (
            containers[element.parent]
            if element.tag in _TEXT_BLOCK_TAGS or is_paragraph
            else element
        )

    direct_chars: Counter = Counter()
    for block in blocks:
        direct_chars[containers[block.element]] += _unlinked_length(block)
    h1_containers = {
        containers[block.element] for block in blocks if block.element.tag == "h1"
    }
    region = max(
        direct_chars,
        key=lambda element: direct_chars[element]
        * (_HEADLINE_WEIGHT if element in h1_containers else 1),
    )

    def should_expand_to(parent: Element) -> bool:
        similar_siblings = [
            sibling
            for sibling in children[parent]
            if sibling is not region and sibling.kind == region.kind
        ]
        if region.classes or region.tag == "section":
            has_sections = any(map(char_counts.get, similar_siblings))
        else:
            has_sections = (
                region.tag == "div"
                and sum(direct_chars[sibling] for sibling in similar_siblings)
                > _SIGNIFICANT_SHARE * char_counts[region]
            )
        return has_sections or direct_chars[parent] >= _DOMINANT_SHARE * (
            char_counts[parent] - char_counts[region]
        )

    while (
        region.parent
        and region.parent.tag not in _ROOT_TAGS
        and should_expand_to(region.parent)
    ):
        region = region.parent
    return region


def _find_preceding_headline(
    blocks: list[TextBlock], article: set[Element]
) -> set[Element]:
    """Return the h1 elements just before the article, unless it already starts with an h1 or h2."""
    start_index = next(
        (index for index, block in enumerate(blocks) if block.element in article), 0
    )
    if start_index and blocks[start_index].element.tag not in ("h1", "h2"):
        return {
            block.element
            for block in blocks[max(start_index - 3, 0) : start_index]
            if block.element.tag == "h1"
        }
    return set()


def _unlinked_length(block: TextBlock) -> float:
    return len(block.text) * (1 - block.link_share)


def _count_unlinked_chars(page: Page, blocks: Iterable[TextBlock]) -> Counter:
    """Count the non-link characters in each element's subtree."""
    return _sum_by_subtree(
        page, ((block.element, _unlinked_length(block)) for block in blocks)
    )


def _sum_by_subtree(
    page: Page, element_values: Iterable[tuple[Element, float]]
) -> Counter:
    """Sum the values over each element and its descendants."""
    totals: Counter = Counter()
    for element, value in element_values:
        totals[element] += value
    for element in reversed(page.elements if totals else []):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _with_descendants(page: Page, elements: Iterable[Element]) -> set[Element]:
    subtree_elements = set(elements)
    for element in page.elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements
