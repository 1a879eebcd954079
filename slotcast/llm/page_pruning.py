"""Boilerplate removal for a single page, using node importance scores from its site's style tree."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

from slotcast.llm.dom import HEADINGS, LAYOUT_TAGS, Block, Element, Page

# For a branch with n layouts, content importance has weight ATTENUATION**n and layout importance has the rest.
ATTENUATION = 0.9
# Importance multiplier for branches whose markup declares them as noise. Ads and reader comments differ on
# every page, so entropy alone would score them like an article.
DECLARED_NOISE_WEIGHT = 0.1

# Less text than this after a title may be just a byline.
_MIN_ARTICLE_CHARS = 100
# Tags, and keywords in ids, classes and roles, that mark a branch as noise.
_NOISE_TAGS = frozenset("aside dialog footer form menu nav".split())
_NOISE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright discussion foot footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply respond share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_HEADER_NAMES = frozenset(["head", "header"])
# A header inside a branch with one of these names is an article header, not a site header.
_ARTICLE_NAMES = frozenset("article entry main post story".split())
# A subheading that matches _COMMENTS_HEADING marks itself and its following siblings as reader comments.
_SUBHEADINGS = HEADINGS - {"h1"}
_COMMENTS_HEADING = re.compile(
    r"[\d\s]*(reader )?(comments?|responses|replies|kommentare|commentaires|comentarios)[\d\s():]*",
    re.IGNORECASE,
)
# Layout tags that delimit a page section. Table tags are excluded because tables can appear within body text.
_SECTION_TAGS = LAYOUT_TAGS - {"table", "tr", "td"}


class NodeImportance(NamedTuple):
    """Scores from 0 to 1 for how much a node's text and child layout vary across the site."""

    content: float = 1.0
    presentation: float = 0.0
    layouts: int = 0


# Fallback for nodes missing from the site's style tree.
_DEFAULT_IMPORTANCE = NodeImportance()


def extract_article_text(
    page: Page, node_importance: Mapping[int, NodeImportance], threshold: float
) -> str:
    """Return the text of the page's main branch, pruning sub-branches with importance below `threshold`.

    Plain headings, lists and tables within an article are scored with the surrounding paragraphs rather than
    individually, since short ones recur across articles.
    """
    noise = _find_declared_noise(page)
    scored_blocks = [
        (
            block,
            node_importance.get(block.element.node, _DEFAULT_IMPORTANCE).content
            * _content_weight(block, noise),
        )
        for block in page.blocks
    ]
    boilerplate = _find_trailing_boilerplate(page, scored_blocks, threshold)
    scored_blocks = [
        (block, importance)
        for block, importance in scored_blocks
        if block.element not in boilerplate
    ]
    important_blocks = [
        block for block, importance in scored_blocks if importance >= threshold
    ]
    if not important_blocks:
        return ""
    main_path, top_container = _find_main_branch(page, important_blocks)
    branch_scores = _branch_importance(
        page,
        node_importance,
        [pair for pair in scored_blocks if pair[0].element not in noise],
    )
    retained = set(main_path)
    body_elements = {top_container} - {page.elements[0]}
    for element in page.elements:
        if (
            element.parent in body_elements
            and not element.names
            and element.tag not in _SECTION_TAGS
        ):
            body_elements.add(element)
        if element.parent in retained and (
            element in body_elements or branch_scores.get(element, 0) >= threshold
        ):
            retained.add(element)
    scored_blocks = [
        (
            block,
            _content_weight(block, noise) if block.element in body_elements else score,
        )
        for block, score in scored_blocks
    ]
    return "\n\n".join(
        block.text
        for block, importance in scored_blocks
        if block.element in retained and importance >= threshold
    )


def _find_trailing_boilerplate(
    page: Page, scored_blocks: Iterable[tuple[Block, float]], threshold: float
) -> set[Element]:
    """Return the elements in containers that follow the title and some text, and start with a site template heading.

    These containers are site-level sections, such as comments or teasers, however much their other content varies.
    """
    boilerplate, chars_since_title = set(), -math.inf
    for (element, text, _), importance in scored_blocks:
        if importance >= threshold:
            chars_since_title = (
                0 if element.tag == "h1" else chars_since_title + len(text)
            )
        elif chars_since_title >= _MIN_ARTICLE_CHARS and element.tag in _SUBHEADINGS:
            container = element.parent
            is_article_section = (
                container.tag == "section"
                and sum(
                    sibling.label == container.label
                    for sibling in container.parent.children
                )
                > 1
            )
            if (
                container.tag in _SECTION_TAGS
                and container.children[0] is element
                and not is_article_section
            ):
                boilerplate.add(container)
    for element in page.elements if boilerplate else []:
        if element.parent in boilerplate:
            boilerplate.add(element)
    return boilerplate


def _branch_importance(
    page: Page,
    node_importance: Mapping[int, NodeImportance],
    scored_blocks: Iterable[tuple[Block, float]],
) -> dict[Element, float]:
    """Return each branch's length-weighted mean importance, raised toward its layout importance if that is higher."""
    char_counts = defaultdict(int)
    weighted_sums = defaultdict(float)
    branch_scores = {}
    for block, importance in scored_blocks:
        char_counts[block.element] += len(block.text)
        weighted_sums[block.element] += len(block.text) * importance
    for element in reversed(page.elements):
        if element in char_counts:
            _, presentation, layouts = node_importance.get(
                element.node, _DEFAULT_IMPORTANCE
            )
            content = weighted_sums[element] / char_counts[element]
            branch_scores[element] = content + (1 - ATTENUATION**layouts) * max(
                presentation - content, 0
            )
            char_counts[element.parent] += char_counts[element]
            weighted_sums[element.parent] += (
                char_counts[element] * branch_scores[element]
            )
    return branch_scores


def _content_weight(block: Block, noise: set[Element]) -> float:
    """Return a block's content weight, penalizing declared noise and high link density."""
    if block.element in noise:
        return DECLARED_NOISE_WEIGHT
    return 1.0 if block.element.tag in HEADINGS else 1 - block.link_share**3


def _find_declared_noise(page: Page) -> set[Element]:
    """Return the elements in branches marked up as noise, except wrappers around the title and substantial text."""
    char_counts = _subtree_sums(
        page, [(block.element, len(block.text)) for block in page.blocks]
    )
    title_counts = _subtree_sums(
        page,
        [(element, 1) for element in page.elements if element.tag in ("h1", "main")],
    )
    noise, article_elements = set(), set()
    for element, text, _ in page.blocks:
        if (
            element.tag in _SUBHEADINGS
            and element not in noise
            and _COMMENTS_HEADING.fullmatch(text)
        ):
            noise.update(
                element.parent.children[element.parent.children.index(element) :]
            )
    for element in page.elements:
        keywords = [element.tag, *element.names.split()]
        if element.parent in article_elements or not _ARTICLE_NAMES.isdisjoint(
            keywords
        ):
            article_elements.add(element)
        is_site_header = (
            element not in article_elements and not _HEADER_NAMES.isdisjoint(keywords)
        )
        has_noise_markup = (
            is_site_header
            or element.tag in _NOISE_TAGS
            or not _NOISE_NAMES.isdisjoint(keywords)
        )
        if element.parent in noise or (
            has_noise_markup
            and not (
                title_counts[element] and 4 * char_counts[element] > char_counts[None]
            )
        ):
            noise.add(element)
    return noise


def _find_main_branch(
    page: Page, important_blocks: list[Block]
) -> tuple[list[Element], Element]:
    """Return the path of elements holding most of the main branch's text, and the container with the most text.

    The main branch is the smallest one that contains the title and an amount of text comparable to that container's.
    It expands to include similar sibling sections, and to the enclosing article element if there is one.
    """
    body_blocks = [
        block for block in important_blocks if block.element.tag != "h1"
    ] or important_blocks
    direct_chars = defaultdict(int)
    for element, blocks in groupby(body_blocks, key=lambda block: block.element):
        sizes = [len(block.text) for block in blocks]
        direct_chars[
            (
                element
                if len(sizes) > 1 and element.tag in LAYOUT_TAGS
                else _find_container(element)
            )
        ] += sum(sizes)
    subtree_chars = _subtree_sums(page, direct_chars.items())
    root = top_container = max(direct_chars, key=direct_chars.get)
    if title := next(
        (block.element for block in important_blocks if block.element.tag == "h1"), None
    ):
        root = next(
            element
            for element in _self_and_ancestors(title)
            if 3 * subtree_chars[element] >= direct_chars[top_container]
        )
    while root.parent and root.tag != "article":
        is_section = "section" in root.label.split() or (root.names and not title)
        if not (is_section and _has_similar_sibling(root, subtree_chars)) and (
            title or root.parent not in direct_chars
        ):
            break
        root = root.parent
    main_path = [
        next(
            (
                element
                for element in _self_and_ancestors(root)
                if element.tag == "article"
            ),
            root,
        )
    ]
    while (
        main_path[-1].children
        and 2
        * subtree_chars[
            largest_child := max(main_path[-1].children, key=subtree_chars.get)
        ]
        > subtree_chars[main_path[0]]
    ):
        main_path.append(largest_child)
    return main_path, top_container


def _find_container(element: Element) -> Element:
    """Return the nearest layout container of a paragraph, list item or similar element."""
    while element.parent and not (
        element.children and (element.tag in _SECTION_TAGS or element.tag == "td")
    ):
        element = element.parent
    return element


def _has_similar_sibling(
    element: Element, subtree_chars: Mapping[Element, int]
) -> bool:
    return (
        sum(
            sibling.label == element.label and subtree_chars[sibling] > 0
            for sibling in element.parent.children
        )
        > 1
    )


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _subtree_sums(
    page: Page, counts: Iterable[tuple[Element, int]]
) -> dict[Element | None, int]:
    """Sum the counts over each element's subtree. The page total is stored under the key None."""
    sums = defaultdict(int)
    for element, count in counts:
        sums[element] += count
    for element in reversed(page.elements):
        sums[element.parent] += sums[element]
    return sums
