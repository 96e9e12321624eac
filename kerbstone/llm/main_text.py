"""Extract the main text of web pages using composite text density.

Follows Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). An element's
density is its characters per tag, penalized by its proportion of links. The element with the
largest sum of child densities contains the article. The minimum density on the path from that
element to the body is the threshold for including additional parts of the article.

Elements marked up as hidden or boilerplate are excluded from the character counts, since density
alone cannot distinguish a short article from a long notice.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from kerbstone.llm import html_tree
from kerbstone.llm.frames import text_bytes
from kerbstone.llm.html_tree import Element, Page

# Minimum density sum of an additional article part, as a fraction of the main part's.
MIN_PART_RATIO = 0.25
# Siblings of the main part with these tags are included regardless of length.
PROSE_TAGS = html_tree.HEADING_TAGS | {"blockquote", "p", "pre"}
# A list or section with more than this fraction of its characters in links is treated as a menu.
MAX_LINK_DENSITY = 0.7


def extract_pages(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the full ``html`` and its ``n_chars``.

    The text is empty for null or empty pages and pages without an article. Null ids, null URLs and
    duplicate rows pass through, empty input returns no rows, and other columns are ignored.
    """
    extracted = pages.select(
        "page_id", "url", extract_main_text(pages["html"]).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_main_text(html: Column) -> Column:
    """Extract the article's blocks in document order, one per line, separated by blank lines."""

    @arrow_udf("string")
    def extract_article_udf(pages: pa.Array) -> pa.Array:
        texts = (
            extract_article(page.as_py().decode(errors="replace")) for page in pages
        )
        return pa.array(texts, pa.string())

    return extract_article_udf(text_bytes(html))


def extract_article(html: str) -> str:
    """Extract the main text of a single page. See :func:`extract_main_text`."""
    page = Page(html)
    landmarks = _find_landmarks(page)
    content_elements = _find_content_elements(page, landmarks)
    stats = _compute_subtree_stats(page, content_elements)
    scope = _select_content_scope(stats, landmarks or page.elements[:1])
    roots = set(_find_article_roots(page, stats, scope))
    selected = set()
    for element in page.elements:
        is_in_article = element in roots or element.parent in selected
        if is_in_article and not _is_menu(element, stats[element]):
            selected.add(element)
    selected &= content_elements
    texts = (text for element, text in page.runs if text is None or element in selected)
    blocks = ("".join(run).split() for is_text, run in groupby(texts, bool) if is_text)
    return "\n\n".join(" ".join(words) for words in blocks if words)


@dataclass
class _SubtreeStats:
    """Counts and densities for a subtree. ``peak`` is its element with the largest density sum."""

    peak: Element
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, scaled by a log factor that penalizes link text and link tags."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = log(
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars + e
    )
    return (
        chars / tags * log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


def _compute_subtree_stats(
    page: Page, content_elements: set[Element]
) -> dict[Element, _SubtreeStats]:
    stats = {element: _SubtreeStats(element) for element in page.elements}
    links = _with_descendants(
        page, {element for element in page.elements if element.tag == "a"}
    )
    for element, text in page.runs:
        if text and element in content_elements:
            chars = len(text.strip())
            stats[element].chars += chars
            if element in links:
                stats[element].link_chars += chars
            else:
                stats[element].own_chars += chars
    link_chars = sum(subtree.link_chars for subtree in stats.values())
    link_ratio = max(link_chars, 1) / max(
        sum(subtree.chars for subtree in stats.values()), 1
    )

    for element, subtree in reversed(stats.items()):
        counts = subtree.chars, subtree.link_chars, subtree.tags, subtree.link_tags
        subtree.density = composite_density(*counts, link_ratio)
        # Treat text directly inside an element as an additional child.
        subtree.density_sum += composite_density(subtree.own_chars, 0, 0, 0, link_ratio)
        if subtree.density_sum >= stats[subtree.peak].density_sum:
            subtree.peak = element
        if parent := stats.get(element.parent):
            parent.chars += subtree.chars
            parent.link_chars += subtree.link_chars
            parent.tags += subtree.tags + 1
            parent.link_tags += subtree.link_tags + (element.tag == "a")
            parent.density_sum += subtree.density
            max_sum = (
                0.0 if parent.peak is element.parent else stats[parent.peak].density_sum
            )
            if stats[subtree.peak].density_sum >= max_sum:
                parent.peak = subtree.peak
    return stats


def _select_content_scope(
    stats: dict[Element, _SubtreeStats], regions: list[Element]
) -> Element:
    """Select the densest of ``regions`` as the scope for extraction.

    If the page has exactly one headline, narrow the scope to the article or sufficiently dense
    section that encloses it within that region.
    """

    def get_max_density_sum(element: Element) -> float:
        return stats[stats[element].peak].density_sum

    region = max(regions, key=get_max_density_sum)
    headlines = [
        element
        for element, subtree in stats.items()
        if element.tag == "h1" and subtree.chars
    ]
    for element in _iter_path_to_root(headlines[0] if len(headlines) == 1 else None):
        is_dense = get_max_density_sum(element) >= MIN_PART_RATIO * get_max_density_sum(
            region
        )
        if element.tag == "article" or (
            element.tag in html_tree.SECTION_TAGS and is_dense
        ):
            return element if region in _iter_path_to_root(element) else region
    return region


def _find_article_roots(
    page: Page, stats: dict[Element, _SubtreeStats], scope: Element
) -> Iterator[Element]:
    """Yield the subtree with the largest density sum and its siblings that meet the threshold."""
    path = list(_iter_path_to_root(stats[scope].peak))
    articles = [element for element in path if element.tag == "article"]
    main = (
        articles[0]
        if articles
        else next(el for el in path if el.tag in html_tree.SECTION_TAGS)
    )
    yield main

    threshold = min(stats[element].density for element in _iter_path_to_root(main))
    min_sum = MIN_PART_RATIO * stats[path[0]].density_sum
    include_siblings = not articles and scope in _iter_path_to_root(main.parent)
    for element, subtree in stats.items():
        if element.parent is main.parent:
            is_dense = (
                subtree.density >= threshold
                and stats[subtree.peak].density_sum >= min_sum
            )
            is_prose = element.tag in PROSE_TAGS and main.parent.tag != "body"
            if element.tag == "h1" or (include_siblings and (is_dense or is_prose)):
                yield element


def _find_landmarks(page: Page) -> list[Element]:
    """Find the content landmarks: main regions and ``article`` elements containing an ``h1``."""
    h1_ancestors = _with_ancestors(
        [element for element in page.elements if element.tag == "h1"]
    )
    return [
        element
        for element in page.elements
        if element.purpose == html_tree.MAIN
        or (element.tag == "article" and element in h1_ancestors)
    ]


def _find_content_elements(page: Page, landmarks: list[Element]) -> set[Element]:
    """Find the elements whose direct text is neither hidden nor boilerplate.

    A landmark's ancestors are never boilerplate, regardless of tag, class or id. For a header
    inside a landmark, only the headings are included.
    """
    wrappers = _with_ancestors(landmarks)
    in_landmark = _with_descendants(page, set(landmarks))
    content_elements, in_header = {None}, set()
    for element in page.elements:
        purpose = element.purpose
        is_content = purpose is None or (
            element in wrappers and purpose != html_tree.HIDDEN
        )
        if element.parent in content_elements:
            if is_content:
                content_elements.add(element)
            elif purpose == html_tree.HEADER and element in in_landmark:
                in_header.add(element)
        elif element.parent in in_header and is_content:
            (
                content_elements if element.tag in html_tree.HEADING_TAGS else in_header
            ).add(element)
    return content_elements


def _is_menu(element: Element, subtree: _SubtreeStats) -> bool:
    is_container = element.tag in html_tree.LIST_TAGS or element.tag in (
        "body",
        "div",
        "section",
    )
    return is_container and subtree.link_chars > MAX_LINK_DENSITY * subtree.chars


def _iter_path_to_root(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _with_ancestors(elements: list[Element]) -> set[Element]:
    """Return ``elements`` and their ancestors."""
    found = set()
    for element in elements:
        while element and element not in found:
            found.add(element)
            element = element.parent
    return found


def _with_descendants(page: Page, roots: set[Element]) -> set[Element]:
    """Return ``roots`` and their descendants."""
    found = set(roots)
    for element in page.elements:
        if element.parent in found:
            found.add(element)
    return found
