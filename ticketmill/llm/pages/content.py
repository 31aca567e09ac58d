"""Extract a page's main content using text-to-tag ratios (Weninger, Hsu and Han, 2010).

A line's ratio is its number of non-link characters per tag. Text marked up as a menu, footer, ad or
comment is treated as boilerplate and gets a ratio of 0. The ratios are square-rooted so that no
single long paragraph dominates, smoothed with a Gaussian kernel, and thresholded into two clusters.
Lines in the upper cluster seed the content regions, which are their enclosing elements, including
any short lines.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from ticketmill.llm.common.arrays import sizes_to_offsets, covered
from ticketmill.llm.common.batches import Columns, add_text_columns, decode_texts
from ticketmill.llm.pages.lines import (
    CONTAINERS,
    HEADINGS,
    Element,
    Line,
    HtmlLineParser,
)

# Matches the headings of comment and related-article sections that follow an article.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ )?((reader|user)s?'? )?(comments?|replies|kommentare|commentaires|comentarios)"
    r"( ?\(\d+\))?:?|\d+ responses?|leave a (comment|reply)|related (articles|posts|stories):?",
    re.IGNORECASE,
)


def extract_main_text(
    pages: DataFrame, smoothing: float = 1.0, html_column: str = "html"
) -> DataFrame:
    """Add ``text`` and ``n_chars`` columns with each page's main text and its length.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with newlines. ``smoothing`` is the kernel's standard deviation, in lines.

    A page that is null, empty or has no content produces an empty string. Long and malformed pages
    are parsed in full, and lines with equal ratios fall in the same cluster. Duplicate rows get
    identical results, and empty input returns no rows. Existing columns with the output names are
    replaced; all others are preserved, including nulls.
    """

    def extract_batch(htmls: pa.Array) -> Columns:
        return {
            "text": [extract_page_text(html, smoothing) for html in decode_texts(htmls)]
        }

    extracted = add_text_columns(pages, html_column, extract_batch, "text string")
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_page_text(html: str, smoothing: float = 1.0) -> str:
    """Return the main text of a single HTML page."""
    page = HtmlLineParser()
    page.read(html.removeprefix("\ufeff"))
    non_link_chars = np.array([line.prose for line in page.lines], np.int64)
    is_eligible = ~_build_line_mask(
        list(_find_boilerplate_elements(page, non_link_chars)), len(non_link_chars)
    )
    is_eligible &= ~np.array([line.is_furniture for line in page.lines], bool)
    is_eligible &= ~_find_comment_lines(page.lines, non_link_chars * is_eligible)
    non_link_chars *= is_eligible
    if not non_link_chars.any():
        return ""

    ratios = np.sqrt(non_link_chars / np.maximum([line.tags for line in page.lines], 1))
    smoothed = smooth(ratios, smoothing)
    has_text = non_link_chars > 0
    threshold = two_means_threshold(np.append(smoothed[has_text], 0))
    is_dense = has_text & (smoothed >= threshold)
    # Smoothing inflates the ratios next to a long line; those lines must not seed new regions.
    is_seed = is_dense & (ratios >= min(threshold, ratios[is_dense].max()))

    regions = _select_content_regions(
        page, non_link_chars * is_seed, _find_headlines(page) & is_eligible
    )
    is_content = (
        _build_line_mask(regions, len(non_link_chars))
        & is_eligible
        & ~_find_link_list_lines(page, non_link_chars)
    )
    _add_headline(page.lines, is_content, is_eligible)
    return "\n".join(
        line.text for line, is_selected in zip(page.lines, is_content) if is_selected
    )


def smooth(values: np.ndarray, deviation: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * deviation))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / deviation) ** 2)
    sums, weights = (
        np.convolve(signal, kernel) for signal in (values, np.ones(len(values)))
    )
    return (sums / weights)[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the midpoint of the optimal 2-means centroids. Requires at least two values."""
    prefix_sums = np.cumsum(np.sort(values))
    sizes = np.arange(1, len(values))
    lower_means = prefix_sums[:-1] / sizes
    upper_means = (prefix_sums[-1] - prefix_sums[:-1]) / sizes[::-1]
    best_split = np.argmax(sizes * sizes[::-1] * (upper_means - lower_means) ** 2)
    return (lower_means[best_split] + upper_means[best_split]) / 2


def _find_boilerplate_elements(
    page: HtmlLineParser, non_link_chars: np.ndarray
) -> Iterator[Element]:
    """Yield elements marked up as boilerplate, excluding article headers and page wrappers."""
    non_link_offsets = sizes_to_offsets(non_link_chars)
    headlines_before = sizes_to_offsets(_find_headlines(page))
    main_ancestors = _find_ancestors_of_first(page, "main")
    # If the page has no headline, use the first article to locate the content.
    article_ancestors = (
        set() if headlines_before[-1] else _find_ancestors_of_first(page, "article")
    )
    article_elements = set()
    for element in page.elements:
        if element.is_article or element.parent in article_elements:
            article_elements.add(element)
        is_article_header = element.is_header and element in article_elements
        if (
            element.is_furniture
            and not is_article_header
            and element not in main_ancestors
        ):
            has_headline = (
                headlines_before[element.end] > headlines_before[element.start]
            )
            starts_content = has_headline or (
                element in article_ancestors and not non_link_offsets[element.start]
            )
            element_chars = (
                non_link_offsets[element.end] - non_link_offsets[element.start]
            )
            if (
                element.is_header
                or not starts_content
                or 2 * element_chars <= non_link_offsets[-1]
            ):
                yield element


def _find_ancestors_of_first(page: HtmlLineParser, tag: str) -> set[Element]:
    element = next((e for e in page.elements if e.tag == tag), None)
    ancestors = set()
    while element and (element := element.parent):
        ancestors.add(element)
    return ancestors


def _find_comment_lines(lines: list[Line], non_link_chars: np.ndarray) -> np.ndarray:
    """Flag the lines from a heading such as "12 comments" to the end of its parent element.

    The heading must be preceded by non-link text. If a regular heading of the same level follows
    under the same parent, it is treated as a section title within the article instead.
    """
    is_comment = np.zeros(len(lines), bool)
    non_link_offsets = sizes_to_offsets(non_link_chars)
    seen_heading_keys = set()
    for line in reversed(lines):
        heading = line.element
        if (
            heading.tag not in HEADINGS
            or (heading.parent, heading.tag) in seen_heading_keys
        ):
            continue
        if heading.tag == "h1" or not _COMMENTS_HEADING_PATTERN.fullmatch(line.text):
            seen_heading_keys.add((heading.parent, heading.tag))
        elif non_link_offsets[heading.start]:
            is_comment[heading.start : heading.parent.end] = True
    return is_comment


def _select_content_regions(
    page: HtmlLineParser, seed_chars: np.ndarray, is_headline: np.ndarray
) -> list[Element]:
    """Return the region with the most seed text, its matching siblings, and the headline region.

    If an ``<article>`` has both the only headline and a body, only that region is returned, since
    its siblings are separate articles.
    """
    region_by_element = _map_elements_to_regions(page)
    seeds = defaultdict(list)
    for line_index in np.flatnonzero(seed_chars):
        seeds[region_by_element[page.lines[line_index].element]].append(
            seed_chars[line_index]
        )
    main_region = max(
        seeds, key=lambda region: sum(seeds[region]) * (2 if region.is_article else 1)
    )

    headlines_before = sizes_to_offsets(is_headline)
    with_headline = (
        r for r in seeds if headlines_before[r.end] > headlines_before[r.start]
    )
    headline_region = min(
        with_headline, key=lambda region: region.end - region.start, default=main_region
    )
    has_only_headline = (
        headlines_before[-1]
        == 1
        == is_headline[headline_region.start : headline_region.end].sum()
    )
    if (
        headline_region.tag == main_region.tag == "article"
        and has_only_headline
        and headline_region.end - headline_region.start > 2
    ):
        return [headline_region]
    # Avoid selecting the whole page because of one or two isolated long lines outside the article.
    if (
        main_region.start <= headline_region.start
        and headline_region.end <= main_region.end
        and len(seeds[main_region]) <= 2
    ):
        main_region = headline_region
    sibling_key = attrgetter("parent", "tag", "classes")
    return [
        headline_region,
        *(
            region
            for region in seeds
            if sibling_key(region) == sibling_key(main_region)
        ),
    ]


def _map_elements_to_regions(page: HtmlLineParser) -> dict[Element, Element]:
    """Map each element to its enclosing article, falling back to the nearest container."""
    containers, articles = {}, {None: None}
    for element in page.elements:
        is_container = element.tag in CONTAINERS and element.end - element.start > 1
        containers[element] = (
            element if is_container else containers.get(element.parent, element)
        )
        enclosing_article = articles[element.parent]
        is_nested = enclosing_article is not None and enclosing_article.tag == "article"
        is_article = element.is_article and (is_container or element.tag == "article")
        articles[element] = (
            element if is_article and not is_nested else enclosing_article
        )
    return {
        element: articles[element] or containers[element] for element in page.elements
    }


def _find_headlines(page: HtmlLineParser) -> np.ndarray:
    return np.array([line.element.tag == "h1" for line in page.lines], bool)


def _find_link_list_lines(
    page: HtmlLineParser, non_link_chars: np.ndarray
) -> np.ndarray:
    """Flag link lines in lists and containers that are almost all links, excluding headlines."""
    non_link_offsets = sizes_to_offsets(non_link_chars)
    text_offsets = sizes_to_offsets(np.array([len(line.text) for line in page.lines]))
    link_lists = [
        element
        for element in page.elements
        if element.tag in ("ul", "ol", "div")
        and 10 * (non_link_offsets[element.end] - non_link_offsets[element.start])
        < text_offsets[element.end] - text_offsets[element.start]
    ]
    is_link = [2 * line.prose < len(line.text) for line in page.lines]
    return (
        _build_line_mask(link_lists, len(non_link_chars))
        & is_link
        & ~_find_headlines(page)
    )


def _add_headline(
    lines: list[Line], is_content: np.ndarray, is_eligible: np.ndarray
) -> None:
    """Extend ``is_content`` in place to include headings directly preceding the content."""
    line_index = np.argmax(is_content) - 1
    while (
        line_index >= 0
        and is_eligible[line_index]
        and lines[line_index].element.tag in HEADINGS
    ):
        is_content[line_index] = True
        line_index -= 1


def _build_line_mask(elements: list[Element], num_lines: int) -> np.ndarray:
    spans = np.array([(element.start, element.end) for element in elements], np.int64)
    return covered(*spans.reshape(-1, 2).T, num_lines)
